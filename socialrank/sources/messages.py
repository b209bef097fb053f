"""Records as binary messages of a message broker, and back.

A value holds the record as JSON after the eight hexadecimal digits of its checksum, so a damaged
value is told from a whole one.  Key and offset columns travel beside the value, as a broker
delivers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Null fields are written out, and timestamps keep their microseconds.
_WRITE = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_READ = {"timestampFormat": _WRITE["timestampFormat"]}


def _checksum(body: Column) -> Column:
    return F.lpad(F.lower(F.hex(F.crc32(body))), 8, "0")


def encode_messages(records: DataFrame, schema: T.StructType, *keep: str) -> DataFrame:
    """One message per record: the columns ``keep``, and the fields of ``schema`` as binary ``value``."""
    body = F.encode(F.to_json(F.struct(*schema.fieldNames()), _WRITE), "UTF-8")
    return records.select(*keep, F.concat(F.encode(_checksum(body), "UTF-8"), body).alias("value"))


def decode_messages(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """``messages`` with ``decoded`` and ``record``, a struct of ``schema`` that is null for damaged values."""
    body = F.substring("value", 9, 2**31 - 1)
    # digits are compared as bytes: a damaged value needn't be text
    whole = F.coalesce(F.substring("value", 1, 8) == F.encode(_checksum(body), "UTF-8"), F.lit(False))
    record = F.from_json(F.when(F.col("decoded"), F.decode(body, "UTF-8")), schema, _READ)
    return messages.withColumn("decoded", whole).withColumn("record", record)
