"""Versioned tables, topic folders and text sinks on any Hadoop-compatible file system.

* A **versioned table** is a folder of versions ``v=<n>``.  A version is complete once the
  commit protocol has written its ``_SUCCESS`` marker; readers take the newest complete
  version, so they never see a partial write, and a writer never overwrites what a reader
  may be reading.
* A **topic folder** is an append-only folder of parquet parts ``part=<name>``, one per
  published batch.  Re-publishing a batch under the same name replaces only that part, so a
  retried publish does not duplicate messages.  Structured Streaming reads it as a stream.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d+)$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has committed (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def versions(spark: SparkSession, table_dir: str, complete_only: bool = True) -> list[int]:
    found = sorted(int(m.group(1)) for name in list_children(spark, table_dir) if (m := _VERSION.match(name)))
    if complete_only:
        found = [v for v in found if is_complete(spark, f"{table_dir}/v={v}")]
    return found


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    vs = versions(spark, table_dir)
    return f"{table_dir}/v={vs[-1]}" if vs else None


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table, or None when there is none."""
    path = latest_version_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version; returns its path.  Earlier versions stay readable."""
    spark = df.sparkSession
    taken = versions(spark, table_dir, complete_only=False)
    path = f"{table_dir}/v={(taken[-1] + 1) if taken else 0}"
    df.write.mode("overwrite").parquet(path)
    return path


def publish(df: DataFrame, topic_dir: str, part: str) -> str:
    """Publish ``df`` as the topic part ``part``; publishing the same part again replaces it."""
    path = f"{topic_dir}/part={part}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_topic(spark: SparkSession, topic_dir: str, schema: T.StructType, with_part: bool = False,
               without: str | None = None) -> DataFrame:
    """A topic folder as a batch DataFrame (empty when nothing was published).

    With ``with_part`` the part name is kept as a ``part`` column; filters on it prune
    whole part directories.  ``without`` names a part to leave out: a micro-batch that runs
    again must not take what its first attempt published for finished work.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("part", T.StringType())])
    if not list_children(spark, topic_dir):
        return spark.createDataFrame([], full if with_part else schema)
    df = spark.read.schema(full).parquet(topic_dir)
    if without is not None:
        df = df.filter(F.col("part") != without)
    return df if with_part else df.select(*schema.fieldNames())


def read_topic_stream(spark: SparkSession, topic_dir: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder as a streaming DataFrame with an explicit schema."""
    full = schema if "part" in schema.fieldNames() else T.StructType(
        list(schema.fields) + [T.StructField("part", T.StringType())])
    reader = spark.readStream.schema(full)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic_dir).select(*[f for f in schema.fieldNames() if f != "part"])


def write_text_lines(df: DataFrame, path: str, column: str) -> None:
    """Write one text line per row; a retried write replaces the folder through the commit protocol."""
    df.select(df[column].alias("value")).write.mode("overwrite").text(path)
