"""A reproducible shuffle of documents into shards by a keyed permutation of their row numbers.

Rows are numbered in the order of their ids.  A Feistel network permutes the smallest power of
four that covers all numbers, and a number that lands beyond the last row is permuted again until
it lands inside (cycle walking).  Place p of the permutation is slot p // shards of shard
p mod shards, so shard and slot of a row, and the row at a shard and slot, can be computed from
the key and the row count alone, and shards differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialrank.llm.words import mixed
from socialrank.operators.numbering import number_rows

ROUNDS = 6


def _keys(seed: int) -> np.ndarray:
    return mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 64)) * np.uint64(ROUNDS + 1))


def _half_bits(rows: int) -> int:
    return max(1, -(-max(rows - 1, 1).bit_length() // 2))


def _walk(numbers: np.ndarray, rows: int, seed: int, *, back: bool) -> np.ndarray:
    half = np.uint64(_half_bits(rows))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _keys(seed)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mixed(left + key) & mask), left
            else:
                left, right = right, left ^ (mixed(right + key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= rows]
    return out.astype(np.int64)


def permute(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """The place of each row number (0 to ``rows`` - 1) in the shuffled order."""
    return _walk(numbers, rows, seed, back=False)


def unpermute(places: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """The row number at each place; the inverse of ``permute``."""
    return _walk(places, rows, seed, back=True)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text; other columns are ignored) a shard and a slot.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, row_number, shard and slot.
    Rows are numbered by doc_id, nulls first, then by text checksum and size; a null text counts
    as empty.  Repeated rows each get a slot of their own.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    light = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered = number_rows(light, ["doc_id", "text_crc32", "size"], name="row_number")
    rows = numbered.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = permute(batch["row_number"].to_numpy(), rows, seed)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((places % shards).astype(np.int32)), pa.array(places // shards)],
                names=[*batch.schema.names, "shard", "slot"],
            )

    return numbered.mapInArrow(place, "doc_id long, size long, text_crc32 long, row_number long, shard int, slot long")
