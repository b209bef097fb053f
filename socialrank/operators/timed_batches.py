"""Messages in order, cut into batches that close when they are full or when their time is up.

Where a batch begins depends on all batches before it, yet no task has to read all messages.  They are
cut into blocks.  A batch that reaches into a block ends within its first few messages, so each block
finds, for each of these, where a chain of batches from there leaves the block and how many there are.
Put together, these few numbers tell every block where its first batch begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialrank.operators.numbering import number_rows

#: Messages that one task cuts at a time; has to be at least a batch's size.
BLOCK = 65_536


def _ends(arrived: np.ndarray, size: int, wait: int) -> np.ndarray:
    """For a batch from each message on, where it ends (exclusive)."""
    at = np.arange(len(arrived))
    return np.minimum(np.minimum(at + size, np.searchsorted(arrived, arrived + wait, "right")), len(arrived))


def cut_timed_batches(messages: DataFrame, size: int, wait_s: float, first_id: int = 0) -> DataFrame:
    """``messages`` (entry_seq, uri, enqueued_ts) with their batch: batch_id, arrived_ts, released_ts and closed.

    A message arrives at the latest enqueued_ts up to it in entry_seq order.  A batch is released when it
    holds ``size`` messages, or ``wait_s`` seconds after its first arrived.  ``closed`` is false for the
    last batch while more messages may still join it.
    """
    spark, wait = messages.sparkSession, int(wait_s * 1_000_000)
    rows = number_rows(messages.select("entry_seq", "uri", F.unix_micros("enqueued_ts").alias("us")), ["entry_seq"], name="pos")
    rows = rows.withColumn("block", F.floor(F.col("pos") / BLOCK))
    # one row a block, so a window over all of them is small
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy("block").agg(F.max("us").alias("us"), F.max("pos").alias("last"))
    latest = latest.select(
        "block", F.coalesce(F.max("us").over(before), F.lit(0)).alias("before_us"), F.max("last").over(Window.partitionBy()).alias("last")
    )
    # a batch may end among the first messages of the next block, so each block also gets those
    overlap = (F.col("pos") % BLOCK < size) & (F.col("block") > 0)
    shared = F.when(overlap, F.array("block", F.col("block") - 1)).otherwise(F.array("block"))
    rows = rows.withColumn("block", F.explode(shared)).join(latest, "block")

    def read(block: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, int]:
        block = block.sort_values("pos", ignore_index=True)
        arrived = np.maximum(np.maximum.accumulate(block["us"].to_numpy()), block["before_us"].iloc[0])
        own = int((block["pos"] < (block["block"].iloc[0] + 1) * BLOCK).sum())
        return block, arrived, _ends(arrived, size, wait), own

    def follow(block: pd.DataFrame) -> pd.DataFrame:
        block, _, ends, own = read(block)
        leaves, batches = np.zeros(own, np.int64), np.ones(own, np.int64)
        for at in range(own - 1, -1, -1):
            if ends[at] >= own:
                leaves[at] = ends[at] - own
            else:
                leaves[at], batches[at] = leaves[ends[at]], batches[ends[at]] + 1
        few = min(size, own)
        return pd.DataFrame({"block": block["block"].iloc[0], "enters": np.arange(few), "leaves": leaves[:few], "batches": batches[:few]})

    def starts() -> Iterator[tuple[int, int, int]]:
        ways = rows.select("block", "pos", "us", "before_us").groupBy("block").applyInPandas(
            follow, "block long, enters long, leaves long, batches long")
        known = {(r["block"], r["enters"]): (r["leaves"], r["batches"]) for r in ways.collect()}
        enters, number = 0, first_id
        for block in sorted({b for b, _ in known}):
            yield block, enters, number
            enters, batches = known.get((block, enters), (0, 0))
            number += batches

    def cut(block: pd.DataFrame) -> pd.DataFrame:
        block, arrived, ends, own = read(block)
        at, number = int(block["enters"].iloc[0]), int(block["number"].iloc[0])
        first, firsts, numbers, released, closed = at, [], [], [], []
        while at < own:
            end = int(ends[at])
            full = end - at == size
            firsts.append(end - at)
            numbers.append(number)
            released.append(arrived[end - 1] if full else arrived[at] + wait)
            closed.append(full or block["pos"].iloc[end - 1] < block["last"].iloc[0])
            at, number = end, number + 1
        inside = block.iloc[first:max(first, at)]
        return pd.DataFrame({
            "entry_seq": inside["entry_seq"], "uri": inside["uri"], "batch_id": np.repeat(np.array(numbers, np.int64), firsts),
            "arrived": arrived[first:max(first, at)], "released": np.repeat(np.array(released, np.int64), firsts),
            "closed": np.repeat(np.array(closed, bool), firsts)})

    begins = spark.createDataFrame(list(starts()), "block long, enters long, number long")
    out = rows.join(begins, "block").groupBy("block").applyInPandas(
        cut, "entry_seq long, uri string, batch_id long, arrived long, released long, closed boolean")
    return out.select("entry_seq", "uri", "batch_id", F.timestamp_micros("arrived").alias("arrived_ts"),
                      F.timestamp_micros("released").alias("released_ts"), "closed")
