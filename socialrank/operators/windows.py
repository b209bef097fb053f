"""Time-window counts and per-window top-k, for batch or streaming input.

Windows are aligned to 1970-01-01 00:00 UTC as Spark's ``window`` does.  The counting
functions work on streaming DataFrames too; the ranking functions need a batch input (or a
micro-batch inside ``foreachBatch``), because ranking windows are not supported on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_counts(df: DataFrame, ts: str, duration: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per tumbling window (and key): window_start, window_end, keys..., n."""
    return df.groupBy(F.window(ts, duration).alias("w"), *keys).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "n")


def sliding_counts(df: DataFrame, ts: str, duration: str, slide: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per sliding window (and key); a row counts in every window containing its time."""
    return df.groupBy(F.window(ts, duration, slide).alias("w"), *keys).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "n")


def top_k_per_window(counts: DataFrame, k: int, key: str = "uri", name: str = "rank") -> DataFrame:
    """Per window the k rows with the largest n, ties by key ascending (binary order).

    Planned with a per-task group limit before the shuffle, so a window with very many keys
    sends at most k rows per task.
    """
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col(key).asc())
    return counts.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def top_k_per_count(counts: DataFrame, k: int, key: str = "uri") -> DataFrame:
    """Per window and count value n, the first k keys in ascending order."""
    w = Window.partitionBy("window_start", "n").orderBy(F.col(key).asc())
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
