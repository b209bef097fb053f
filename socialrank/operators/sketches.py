"""Approximate monitors built on mergeable sketches.

* latency quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary per group);
* distinct URIs: DataSketches HLL (``hll_sketch_agg``), exact for small sets, ~1% error beyond;
* heavy hitters: DataSketches frequent items (``approx_top_k``).
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
#: log2 of HLL buckets; 14 gives about 0.8% relative standard error in 8 KB per sketch.
HLL_LG_K = 14


def approx_latency_quantiles(replies: DataFrame, duration: str = "1 hour",
                             ps: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per endpoint and window: exact reply count and approximate percentiles of latency_ms."""
    r = replies.select("reply_id", "endpoint", "latency_ms", "replied_ts").distinct()
    q = F.percentile_approx("latency_ms", [p / 100.0 for p in ps], QUANTILE_ACCURACY)
    out = r.groupBy("endpoint", F.window("replied_ts", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("replies"), q.alias("q"))
    return out.select("endpoint", F.col("w.start").alias("window_start"), "replies",
                      *[F.col("q")[i].cast("long").alias(f"p{p}") for i, p in enumerate(ps)])


def approx_distinct_per_window(df: DataFrame, ts: str, value: str, duration: str = "1 hour") -> DataFrame:
    """Per window: exact row count and HLL estimate of distinct ``value`` strings."""
    out = df.groupBy(F.window(ts, duration).alias("w")).agg(
        F.count(F.lit(1)).alias("fetches"), F.hll_sketch_agg(value, HLL_LG_K).alias("sk"))
    return out.select(F.col("w.start").alias("window_start"), "fetches",
                      F.hll_sketch_estimate("sk").cast("long").alias("distinct_uris"))


def heavy_hitters(df: DataFrame, column: str = "uri", share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values taking at least ``share`` of all rows, with counts at most ``error`` × N too high.

    Rows and frequent values are counted in the same pass.  A frequency sketch that tracks t
    values overcounts by at most 3.5/t × N, so every value with the share is returned, and none
    below (share − error) × N.  At most 1/(share − error) values can be that frequent.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    tracked, most = ceil(3.5 / error), ceil(1 / (share - error))
    counted = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col(column), F.lit(min(most, tracked)), F.lit(tracked)).alias("top"))
    return counted.select("n", F.inline("top").alias(column, "est")).filter(
        F.col("est") >= share * F.col("n")).select(column, "est")
