"""Generated inputs: id ranges and numbered messages, partitioned by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def vertex_range(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Vertex ids lo..hi inclusive as (id)."""
    return spark.range(lo, hi + 1).select(F.col("id"))


def generate_messages(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """``message <i>`` for 0 <= i < n as (seq, value); each partition produces its own range."""
    return spark.range(0, n, 1, num_partitions).select(
        F.col("id").alias("seq"), F.concat(F.lit("message "), F.col("id").cast("string")).alias("value"))
