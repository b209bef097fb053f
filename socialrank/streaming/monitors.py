"""Windowed monitors as streaming queries: counts per window (and key), exact however late rows are.

Every micro-batch publishes the aggregates of its own rows as a part for its epoch, and the
current counts merge all parts on read.  A re-run epoch replaces its part, so no row counts
twice, and no watermark is needed that would drop late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from socialrank.sources import storage


def start_window_monitor(
    stream: DataFrame, ts: str, duration: str, out_dir: str, checkpoint: str, keys: tuple[str, ...] = (),
    aggs: dict | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that aggregates per tumbling window of ``ts`` (and ``keys``) into ``out_dir``.

    ``aggs`` maps output names to aggregate columns; the default counts rows as ``n``.
    """
    aggs = aggs or {"n": F.count(F.lit(1))}

    def write(batch: DataFrame, epoch: int) -> None:
        counted = batch.groupBy(F.window(ts, duration).alias("w"), *keys).agg(*[c.alias(name) for name, c in aggs.items()])
        counted = counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *aggs)
        storage.publish(counted, out_dir, f"epoch-{epoch}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str, schema: T.StructType, keys: tuple[str, ...] = (),
                   merge: dict | None = None) -> DataFrame:
    """The monitor's parts merged per window and ``keys``.

    ``merge`` maps names to the aggregates that merge them; others are summed.
    """
    merge = merge or {}
    parts = storage.read_topic(spark, out_dir, schema)
    by = ("window_start", "window_end", *keys)
    values = [f for f in schema.fieldNames() if f not in by]
    return parts.groupBy(*by).agg(*[merge.get(v, F.sum(v)).alias(v) for v in values]).select(*schema.fieldNames())


def start_distinct_status_counts(
    stream: DataFrame, duration: str, out_dir: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Fetches per tumbling window and status, each fetch_seq counted once, as a stream.

    Every micro-batch drops the messages whose fetch_seq was already counted (an anti join
    with the job's own table of counted keys, one pruned column), and publishes the counts
    of the remaining messages as a delta part for its epoch, together with their keys.  A
    re-run epoch replaces its own parts, so the sum of all deltas counts every message once.
    """
    from socialrank.operators.windows import window_counts

    key = T.StructType([T.StructField("fetch_seq", T.LongType())])

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        done = storage.read_topic(spark, f"{out_dir}/counted", key)
        if storage.exists(spark, f"{out_dir}/counted/part=epoch-{epoch}"):
            done = done.join(spark.read.parquet(f"{out_dir}/counted/part=epoch-{epoch}"), "fetch_seq", "left_anti")
        fresh = (batch.select("fetch_seq", "status", "crawl_ts").distinct()
                 .join(done, "fetch_seq", "left_anti").checkpoint(eager=True))
        storage.publish(window_counts(fresh, "crawl_ts", duration, ("status",)), f"{out_dir}/deltas", f"epoch-{epoch}")
        storage.publish(fresh.select("fetch_seq"), f"{out_dir}/counted", f"epoch-{epoch}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def status_shares(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, status, n, share) summed over the delta parts of the status monitor."""
    from pyspark.sql import Window

    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
        T.StructField("status", T.StringType()), T.StructField("n", T.LongType()),
    ])
    deltas = storage.read_topic(spark, f"{out_dir}/deltas", schema)
    counts = deltas.groupBy("window_start", "status").agg(F.sum("n").cast("long").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("window_start")))
