"""A live monitor of the crawl: what is fetched each minute, and how fast the monitor keeps up.

Fetches are reduced to sums that can be added in any order: per minute and URI, how many there were and
how many failed, and each URI's first minute.  A micro-batch adds its own sums and reads none of the
earlier ones, so its cost depends on its size alone, and late fetches correct minutes already shown.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from socialrank import schemas
from socialrank.sources import storage

SUMS = (
    T.StructType().add("minute", "timestamp").add("uri", "string").add("fetches", "long").add("failed", "long")
)
RATES = (
    T.StructType().add("epoch", "long").add("at", "timestamp").add("rows", "long").add("bytes", "long").add("seconds", "double")
    .add("rows_per_s", "double").add("bytes_per_s", "double")
)


@dataclass
class CrawlMonitor:
    """Fetched topic in; ``minutes`` and ``rates`` can be read at any time while the stream runs.

    Repeated deliveries are recognised by fetch_seq, which the stream keeps as its own state, so they
    count once over all micro-batches and restarts.  A micro-batch that runs again replaces its sums.
    """

    spark: SparkSession
    fetched_dir: str
    out_dir: str

    def _process(self, batch: DataFrame, epoch: int) -> None:
        began, seen = time.time(), Observation()
        batch = batch.observe(seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
        sums = batch.groupBy(F.date_trunc("minute", "crawl_ts").alias("minute"), "uri").agg(
            F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("status") != "ok").alias("failed"))
        storage.publish(sums, f"{self.out_dir}/sums", f"epoch-{epoch}")
        took, found = time.time() - began, seen.get
        rate = (epoch, found["rows"], found["bytes"], took, found["rows"] / took, found["bytes"] / took)
        rate = self.spark.createDataFrame([rate], "epoch long, rows long, bytes long, seconds double, rows_per_s double, bytes_per_s double")
        storage.publish(rate.withColumn("at", F.current_timestamp()), f"{self.out_dir}/rates", f"epoch-{epoch}")

    def start(self, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
        stream = storage.read_topic_stream(self.spark, self.fetched_dir, schemas.FETCH, max_files_per_trigger)
        size = F.octet_length("uri") + F.coalesce(F.octet_length("profile.json"), F.octet_length("error"), F.lit(0))
        # large fields are measured before rows are shuffled by fetch_seq
        fetches = stream.select("fetch_seq", "uri", "crawl_ts", "status", size.alias("bytes")).dropDuplicates(["fetch_seq"])
        writer = fetches.writeStream.foreachBatch(self._process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def minutes(self, k: int = 10) -> DataFrame:
        """One row per minute with fetches: (window_start, fetches, failed, refetches, top_uris, top_counts).

        ``refetches`` are fetches of a URI that was fetched before, in the same or an earlier minute: all but
        the first of each URI.  The ``k`` most-fetched URIs come with their counts, ties in binary order.
        """
        sums = storage.read_topic(self.spark, f"{self.out_dir}/sums", SUMS)
        each = sums.groupBy("minute", "uri").agg(F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed"))
        first = sums.groupBy("uri").agg(F.min("minute").alias("minute"))
        new = first.groupBy(F.col("minute").alias("new_minute")).agg(F.count(F.lit(1)).alias("new"))
        total = each.groupBy("minute").agg(F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed"))
        place = F.row_number().over(Window.partitionBy("minute").orderBy(F.desc("fetches"), "uri"))
        top = each.withColumn("place", place).where(F.col("place") <= k).groupBy(F.col("minute").alias("top_minute")).agg(
            F.sort_array(F.collect_list(F.struct("place", "uri", "fetches"))).alias("top"))
        return (
            total.join(new, F.col("minute") == F.col("new_minute"), "left").join(top, F.col("minute") == F.col("top_minute"))
            .select(F.col("minute").alias("window_start"), "fetches", "failed",
                    (F.col("fetches") - F.coalesce("new", F.lit(0))).alias("refetches"),
                    F.col("top.uri").alias("top_uris"), F.col("top.fetches").alias("top_counts"))
        )

    def rates(self) -> DataFrame:
        """Rows and bytes that each micro-batch took in, in all and per second; repeated deliveries don't count."""
        return storage.read_topic(self.spark, f"{self.out_dir}/rates", RATES)
