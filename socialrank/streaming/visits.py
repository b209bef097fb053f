"""The parse job for crawls without end: new links at a cost that doesn't grow with the crawl's history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from socialrank import schemas
from socialrank.functions.ids import DEFAULT_PREFIX
from socialrank.operators.visited import look_up_visits, unvisited_links
from socialrank.sources import storage
from socialrank.streaming.jobs import LINK

#: The state store that keeps its rows on disk and saves only what a micro-batch changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class NewLinkJob:
    """Fetched topic in, links to profiles never visited out (``out_dir/links``, one part a micro-batch).

    Repeated deliveries count once over the whole stream.  A link is dropped when its URI is in ``visited``, or was
    marked by a fetch (ok or error) of an earlier micro-batch or of its own.  Both the processed fetches and the
    visited set are state of the stream, in which only the rows that a micro-batch names are looked up.
    """

    spark: SparkSession
    fetched_dir: str
    visited: DataFrame | None
    out_dir: str
    prefix: str = DEFAULT_PREFIX

    def _process(self, found: DataFrame, epoch: int) -> None:
        found = found.persist()  # the state is updated once
        storage.publish(unvisited_links(found, self.prefix), f"{self.out_dir}/links", f"epoch-{epoch}")
        found.unpersist()

    def _visited(self, session: SparkSession) -> DataFrame | None:
        """``visited`` as a stream that the first micro-batch takes whole."""
        if self.visited is None:
            return None
        topic = f"{self.out_dir}/visited"
        if not storage.is_complete(self.spark, f"{topic}/part=start"):
            storage.publish(self.visited.select("uri"), topic, "start")
        return storage.read_topic_stream(session, topic, T.StructType([T.StructField("uri", T.StringType())]))

    def start(self, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
        session = self.spark.newSession()  # so that other streams keep their own state store
        for key, value in STATE_STORE.items():
            session.conf.set(key, value)
        stream = storage.read_topic_stream(session, self.fetched_dir, schemas.FETCH, max_files_per_trigger)
        fetches = stream.select("fetch_seq", "uri", "status", F.struct("profile.id", "profile.friends").alias("profile"))
        found = look_up_visits(fetches, self._visited(session), self.prefix)
        writer = found.writeStream.outputMode("update").foreachBatch(self._process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def links(self) -> DataFrame:
        return storage.read_topic(self.spark, f"{self.out_dir}/links", LINK)
