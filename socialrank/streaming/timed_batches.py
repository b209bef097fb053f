"""The frontier topic handed on in batches, none of which waits longer than a time limit."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from socialrank import schemas
from socialrank.operators.timed_batches import cut_timed_batches
from socialrank.sources import storage
from socialrank.streaming import state

RELEASED = (
    T.StructType().add("entry_seq", "long").add("uri", "string").add("batch_id", "long")
    .add("arrived_ts", "timestamp").add("released_ts", "timestamp")
)


@dataclass
class TimedBatchJob:
    """Frontier topic in, released batches out (``out_dir/batches``, one part for each micro-batch).

    The batch that is still open after a micro-batch is kept as state, with the number of the next batch,
    so a restarted job goes on filling it.  ``release_due`` releases it once its time is up, also if no
    message follows; a caller that keeps the stream running calls it at least as often as the wait.
    """

    spark: SparkSession
    frontier_dir: str
    out_dir: str
    size: int = 30
    wait_s: float = 1800

    @property
    def state_dir(self) -> str:
        return f"{self.out_dir}/_state"

    def _open(self, sequence: int) -> tuple[DataFrame, int, dt.datetime | None]:
        """The open batch left before ``sequence``, its number, and the latest arrival so far."""
        last = state.latest_before(self.spark, self.state_dir, sequence)
        if last is None:
            return self.spark.createDataFrame([], RELEASED), 0, None
        progress = self.spark.read.parquet(f"{last}/{state.MARKER}").first()
        return self.spark.read.schema(RELEASED).parquet(f"{last}/open"), progress["next_id"], progress["latest"]

    def _store(self, sequence: int, left: DataFrame, next_id: int, latest: dt.datetime | None) -> None:
        left.select(RELEASED.fieldNames()).write.mode("overwrite").parquet(f"{self.state_dir}/epoch={sequence}/open")
        # written last: it marks the state complete
        self.spark.createDataFrame([(next_id, latest)], "next_id long, latest timestamp").write.mode("overwrite").parquet(
            f"{self.state_dir}/epoch={sequence}/{state.MARKER}")

    def _process(self, batch: DataFrame, epoch: int) -> None:
        sequence = 2 * epoch
        left, next_id, latest = self._open(sequence)
        arrived = F.greatest("enqueued_ts", F.lit(latest).cast("timestamp"))  # skips a null
        messages = left.select("entry_seq", "uri", F.col("arrived_ts").alias("enqueued_ts")).unionByName(
            batch.select("entry_seq", "uri", arrived.alias("enqueued_ts")))
        cut = cut_timed_batches(messages, self.size, self.wait_s, next_id).checkpoint()
        storage.publish(cut.where("closed").select(RELEASED.fieldNames()), f"{self.out_dir}/batches", f"epoch-{epoch}")
        ends = cut.agg(F.max(F.col("batch_id") + F.col("closed").cast("int")).alias("next_id"), F.max("arrived_ts").alias("latest")).first()
        if ends["latest"] is not None:
            next_id, latest = ends
        self._store(sequence, cut.where("not closed"), next_id, latest)

    def start(self, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
        stream = storage.read_topic_stream(self.spark, self.frontier_dir, schemas.FRONTIER, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self._process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def release_due(self, now: dt.datetime | None = None) -> None:
        """Release the open batch if its time is up at ``now`` (by default the current time), while no micro-batch runs."""
        known = state.epochs(self.spark, self.state_dir)
        if not known:
            return
        sequence = known[-1] | 1
        left, next_id, latest = self._open(known[-1] + 1)
        due = left.agg(F.max("released_ts") < (F.lit(now) if now else F.current_timestamp())).first()[0]
        if due:
            storage.publish(left, f"{self.out_dir}/batches", f"epoch-{sequence // 2}-due")
            self._store(sequence, left.limit(0), next_id + 1, latest)

    def batches(self) -> DataFrame:
        return storage.read_topic(self.spark, f"{self.out_dir}/batches", RELEASED)
