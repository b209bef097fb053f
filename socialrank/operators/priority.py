"""A queue of profiles waiting to be fetched, the most linked first.

The queue is a table of ids and links, stored in levels by the order of magnitude of the links.  Taking
the first rows reads the link counts to find where they end, and then only the levels above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialrank.operators.numbering import number_rows


def store_queue(waiting: DataFrame, path: str) -> DataFrame:
    """Write ``waiting`` (id, links) as a queue to ``path`` and read it from there."""
    level = F.floor(F.log2("links")).cast("int")
    # each level is written by several tasks, as most ids have few links
    waiting.withColumn("level", level).repartition("level", F.pmod(F.xxhash64("id"), F.lit(64))).write.mode(
        "overwrite").partitionBy("level").parquet(path)
    return read_queue(waiting.sparkSession, path)


def read_queue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("id long, links long, level int").parquet(path)


def take_first(queue: DataFrame, share: float = 0.5, capacity: int | None = None) -> DataFrame:
    """The (id, links) with the most links, ties by smaller id: a share of the queue, rounded up, or ``capacity`` if less.

    Counts per number of links tell with how many links the taken rows end.  Only ids with exactly that
    many are put in order, by ranges over all tasks, so no task sorts the queue.
    """
    counts = queue.groupBy("links", "level").agg(F.count(F.lit(1)).alias("n"))
    # windows without a partition are fine here: n links in all make fewer than 2 * sqrt(n) different counts
    wanted = F.ceil(F.sum("n").over(Window.partitionBy()) * F.lit(share))
    if capacity is not None:
        wanted = F.least(wanted, F.lit(capacity))
    upto = F.sum("n").over(Window.orderBy(F.desc("links")))
    last = counts.select("links", "level", (wanted - upto + F.col("n")).alias("left"), "n").where("left between 1 and n").first()
    if last is None:
        return queue.select("id", "links").limit(0)
    more = queue.where((F.col("level") >= last["level"]) & (F.col("links") > last["links"])).select("id", "links")
    ties = queue.where((F.col("level") == last["level"]) & (F.col("links") == last["links"])).select("id", "links")
    if last["left"] < last["n"]:
        ties = number_rows(ties, ["id"], name="place").where(F.col("place") < last["left"]).drop("place")
    return more.unionByName(ties)
