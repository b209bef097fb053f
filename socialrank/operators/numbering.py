"""Consecutive row numbers in a global or per-group order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task, and over a
partitioned window it moves a whole group into one task.  Here rows are range-partitioned on
(group, order) so that a hot group spreads over many tasks, each partition numbers its own
rows, and a small table of per-(partition, group) counts - at most partitions + groups rows -
supplies the offsets.  The numbered rows are checkpointed so that counts and offsets are
taken from one materialization.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialrank.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id(): partition id << 33 | position in partition

#: Offset tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_OFFSETS_MAX_ROWS = 1_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    group: list[str] | tuple[str, ...] = (),
    name: str = "row_num",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + rank of the row within its group by ``order``.

    ``order`` should make rows unique up to identical rows; ties between different rows are
    numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + [_as_col(o) for o in order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_pid", F.shiftright("_rid", _POS_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    stats = tagged.groupBy("_pid", *group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]
    stats = stats.select(
        F.col("_pid").alias("_spid"), *renamed, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    if stats.count() <= BROADCAST_OFFSETS_MAX_ROWS:
        stats = F.broadcast(stats)
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_pid") == F.col("_spid")] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)],
    )
    numbered = tagged.join(stats, cond, "inner").select(
        *[F.col(c) for c in df.columns],
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(start)).alias(name),
    )
    return numbered
