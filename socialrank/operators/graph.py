"""Directed multigraph operators: adjacency, degrees, PageRank, delta PageRank, hop distance.

Graphs are vertex and edge DataFrames.  The iterative operators keep edges as rows
(src, dst, weight) rather than adjacency arrays, so a hub's edges are spread over many tasks,
and parallel edges are merged into one weighted row.  Each round's result is checkpointed to
the session's checkpoint folder, so lineage stays short and a lost executor only costs the
current round.  The loop runs on the driver, which only reads a convergence flag per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from socialrank.session import ensure_checkpoint_dir


def build_adjacency(edges: DataFrame) -> DataFrame:
    """One row per source: targets sorted ascending (parallel edges repeated), out_degree."""
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("targets"), F.count(F.lit(1)).alias("out_degree")
    )


def degree_report(edges: DataFrame) -> DataFrame:
    """Per vertex at either end of an edge: out_degree and in_degree (0 when none)."""
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    return ends.groupBy("id").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


def weighted_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, weight): multiplicity of src->dst over src's out-degree.

    Degrees come from an aggregate joined back by src (not a window), so a hub source is
    counted by partial aggregation and split by adaptive skew handling in the join.
    """
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    return mult.join(deg, "src").select("src", "dst", (F.col("m") / F.col("deg")).alias("weight"))


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` to the shared checkpoint folder, cutting lineage, and observe metrics.

    ``metrics`` (aggregate columns) are computed by the same job through an Observation,
    so a round and its convergence test cost one pass.
    """
    obs = Observation() if metrics else None
    if obs is not None:
        df = df.observe(obs, *metrics)
    out = _checkpoint(df)
    return out, (obs.get if obs is not None else {})


class PartitionedEdges:
    """Weighted edges laid out once for many rounds of rank propagation.

    Edges of ordinary sources are hash-partitioned by src and checkpointed with that
    partitioning, so each round shuffles only the (smaller) rank table to meet them.  A hot
    source - one holding more edges than an average partition (1/partitions of all edges) -
    would overload its task; its edges are spread round-robin instead and meet the ranks of
    the hot sources by broadcast.  There are at most ``partitions`` hot sources, so that
    broadcast is bounded.
    """

    def __init__(self, wedges: DataFrame):
        spark = wedges.sparkSession
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        wedges = _checkpoint(wedges)
        total = wedges.count()
        limit = max(1, total // n)
        deg = wedges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
        self.hot_ids = _checkpoint(deg.filter(F.col("_deg") > limit).select("src"))
        self.has_hot = not self.hot_ids.isEmpty()
        adaptive = spark.conf.get("spark.sql.adaptive.enabled")
        # the checkpoint keeps a hash partitioning only when planned without adaptive changes
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            cold = wedges.join(F.broadcast(self.hot_ids), "src", "left_anti") if self.has_hot else wedges
            self.cold = _checkpoint(cold.repartition(n, "src"))
            self.hot = (_checkpoint(wedges.join(F.broadcast(self.hot_ids), "src").repartition(n))
                        if self.has_hot else None)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)

    def spread(self, values: DataFrame, value: str, by: tuple[str, ...] = ()) -> DataFrame:
        """(dst, s): Σ value(src) × weight over edges whose src has a value.

        With ``by`` a source has a value for each of those columns' keys, and so has a target.
        Values of hot sources are then too many to promise a small broadcast.
        """
        vals = values.withColumnRenamed("id", "src")
        sent = ["dst", *by, (F.col(value) * F.col("weight")).alias("c")]
        parts = self.cold.join(vals, "src").select(*sent)
        if self.has_hot:
            hot_vals = vals.join(F.broadcast(self.hot_ids), "src")
            parts = parts.unionByName(self.hot.join(hot_vals if by else F.broadcast(hot_vals), "src").select(*sent))
        return parts.groupBy("dst", *by).agg(F.sum("c").alias("s"))


def pagerank(
    vertices: DataFrame, edges: DataFrame, n: int | None = None, d: float = 0.85, eps: float = 1e-4,
    max_iter: int | None = 10,
) -> DataFrame:
    """Bulk PageRank with the damped update d·Σ rank(u)/out(u) + (1−d)/n.

    Starts at 1/n on every vertex.  A vertex that receives nothing in a round drops out and
    rank leaks through vertices without out-edges, so ranks need not sum to 1.  Stops after a
    round where no vertex ranked before and after moved by more than ``eps``, or after
    ``max_iter`` rounds.  Returns (id, rank).
    """
    spark = vertices.sparkSession
    ids = vertices.select("id").distinct()
    if n is None:
        n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank double")
    ranks = _checkpoint(ids.select("id", F.lit(1.0 / n).alias("rank")))
    return _iterate(weighted_edges(edges), ranks, n, d, eps, max_iter)


def _iterate(wedges: DataFrame, ranks: DataFrame, n: int, d: float, eps: float,
             max_iter: int | None) -> DataFrame:
    edges, turn = PartitionedEdges(wedges), 0
    while max_iter is None or turn < max_iter:
        turn += 1
        new = edges.spread(ranks, "rank").select(
            F.col("dst").alias("id"), (F.lit(d) * F.col("s") + F.lit((1 - d) / n)).alias("rank"))
        # vertices ranked before and after: the largest move decides convergence
        both = new.join(ranks.withColumnRenamed("rank", "_old"), "id", "left")
        moved = F.max(F.abs(F.col("rank") - F.col("_old"))).alias("moved")
        ranks, seen = materialize(both.select("id", "rank", "_old"), moved)
        ranks = ranks.select("id", "rank")
        if seen["moved"] is None or seen["moved"] <= eps:
            break
    return ranks


def delta_pagerank(
    adjacency: DataFrame, n: int | None = None, d: float = 0.85, threshold: float | None = None,
    max_iter: int = 100,
) -> DataFrame:
    """Incremental PageRank that propagates only rank changes above ``threshold``.

    Input rows (src, targets).  Initial ranks: every line sends d/(n·deg) per target and
    (1−d)/n to its own vertex; delta = rank − 1/n.  Each round sends d·delta/deg along the
    edges, keeps sums above the threshold and adds them to the ranks.  Only the shrinking
    delta sets are materialized; the ranks are the initial ranks plus all surviving deltas.
    Returns (id, rank).
    """
    spark = adjacency.sparkSession
    adj = adjacency.select("src", "targets", F.size("targets").alias("deg"))
    if n is None:
        n = adj.select(F.explode(F.array_union(F.array("src"), F.coalesce("targets", F.array())))
                       .alias("id")).distinct().count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank double")
    if threshold is None:
        threshold = 1e-4 / n
    edges = adj.select("src", "deg", F.explode("targets").alias("dst"))
    wedges = PartitionedEdges(edges.groupBy("src", "dst").agg(F.sum(1 / F.col("deg")).alias("weight")))
    sends = edges.select(
        F.col("dst").alias("id"), (F.lit(d / n) / F.col("deg")).alias("v")
    ).unionByName(adj.select(F.col("src").alias("id"), F.lit((1 - d) / n).alias("v")))
    init = _checkpoint(sends.groupBy("id").agg(F.sum("v").alias("rank")))
    deltas = init.select("id", (F.col("rank") - F.lit(1.0 / n)).alias("delta"))
    survived = []
    for _ in range(max_iter):
        deltas, seen = materialize(
            wedges.spread(deltas, "delta").select(F.col("dst").alias("id"), (F.lit(d) * F.col("s")).alias("delta"))
            .filter(F.abs("delta") > threshold),
            F.count(F.lit(1)).alias("n"),
        )
        if not seen["n"]:
            break
        survived.append(deltas)
    if not survived:
        return init
    total = survived[0]
    for more in survived[1:]:
        total = total.unionByName(more)
    added = total.groupBy("id").agg(F.sum("delta").alias("add"))
    return init.join(added, "id", "left").select(
        "id", (F.col("rank") + F.coalesce(F.col("add"), F.lit(0.0))).alias("rank"))


def hop_distance(seeds: DataFrame, edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Least number of directed edges from any seed: (id, hops), seeds at 0.

    Breadth-first: each round sends the newest layer along the edges and keeps vertices not
    reached before.  Edges are laid out once (pinned by src, hot sources split), so a round
    shuffles only the layer; the reached set is the union of stored layers, never rewritten.
    """
    ensure_checkpoint_dir(seeds.sparkSession)
    out = PartitionedEdges(edges.select("src", "dst").distinct().withColumn("weight", F.lit(1.0)))
    layer = _checkpoint(seeds.select(F.col("id")).distinct())
    layers = [layer.withColumn("hops", F.lit(0))]
    reached = layer
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        nxt = out.spread(layer.withColumn("one", F.lit(1.0)), "one").select(F.col("dst").alias("id"))
        nxt, seen = materialize(nxt.join(reached, "id", "left_anti"), F.count(F.lit(1)).alias("n"))
        if not seen["n"]:
            break
        layers.append(nxt.withColumn("hops", F.lit(hop)))
        reached = reached.unionByName(nxt)
        layer = nxt
    result = layers[0]
    for more in layers[1:]:
        result = result.unionByName(more)
    return result.select("id", F.col("hops").cast("int").alias("hops"))
