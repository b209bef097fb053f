"""Totals of all subtrees of a forest, by parallel tree contraction.

Each round first compresses chains of nodes that have one child each: every node of a chain looks past
its child to the child's own target, which doubles its reach each time, until all of them point to the
node below the chain.  Then the round rakes the leaves: their parents take over their totals.  A chain
of any length goes in one round and at least half of the other nodes are leaves, so the rounds grow with
the logarithm of the nodes, whatever the tree's shape.  Going back through the rounds, the nodes of a
chain get their totals from the node below it.

Every step is a join or a grouping of whole tables, stored in the checkpoint folder before the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialrank.llm.steps import stored_steps
from socialrank.llm.words import settled


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _children(nodes: DataFrame, counted: Column, **sums: Column) -> DataFrame:
    """For each parent: how many of its children are ``counted``, which one if it is one, and sums over all children."""
    fields = nodes.schema["node"].dataType.fieldNames()
    # of a single child, the least values are its own; unlike those of a struct they need no sorting
    only = F.struct(*[F.min(F.when(counted, F.col("node")[f])).alias(f) for f in fields])
    return nodes.where("link is not null").groupBy(F.col("link").alias("parent")).agg(
        F.count_if(counted).alias("kids_left"), only.alias("only_left"), *[F.sum(v).alias(k) for k, v in sums.items()]
    )


def _compress(nodes: DataFrame, sums: list[str], stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Nodes with one child, each with the node below its chain (``only``) and the sums down to there.

    ``top`` tells the first node of each chain.
    """
    single = nodes.where("kids = 1")
    followers = single.select(F.col("only").alias("follower"))
    moving = stored(
        single.join(followers, F.col("node") == F.col("follower"), "left")
        .withColumns({"top": F.col("follower").isNull(), "moving": F.lit(True)})
        .drop("follower")
    )
    arrived: list[DataFrame] = []
    while not moving.isEmpty():
        ahead = _union([*arrived, moving]).select(
            F.col("node").alias("hop"), F.col("only").alias("hop_only"), *[F.col(c).alias(f"hop_{c}") for c in sums]
        )
        moved = stored(
            moving.join(ahead, F.col("only") == F.col("hop"), "left")
            .withColumns({c: F.col(c) + F.coalesce(f"hop_{c}", F.lit(0)) for c in sums})
            .withColumns({"moving": F.col("hop").isNotNull(), "only": F.coalesce("hop_only", "only")})
            .select(moving.columns)
        )
        arrived.append(moved.where("not moving"))
        moving = moved.where("moving")
    return _union([*arrived, moving])


def _rake(nodes: DataFrame, chains: DataFrame, sums: list[str], stored: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The leaves left without ``chains``, and the other nodes once they have taken over what hung below them."""
    tops = chains.where("top").select(
        F.col("only").alias("below"), F.col("link").alias("over"), *[F.col(c).alias(f"raked_{c}") for c in sums]
    )
    is_leaf = F.col("kids") == 0
    rest = stored(
        nodes.where("kids != 1").join(tops, F.col("node") == F.col("below"), "left")
        .withColumn("link", F.when(F.col("below").isNull(), F.col("link")).otherwise(F.col("over")))
        .withColumns({f"raked_{c}": F.coalesce(f"raked_{c}", F.lit(0)) + F.when(is_leaf, F.col(c)).otherwise(0) for c in sums})
        .drop("below", "over")
    )
    below = _children(rest, ~is_leaf, **{f"from_{c}": F.col(f"raked_{c}") for c in sums})
    left = (
        rest.where(~is_leaf).join(below, F.col("node") == F.col("parent"))
        .withColumns({c: F.col(c) + F.col(f"from_{c}") for c in sums})
        .withColumns({"kids": F.col("kids_left"), "only": F.col("only_left")})
    )
    return rest.where(is_leaf), stored(left.select(nodes.columns))


def subtree_totals(tree: DataFrame, sums: list[str]) -> DataFrame:
    """``tree`` with ``sums`` added up over each node's subtree, itself included, and its children and leaves.

    ``tree`` has a row for each node: ``node`` (a struct of numbers that identifies it), ``above`` (its
    parent's, null for a root), the columns ``sums`` without nulls, and others, which pass through.
    Returned besides are ``children``, how many a node has, and ``leaves``, the childless nodes in its
    subtree.  Every parent has to have a row, and no node may be below itself.
    """
    with stored_steps(tree.sparkSession, "subtree_totals") as stored:
        return settled(_contract(tree, sums, stored))


def _contract(tree: DataFrame, sums: list[str], stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    nodes = tree.withColumn("link", F.col("above"))
    counts = _children(nodes, F.lit(True))
    kids = F.coalesce("kids_left", F.lit(0))
    nodes = stored(
        nodes.join(counts, F.col("node") == F.col("parent"), "left")
        .withColumns({"kids": kids, "children": kids, "leaves": (kids == 0).cast("long"), "only": F.col("only_left")})
        .drop(*counts.columns)
    )
    sums = [*sums, "leaves"]
    rounds: list[tuple[DataFrame, DataFrame]] = []
    while not nodes.isEmpty():
        chains = _compress(nodes, sums, stored)
        leaves, nodes = _rake(nodes, chains, sums, stored)
        rounds.append((chains, leaves))
    columns = [*tree.columns, "children", "leaves"]
    known = [nodes.select(columns)]
    for chains, leaves in reversed(rounds):
        known.append(leaves.select(columns))
        totals = _union(known).select(F.col("node").alias("end"), *[F.col(c).alias(f"end_{c}") for c in sums])
        expanded = chains.join(totals, F.col("only") == F.col("end")).withColumns({c: F.col(c) + F.col(f"end_{c}") for c in sums})
        known.append(stored(expanded.select(columns)))
    return _union(known)
