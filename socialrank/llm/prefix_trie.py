"""Conversations as a trie of shared beginnings, with totals for every branch.

Conversations that begin with the same turns share the nodes for them, so work on a shared beginning
(a cached prompt, say) has to be done once.  A node is known by its depth and a 128-bit hash of its
turns: the exclusive or of the hashes of all turns so far with their positions.  That makes a parent's
hash computable from its child, and lets beginnings be hashed in pieces that are put together later, so
neither texts nor whole conversations have to come together in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialrank.llm.tree_contraction import subtree_totals
from socialrank.llm.words import settled
from socialrank.operators.numbering import number_rows

#: Turns of a conversation that are hashed together.
PIECE = 4096

#: Range of conversation numbers that are listed in one row.
LISTED = 4096


def read_turns(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) in order: conv_id, pos from 1, size (UTF-8 bytes of the text), h1 and h2.

    Turns are ordered by number, those without one first; equal numbers by role, then by a digest of
    the text.  Null roles and texts are empty.  Repeated rows are turns of their own; rows without a
    conv_id are left out.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
    )
    return number_rows(turns, ["turn", "role", "h1", "h2"], group=["conv_id"], name="pos", start=1).drop("turn", "role")


def _beginnings(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, pos, size, h1, h2) with the node that each leads to, and the one above."""
    marked = turns.select(
        "conv_id", "pos", "size", F.floor(F.col("pos") / PIECE).alias("piece"),
        F.xxhash64("pos", "h1", "h2").alias("h1"), F.xxhash64(F.lit(1), "pos", "h1", "h2").alias("h2"),
    )
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = marked.groupBy("conv_id", "piece").agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")])
    # only long conversations have a piece after the first
    later = pieces.join(pieces.where("piece > 0").select("conv_id").distinct(), "conv_id", "left_semi")
    later = later.select("conv_id", "piece", *[F.bit_xor(h).over(before).alias(f"{h}_before") for h in ("h1", "h2")])
    so_far = Window.partitionBy("conv_id", "piece").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    joined = marked.join(later, ["conv_id", "piece"], "left")
    sums = [F.bit_xor(h).over(so_far).bitwiseXOR(F.coalesce(f"{h}_before", F.lit(0))).alias(f"{h}_all") for h in ("h1", "h2")]
    node = F.struct(F.col("pos").alias("depth"), F.col("h1_all").alias("h1"), F.col("h2_all").alias("h2"))
    above = F.struct((F.col("pos") - 1).alias("depth"), *[F.col(f"{h}_all").bitwiseXOR(F.col(h)).alias(h) for h in ("h1", "h2")])
    return joined.select("*", *sums).select("conv_id", "pos", "size", node.alias("node"), above.alias("above"))


def _digests(ends: DataFrame) -> DataFrame:
    """For each node of ``ends`` (node, conv_id), the SHA-256 of its conversations' numbers in order, joined by commas.

    A node's numbers are first joined in short lists; one task then reads these lists in order and
    keeps no more than the state of the hash.
    """
    lists = ends.groupBy("node", F.floor(F.col("conv_id") / LISTED).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("listed")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for now, listed in zip(batch["node"].to_pylist(), batch["listed"].to_pylist(), strict=True):
                if now == node:
                    state.update(b",")
                else:
                    if node is not None:
                        nodes.append(node)
                        digests.append(state.hexdigest())
                    node, state = now, hashlib.sha256()
                state.update(listed.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, batch["node"].type), pa.array(digests, pa.string())], names=["node", "ends"])
            kind = batch["node"].type
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], kind), pa.array([state.hexdigest()])], names=["node", "ends"])

    kind = ends.schema["node"].dataType.simpleString()
    return lists.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digest, f"node {kind}, ends string")


def build_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of the conversations in ``turns`` (conv_id, pos from 1 without gaps, size, h1, h2), a row for each node.

    ``conversations`` (conv_id, turns) lists them all with their number of turns, also those without any.
    Returns conv_id, the smallest of those that begin with the node's turns, its members; depth;
    parent_conv_id; n_convs, how many members; n_children; n_leaves, childless nodes in its subtree;
    saved_tokens, the bytes of turns in its subtree that other members need not repeat; and ends_sha256, a
    digest of the members that end there.  The root stands for no turn.  Without conversations there is
    no node.
    """
    rows = settled(_beginnings(turns))
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"))
    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    nodes = rows.groupBy("node", "above").agg(*members, F.max("size").alias("size"))
    top = conversations.agg(*members).where("n_convs > 0").select(
        root.alias("node"),
        # always null; Spark 4.1 loses track of a plain null's column when stored rows are read twice
        F.when(F.col("n_convs") < 0, root).alias("above"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("size"),
    )
    nodes = nodes.unionByName(top).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("size")).drop("size")
    totals = subtree_totals(nodes, ["saved_tokens"])

    sizes = conversations.where("turns > 0").select(F.col("conv_id").alias("whole"), "turns")
    last = rows.join(sizes, (F.col("conv_id") == F.col("whole")) & (F.col("pos") == F.col("turns")))
    ends = last.select("node", "conv_id").unionByName(conversations.where("turns = 0").select(root.alias("node"), "conv_id"))
    digests = settled(_digests(ends)).withColumnRenamed("node", "end")
    parents = totals.where("children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        totals.join(digests, F.col("node") == F.col("end"), "left")
        .join(parents, F.col("above") == F.col("parent"), "left")
        .select(
            "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
            F.col("leaves").alias("n_leaves"), "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def branch_conversations(turns: DataFrame, group: int = 5, most: int = 9) -> tuple[DataFrame, DataFrame]:
    """Conversations that branch off from the first of each ``group`` by number, as turns and conversations of a trie.

    Conversation c takes its first h turns from conversation c - c % ``group`` (all if it has fewer), and
    its own from turn h + 1 on, where h is the CRC-32 of c's decimal number modulo ``most``.
    """
    turns = settled(turns)
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % most
    first = F.col("conv_id") - F.col("conv_id") % group
    own = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"))
    held = own.where(F.col("conv_id") % group == 0).select(F.col("conv_id").alias("first"), F.col("own").alias("firsts"))
    taken = F.least(F.col("shared"), F.coalesce("firsts", F.lit(0)))
    convs = settled(
        own.withColumns({"shared": shared, "from": first}).join(held, F.col("from") == F.col("first"), "left")
        .select("conv_id", "shared", taken.alias("taken"), (taken + F.greatest(F.col("own") - F.col("shared"), F.lit(0))).alias("turns"))
    )
    numbers = F.explode(F.sequence(F.lit(1 - group), F.lit(group - 1)))
    heads = (
        turns.where((F.col("conv_id") % group == 0) & (F.col("pos") < most)).withColumn("step", numbers)
        .withColumns({"first": F.col("conv_id"), "conv_id": F.col("conv_id") + F.col("step")})
        .where((first == F.col("first")) & (F.col("pos") <= shared)).drop("first", "step")
        .join(convs.select("conv_id"), "conv_id", "left_semi")
    )
    tails = turns.where(F.col("pos") > shared).join(convs.select("conv_id", "shared", "taken"), "conv_id")
    tails = tails.withColumn("pos", F.col("pos") - F.col("shared") + F.col("taken")).drop("shared", "taken")
    return heads.unionByName(tails), convs.select("conv_id", "turns")
