"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full sets confirm them.

A document is the set of its distinct five-word shingles.  Two documents are linked when the
Jaccard similarity of their sets reaches the threshold, and components of linked documents are
groups of copies.

* Documents with the same set are merged first, so thousands of exact copies cost one.
* An odd sketch keeps, for each of its bits, the parity of how many sampled shingles fall on it.
  The exclusive or of two sketches then is the sketch of the symmetric difference, whose size
  bounds the similarity.  The sample holds a document's smallest shingle hashes: all of a short
  document, and those below a power of two for long ones.  For short documents the test never
  rejects a linked pair.
* A bucket of documents with an equal band isn't expanded into all its pairs.  Each member is
  first compared with the bucket's smallest document.  Then only members still outside the
  bucket's largest component are compared with the rest, so no link between components is lost.

With 20 bands of 4 values a pair at similarity 0.85 is missed with a chance of 4 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from socialrank.llm.words import mixed, read_shingles, settled

WIDTH, BANDS, ROWS = 5, 20, 4

#: Bits of an odd sketch in 64-bit words, and the most shingles sampled into the finer of the two.
SKETCH_WORDS, SAMPLE = 16, 256

_SALTS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

_SIGNATURE = (
    "doc_id long, n_shingles long, set_a long, set_b long, level int, odd array<long>, bands array<long>"
)


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    low = np.full(len(_SALTS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[at : at + 4096] * _SALTS[:, None]).min(axis=1), out=low)
    return low


def _odd_sketch(shingles: np.ndarray, level: int) -> np.ndarray:
    """Parities of the shingles whose ``level`` lowest bits are zero."""
    chosen = shingles[(shingles & np.uint64((1 << level) - 1)) == 0]
    bits = np.bincount((chosen >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(values.view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sizes, set_a, set_b, levels, odd, bands = [], [], [], [], [], []
        for shingles in read_shingles(batch["text"], WIDTH):
            n = len(shingles)
            level = max(0, (n - 1) // SAMPLE).bit_length()
            sizes.append(n)
            levels.append(level)
            set_a.append(shingles.sum(dtype=np.uint64))
            set_b.append(mixed(shingles).sum(dtype=np.uint64))
            # at an odd level the finer sketch comes second, so that equal levels stand at equal places
            odd.append(np.concatenate([_odd_sketch(shingles, level + level % 2), _odd_sketch(shingles, level | 1)]))
            key = places.copy()
            if n:
                for column in _min_hashes(shingles).reshape(BANDS, ROWS).T:
                    key = mixed(key + column)
                bands.append(key)
            else:
                bands.append(key[:0])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(np.array(set_a, np.uint64).view(np.int64)),
                pa.array(np.array(set_b, np.uint64).view(np.int64)),
                pa.array(levels, pa.int32()),
                _lists(odd),
                _lists(bands),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "level", "odd", "bands"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], _lists(list(read_shingles(part["text"], WIDTH)))], names=["doc_id", "shingles"]
            )


def _may_be_linked(a: str, b: str, share: Fraction) -> Column:
    """Whether sizes and odd sketches of the documents in structs ``a`` and ``b`` allow a link."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    sizes = (F.least(n, m) * share.denominator) >= (F.greatest(n, m) * share.numerator)

    level = F.greatest(f"{a}.level", f"{b}.level")
    place = level % 2 * SKETCH_WORDS
    odd = F.lit(0)
    for k in range(SKETCH_WORDS):
        odd = odd + F.bit_count(F.get(f"{a}.odd", place + k).bitwiseXOR(F.get(f"{b}.odd", place + k)))
    # |A xor B| <= (|A| + |B|) * (1 - s) / (1 + s); a sample of it strays by six deviations at most
    most = (n + m) * float((1 - share) / (1 + share))
    sampled = most / F.pow(F.lit(2.0), level)
    return sizes & (odd <= F.when(level == 0, most).otherwise(sampled + 6 * F.sqrt(sampled) + 6))


def components(links: DataFrame) -> DataFrame:
    """The smallest id of each vertex's component, for ``links`` (a, b).

    Returns (id, component) for every vertex but the smallest of its component.  Each round
    links the larger neighbours of every vertex to its smallest neighbour, and then the smaller
    ones, until only stars around the smallest vertices are left.
    """
    edges, before = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")), None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.min("to").alias("least")).select("id", F.least("id", "least").alias("least"))
        larger = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        ends = F.explode(F.array("id", "to")).alias("id")
        edges = larger.join(least, "id").select(ends, F.col("least").alias("to")).where("id != to").distinct()
        seen = Observation()
        edges = settled(edges.observe(seen, F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(id, to))").alias("sum")))
        if not seen.get["n"] or seen.get == before:
            return edges.withColumnRenamed("to", "component")
        before = seen.get


def _confirmed(pairs: DataFrame, docs: DataFrame, share: Fraction) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles array<long>")
    sets = settled(sets)
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return both.where(F.col("common") * share.denominator >= union * share.numerator).select("a", "b")


def near_duplicates(docs: DataFrame, min_jaccard: str | float = "0.85") -> DataFrame:
    """Group near copies among ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, the document's own included) and kept (doc_id = component_id).
    Documents without words (null, empty or blank texts) are linked with nothing.  Rows that
    repeat a doc_id count as one document.  Rows without a doc_id are linked with nothing: their
    component_id is null, and they are kept.
    """
    share = Fraction(str(min_jaccard))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = settled(docs.mapInArrow(_signatures, _SIGNATURE))
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    classes = settled(worded.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep")))
    worded = worded.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    sketches = worded.select("doc_id", F.struct("n_shingles", "level", "odd").alias("sketch")).dropDuplicates(["doc_id"])
    first, second = (sketches.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    members = worded.select("doc_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    shared = settled(members.join(sizes.where("pivot < last").drop("last"), "band"))

    to_pivot = (
        shared.where("pivot < doc_id").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
        .join(first, "a").join(second, "b")
        .where(_may_be_linked("sketch_a", "sketch_b", share))
        .select("a", "b")
    )
    links = settled(_confirmed(settled(to_pivot), docs, share))

    found = components(links)
    placed = settled(
        shared.join(found, F.col("doc_id") == F.col("id"), "left").select(
            "band", "doc_id", F.coalesce("component", "doc_id").alias("part")
        )
    )
    largest = (
        placed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
    )
    placed = placed.join(largest.select("band", "main"), "band")
    strays = placed.where("part != main").select("band", F.col("doc_id").alias("a"), F.col("part").alias("part_a"))
    others = placed.select("band", F.col("doc_id").alias("b"), F.col("part").alias("part_b"), "main")
    across = (
        strays.join(first, "a").join(others.join(second, "b"), "band")
        .where("part_a != part_b and (part_b = main or b < a)")
        .where(_may_be_linked("sketch_a", "sketch_b", share))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    links = found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(
        _confirmed(settled(across), docs, share)
    )

    found = components(links).withColumnRenamed("id", "rep")
    grouped = classes.join(found, "rep", "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component_id")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return signed.select("doc_id", "n_shingles", "set_a", "set_b").join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce(own, "doc_id"), F.lit(True)).alias("kept"),
    )
