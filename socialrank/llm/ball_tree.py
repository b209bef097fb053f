"""Ranked lexical search: the exact best documents for each query text, found through ball trees.

A document's vector has a weighted frequency for each of its terms, so its score for a query is the
inner product with the query's terms.  All weights are whole numbers, which makes scores exact.

Each task reads its documents block by block, arranges a block in a tree of balls and follows the most
promising ball first.  A ball has a centre, a radius that holds all vectors below it, and its reach from
the centre along each term.  No vector in it can score more than the centre does, plus the radius times
the query's length, or plus the reach along the query's terms, which is less where vectors are sparse.
Once that is below the k-th best score so far, the rest of the tree is left out.  Bounds are rounded up,
so nothing is lost.  A task hands on no more than k documents a query.

Only terms that queries hold are kept of a document.  Queries are searched in blocks of bounded size,
each of which reads the documents twice: for the frequencies of its terms, and to search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialrank.llm.words import chunks, read_words

#: Bytes of query texts searched at once, about.
QUERY_BYTES = 4 << 20

#: Documents of a tree, its vectors' entries (about), and documents of its smallest balls.
TREE_DOCS, TREE_ENTRIES, LEAF_DOCS = 8192, 1 << 20, 64

#: Groups that the tasks' results for a query are first reduced in.
PARTIALS = 64

_LAST = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """Query texts: their ids, the sorted hashes of all their terms, and each one's places in them."""

    ids: pa.Array
    terms: np.ndarray
    places: list[np.ndarray]


class Vectors(NamedTuple):
    """Sparse rows of whole numbers: row k has ``values`` in ``columns`` from ``bounds[k]`` to ``bounds[k + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        at, bounds = ranges(self.bounds[rows], self.bounds[rows + 1])
        return Vectors(bounds, self.columns[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Each row's inner product with a dense vector."""
        sums = np.zeros(len(self.columns) + 1, np.result_type(vector, self.values))
        np.cumsum(self.values * vector[self.columns], out=sums[1:])
        return np.diff(sums[self.bounds])


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges one after another, and the bounds of each."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds


class BallTree:
    """A tree of balls around sparse vectors, as arrays with one entry a ball; ball 0 holds them all."""

    def __init__(self, vectors: Vectors, width: int, leaf: int = LEAF_DOCS) -> None:
        self.first: list[int] = []
        self.last: list[int] = []
        self.below: list[tuple[int, int] | None] = []
        self.radius: list[float] = []
        centres: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rows = np.arange(len(vectors.bounds) - 1)
        open_ = [(0, len(rows), -1)]
        while open_:
            first, last, above = open_.pop()
            ball = len(self.first)
            if above >= 0:
                other = self.below[above]
                self.below[above] = (ball, ball) if other is None else (other[0], ball)
            inside = vectors.take(rows[first:last])
            size = last - first
            centre = np.bincount(inside.columns, inside.values, width) / max(1, size)
            squares = np.bincount(
                np.repeat(np.arange(size), np.diff(inside.bounds)), inside.values.astype(np.float64) ** 2, size
            )
            away = squares - 2 * _products(inside, centre) + centre @ centre
            # sums of doubles are off by far less than this share of their largest parts
            slack = 1e-11 * (squares.max(initial=0) + centre @ centre)
            self.first.append(first)
            self.last.append(last)
            self.below.append(None)
            self.radius.append(math.sqrt(max(0.0, away.max(initial=0)) + slack))
            held = np.flatnonzero(centre)
            most = np.zeros(width, np.int64)
            np.maximum.at(most, inside.columns, inside.values)
            centres.append((held, centre[held], most[held] - centre[held]))
            if size > leaf and away.max() > slack:
                # the line between two vectors far apart parts the others in halves
                line = np.zeros(width)
                one = inside.take(away.argmax(keepdims=True))
                line[one.columns] = one.values
                far = squares - 2 * _products(inside, line)
                two = inside.take(far.argmax(keepdims=True))
                line[two.columns] -= two.values
                rows[first:last] = rows[first:last][np.argsort(_products(inside, line), kind="stable")]
                middle = (first + last) // 2
                open_ += [(middle, last, ball), (first, middle, ball)]
        self.rows = rows
        self.vectors = vectors.take(rows)
        ball_of = np.repeat(np.arange(len(centres)), [len(held) for held, *_ in centres])
        columns, middles, reaches = (np.concatenate(x) for x in zip(*centres, strict=True))
        order = np.argsort(columns, kind="stable")
        self._balls, self._middles, self._reaches = ball_of[order], middles[order], reaches[order]
        self._starts = np.searchsorted(columns[order], np.arange(width + 1))

    def bounds(self, columns: np.ndarray) -> np.ndarray:
        """For each ball, what no vector in it can exceed when summed over ``columns``."""
        at, _ = ranges(self._starts[columns], self._starts[columns + 1])
        middle = np.bincount(self._balls[at], self._middles[at], len(self.radius))
        reach = np.bincount(self._balls[at], self._reaches[at], len(self.radius))
        return (middle + np.minimum(reach, math.sqrt(len(columns)) * np.array(self.radius))) * (1 + 1e-9) + 1

    def best(self, columns: np.ndarray, k: int, ids: np.ndarray, known: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], int]:
        """``known`` with better rows taken in, and how many rows were scored.

        Both lists hold up to ``k`` pairs of the negative sum over ``columns`` and the row's id, least
        first, so the smaller id comes first where sums are equal.  Sums of 0 don't count.
        """
        bounds = self.bounds(columns)
        asked = np.zeros(len(self._starts) - 1, np.int64)
        asked[columns] = 1
        scored = 0
        heap = [(-bounds[0], 0)]
        while heap:
            bound, ball = heapq.heappop(heap)
            if len(known) == k and bound > known[-1][0]:
                break
            if self.below[ball]:
                for part in self.below[ball]:
                    heapq.heappush(heap, (-bounds[part], part))
                continue
            first, last = self.first[ball], self.last[ball]
            a, b = self.vectors.bounds[first], self.vectors.bounds[last]
            rows = Vectors(self.vectors.bounds[first : last + 1] - a, self.vectors.columns[a:b], self.vectors.values[a:b])
            scores = rows.times(asked)
            scored += last - first
            good = np.flatnonzero(scores >= (-known[-1][0] if len(known) == k else 1))
            if len(good) > k:
                good = good[np.lexsort([ids[self.rows[first + good]], -scores[good]])[:k]]
            if len(good):
                found = zip((-scores[good]).tolist(), ids[self.rows[first + good]].tolist(), strict=True)
                known = sorted([*known, *found])[:k]
        return known, scored


def _products(vectors: Vectors, vector: np.ndarray) -> np.ndarray:
    """Inner products whose error stays small against the row's own size."""
    rows = np.repeat(np.arange(len(vectors.bounds) - 1), np.diff(vectors.bounds))
    return np.bincount(rows, vectors.values * vector[vectors.columns], len(vectors.bounds) - 1)


def _read_queries(queries: DataFrame) -> Queries:
    table = queries.toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    words, bounds = read_words(texts, signs_part=True)
    terms = np.unique(words)
    places = [np.searchsorted(terms, np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return Queries(table["item_id"].combine_chunks() if table.num_rows else pa.array([]), terms, places)


def _read_counts(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, Vectors]]:
    """For consecutive texts: the first one's number, all their lengths in terms, and how often each has ``terms``."""
    for first, part in chunks(texts):
        words, bounds = read_words(part, signs_part=True)
        places = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        at = np.flatnonzero(terms[places] == words)
        rows = np.searchsorted(bounds, at, "right") - 1
        keys, counts = np.unique(rows * len(terms) + places[at], return_counts=True)
        rows, columns = np.divmod(keys, len(terms))
        yield first, np.diff(bounds), Vectors(np.searchsorted(rows, np.arange(len(part) + 1)), columns, counts)


class Weights(NamedTuple):
    """Documents with terms, terms in all of them, and the weight of each query term."""

    docs: int
    length: int
    terms: np.ndarray

    def weigh(self, lengths: np.ndarray, counts: Vectors) -> Vectors:
        """Counts turned into the whole numbers that make up a score; those of 0 are left out."""
        norm = np.repeat(10 + 90 * lengths * self.docs // max(1, self.length), np.diff(counts.bounds))
        values = self.terms[counts.columns] * (1_000_000_000 * counts.values // (1000 * counts.values + 8 * norm))
        kept = np.concatenate([[0], np.cumsum(values > 0)])
        return Vectors(kept[counts.bounds], counts.columns[values > 0], values[values > 0])


def weigh_terms(docs: DataFrame, terms: np.ndarray) -> Weights:
    """Weights of ``terms`` (sorted hashes) by how many texts of ``docs`` hold each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, lengths, counts in _read_counts(batch["text"], terms):
                held[:-2] += np.bincount(counts.columns, minlength=len(terms))
                held[-2:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term bigint, n bigint")
    found = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(terms) + 2, np.int64)
    held[found["term"].to_numpy()] = found["n"].to_numpy()
    n = int(held[-2])
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held[:-2].tolist()]
    return Weights(n, int(held[-1]), np.array(weights, np.int64))


def search_ranked(docs: DataFrame, queries: DataFrame, k: int = 10, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best texts of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  Terms are runs of letters, digits and non-ASCII
    characters with A-Z lower-cased; how often a query repeats one doesn't count.  Documents score by
    how often they hold a query's terms, rare terms more and long documents less, always in whole
    numbers; equal scores rank by doc_id, those without one last.  Documents that score 0 are left out,
    so a query without terms (or null) returns nothing.  Repeated rows count, and are returned, like
    different ones.  Other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    queries = queries.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    kind = queries.schema["item_id"].dataType.simpleString()
    blocks = max(1, -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes))
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for n in range(blocks):
        block = _read_queries(queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n))
        if len(block.terms):
            out = out.unionByName(_search(docs, block, weigh_terms(docs, block.terms), k, kind))
    return out


def _search(docs: DataFrame, queries: Queries, weights: Weights, k: int, kind: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.places]
        for ids, vectors in _blocks(batches, queries.terms, weights):
            held, columns = np.unique(vectors.columns, return_inverse=True)
            if not len(held):
                continue
            tree = BallTree(vectors._replace(columns=columns), len(held))
            for n, places in enumerate(queries.places):
                asked = np.minimum(np.searchsorted(held, places), len(held) - 1)
                asked = asked[held[asked] == places]
                if len(asked):
                    best[n], _ = tree.best(asked, k, ids, best[n])
        query = np.repeat(np.arange(len(best)), [len(b) for b in best])
        ids = np.array([i for b in best for _, i in b], np.int64)
        scores = np.array([-s for b in best for s, _ in b], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), queries.ids.take(pa.array(query)), pa.array(ids, mask=ids == _LAST), pa.array(scores)],
            names=["query", "item_id", "doc_id", "score"],
        )

    found = docs.mapInArrow(search, f"query bigint, item_id {kind}, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # the tasks' results for a query are as many as the tasks, so they are reduced in two steps
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTIALS))
    few = found.withColumn("rank", F.row_number().over(Window.partitionBy("query", part).orderBy(*order))).where(F.col("rank") <= k)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _blocks(batches: Iterator[pa.RecordBatch], terms: np.ndarray, weights: Weights) -> Iterator[tuple[np.ndarray, Vectors]]:
    """Ids and vectors of the documents that hold any of ``terms``, in blocks fit for a tree."""
    ids: list[np.ndarray] = []
    parts: list[Vectors] = []
    docs = entries = 0
    for batch in batches:
        numbers = batch["doc_id"].fill_null(_LAST).to_numpy(zero_copy_only=False)
        for first, lengths, counts in _read_counts(batch["text"], terms):
            vectors = weights.weigh(lengths, counts)
            some = np.flatnonzero(np.diff(vectors.bounds))
            ids.append(numbers[first + some])
            parts.append(vectors.take(some))
            docs += len(some)
            entries += len(vectors.columns)
            if docs >= TREE_DOCS or entries >= TREE_ENTRIES:
                yield np.concatenate(ids), _joined(parts)
                ids, parts, docs, entries = [], [], 0, 0
    if docs:
        yield np.concatenate(ids), _joined(parts)


def _joined(parts: list[Vectors]) -> Vectors:
    ends = np.cumsum([0, *[len(p.columns) for p in parts]])
    bounds = [p.bounds[1:] + end for p, end in zip(parts, ends, strict=False)]
    return Vectors(np.concatenate([[0], *bounds]), np.concatenate([p.columns for p in parts]), np.concatenate([p.values for p in parts]))
