"""Documents that hold benchmark items, also reworded, found through latent semantic vectors.

Texts are compared as passages of a few dozen words, and longer items are cut into parts of no more
words than that, each of which is looked for.  A passage is the TF-IDF vector of the
benchmark's terms in it, projected onto the main singular directions of all passages of the corpus;
these come from one randomised pass over it.  Passages whose latent vector is close to that of an
item's part are candidates.  A candidate counts when enough of the item's words follow in the same order around
it (their longest common subsequence), and, if the item has an answer, when the answer is there
too or the item is there nearly word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialrank.llm.words import chunks, read_words

#: Words in a passage, and in a step from one passage to the next.
PASSAGE, STEP = 32, 8

#: Singular directions, at least, and random directions more than that from which they are found.
DIRECTIONS, SPARE = 64, 8

#: Power of the inverse frequency by which terms are weighed; over 1, what is special to items prevails.
EMPHASIS = 3

#: Least cosine of a candidate for a part as long as a passage, and the least share of the weight of an item's part that its passage must hold.
CLOSE, HEAVY = 0.4, 0.25

#: 64-bit numbers in a signature, which has a bit set for each term that a stretch of text holds.
SIGNED = 8

#: Stretches of up to twice 2**LEVELS steps have signatures; longer ones would have most bits set.
LEVELS = 6

#: Cosines that are computed at a time.
COMPARED = 1 << 21

#: Share of an item's words found from which its answer needn't be there.
VERBATIM = 0.8


class Items(NamedTuple):
    """Benchmark items as word hashes, with the sorted hashes of all their terms."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray


class LatentSpace(NamedTuple):
    """The weight of each term, and its coordinates in the main singular directions.

    Coordinates are divided by the singular values, so that common terms don't drown the others.
    """

    weights: np.ndarray
    basis: np.ndarray


def read_items(benchmark: DataFrame) -> Items:
    """Read ``benchmark`` (item_id, text and optionally answer); items without words are left out."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.select("item_id", F.lower("text").alias("text"), F.lower(answer.cast("string")).alias("answer")).toArrow()
    rows = rows.combine_chunks()

    def split(column: str) -> list[np.ndarray]:
        column = rows[column].combine_chunks() if len(rows) else pa.array([], pa.string())
        hashes, bounds = read_words(column, signs_part=True)
        return [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    found = [x for x in zip(rows["item_id"].to_pylist(), split("text"), split("answer"), strict=True) if len(x[1])]
    ids, words, answers = ([x[i] for x in found] for i in range(3))
    return Items(ids, words, answers, np.unique(np.concatenate([*words, *answers, np.zeros(0, np.uint64)])))


def _passages(texts: pa.Array, terms: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of texts cut into passages of ``size`` words: first text, bounds of texts, terms, passages.

    Terms are each word's place among ``terms``, and len(terms) for other words.  Passages have
    a row of ``size`` terms each, and the last of a text is filled up.
    """
    for first, part in chunks(texts):
        words, bounds = read_words(part, signs_part=True)
        lengths = np.diff(bounds)
        rows = -(-lengths // size)
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        places = np.where(terms[at] == words, at, len(terms)).astype(np.int32)
        table = np.full(rows.sum() * size, len(terms), np.int32)
        table[np.arange(len(words)) + np.repeat((np.cumsum(rows) - rows) * size - bounds[:-1], lengths)] = places
        yield first, bounds, places, table.reshape(-1, size)


def _summed(table: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The sum of the terms' ``vectors`` for each passage; vectors end in a row of zeros."""
    total = vectors[table[:, 0]]
    for column in table.T[1:]:
        total += vectors[column]
    return total


def term_weights(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Inverse frequency of each term over all words of ``docs`` (a term is rarely twice in a passage)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for _, _, places, _ in _passages(batch["text"], terms, PASSAGE):
                total += np.bincount(places, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 1)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return np.log((counts.sum() + PASSAGE) / (counts[:-1] + 1) / PASSAGE + 1) ** EMPHASIS


def latent_space(docs: DataFrame, terms: np.ndarray) -> LatentSpace:
    """Randomised singular value decomposition of the TF-IDF passages A of all ``docs``.

    Tasks add up A'A G for a random matrix G, from which the main eigenvectors of A'A follow
    without a second pass.
    """
    weights = term_weights(docs, terms)
    directions = max(DIRECTIONS, int(len(terms) ** 0.5))  # more terms need more room to stay apart
    width = directions + SPARE
    random = np.random.default_rng(11).standard_normal((len(terms), width))
    names = [f"z{k}" for k in range(width)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms), width))
        factors = np.column_stack([random * weights[:, None], weights**2])
        factors = np.vstack([factors, 0 * factors[:1]]).astype(np.float32)
        for batch in batches:
            for _, _, _, table in _passages(batch["text"], terms, PASSAGE):
                projected = _summed(table, factors)
                projected = projected[:, :-1] / np.maximum(projected[:, -1:], 1e-9)
                rows, columns = np.nonzero(table < len(terms))
                places = table[rows, columns]
                for k, column in enumerate(np.ascontiguousarray(projected.T)):
                    total[:, k] += np.bincount(places, column[rows], len(terms))
        total *= weights[:, None]
        columns = [pa.array(np.arange(len(terms))), *map(pa.array, np.ascontiguousarray(total.T))]
        yield pa.RecordBatch.from_arrays(columns, names=["term", *names])

    parts = docs.select("text").mapInArrow(multiply, "term long, " + ", ".join(f"{n} double" for n in names))
    found = parts.groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    image = np.zeros((len(terms), width))
    image[found["term"].to_numpy()] = np.column_stack([found[n].to_numpy() for n in names])
    span, _ = np.linalg.qr(image)
    inner = (span.T @ image) @ np.linalg.pinv(span.T @ random)
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    main = np.argsort(-values)[:directions]
    scale = np.sqrt(np.maximum(values[main], values.max() * 1e-9))
    return LatentSpace(weights, span @ vectors[:, main] / scale)


def _signatures(table: np.ndarray, known: int) -> np.ndarray:
    """A signature for each row of ``table``, of its terms below ``known``."""
    signed = np.zeros((len(table), SIGNED), np.uint64)
    for column in table.T:
        rows = np.flatnonzero(column < known)
        bits = column[rows] % (64 * SIGNED)
        signed[rows, bits // 64] |= np.uint64(1) << (bits % 64).astype(np.uint64)
    return signed


class _Stretches:
    """Signatures of any stretch of steps, each put together from two that overlap."""

    def __init__(self, steps: np.ndarray):
        levels = [steps]
        for k in range(LEVELS):
            longer = levels[-1].copy()
            longer[: -(1 << k)] |= levels[-1][1 << k :]
            levels.append(longer)
        self.levels = np.array(levels)

    def missing(self, first: np.ndarray, last: np.ndarray, signed: np.ndarray) -> np.ndarray:
        """How many bits of ``signed`` the steps ``first`` to ``last`` lack; 0 for stretches without signature."""
        level = np.log2(last - first + 1).astype(int)
        short = level <= LEVELS
        level = np.minimum(level, LEVELS)
        held = self.levels[level, first] | self.levels[level, last + 1 - (1 << level)]
        return np.bitwise_count(signed & ~held).sum(axis=1, dtype=int) * short


def common_words(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``item``."""
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_ = full
    for word in words.tolist():
        if hit := open_ & where.get(word, 0):
            open_ = (open_ + hit | open_ - hit) & full
    return len(item) - open_.bit_count()


def _holds(words: np.ndarray, answer: np.ndarray) -> bool:
    if len(answer) > len(words):
        return False
    return any((words[i : i + len(answer)] == answer).all() for i in np.flatnonzero(words[: len(words) - len(answer) + 1] == answer[0]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_common: float = 0.6, block: int = 20_000) -> DataFrame:
    """Pairs of a document of ``docs`` (doc_id, text) and an item of ``benchmark`` (item_id, text[, answer]) in it.

    Returns doc_id, item_id, common (share of the item's words found in order) and cosine, one row
    per row of ``docs`` and item found.  Case and signs don't count.  Items are searched in blocks of
    ``block``, which bounds what each task has to hold.  Null and empty texts hold nothing.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, common double, cosine double"
    blocks = max(1, -(-benchmark.count() // block))
    found = docs.sparkSession.createDataFrame([], schema)
    for n in range(blocks):
        items = read_items(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n))
        if items.ids:
            found = found.unionByName(_search(docs, items, latent_space(docs, items.terms), min_common, schema))
    return found


def _search(docs: DataFrame, items: Items, space: LatentSpace, min_common: float, schema: str) -> DataFrame:
    vectors = np.column_stack([space.basis * space.weights[:, None], space.weights**2])
    vectors = np.vstack([vectors, 0 * vectors[:1]]).astype(np.float32)
    places = [np.searchsorted(items.terms, words) for words in items.words]
    sizes = np.array([len(p) for p in places])
    parts_of = [np.array_split(p, -(-len(p) // PASSAGE)) for p in places]
    item_of = np.repeat(np.arange(len(places)), [len(p) for p in parts_of])
    targets = np.array([vectors[part].sum(axis=0) for parts in parts_of for part in parts])
    targets, needed = targets[:, :-1], HEAVY * targets[:, -1]
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    # other words fill the rest of a passage that holds a short part, and turn its vector away
    close = CLOSE * np.sqrt([len(part) / PASSAGE for parts in parts_of for part in parts]).astype(np.float32)
    signed = np.vstack([np.bitwise_or.reduce(_signatures(p[:, None], len(items.terms)), axis=0) for p in places])

    def candidates(bounds: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Text, first word, item and cosine of passages close to a part of an item, with enough of its words around."""
        steps = -(-np.diff(bounds) // STEP)
        owner = np.repeat(np.arange(len(steps)), steps)
        opening = np.cumsum(steps) - steps
        parts = _summed(table, vectors)
        whole = parts.copy()
        for k in range(1, PASSAGE // STEP):  # a passage is a few steps of the same text
            same = owner[k:] == owner[:-k]
            whole[:-k][same] += parts[k:][same]
        chosen = np.flatnonzero(whole[:, -1] >= needed.min())
        latent, mass = whole[chosen, :-1], whole[chosen, -1]
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        stretches = _Stretches(_signatures(table, len(items.terms)))
        rows = max(1, COMPARED // len(targets))
        for at in range(0, len(chosen), rows):
            cosines = latent[at : at + rows] @ targets.T
            p, target = np.divmod(np.flatnonzero(cosines >= close), len(targets))
            heavy = mass[at + p] >= needed[target]
            p, target = p[heavy], target[heavy]
            passage, item = chosen[at + p], item_of[target]
            text = owner[passage]
            reach = -(-sizes[item] // STEP)
            first = np.maximum(opening[text], passage - reach)
            last = np.minimum(opening[text] + steps[text] - 1, passage + PASSAGE // STEP + reach)
            # each missing bit is a word that can't be found, so this drops no leak
            enough = sizes[item] - stretches.missing(first, last, signed[item]) >= min_common * sizes[item] - 1e-6
            starts = bounds[text] + (passage - opening[text]) * STEP
            found = (text, starts, item, cosines[p, target])
            yield from zip(*(x[enough].tolist() for x in found), strict=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for first, bounds, known, table in _passages(batch["text"], items.terms, STEP):
                for text, at, item, cosine in candidates(bounds, table):
                    if best.get((first + text, item), (0, 0))[0] == 1:
                        continue
                    target, answer = places[item], items.answers[item]
                    low = max(bounds[text], at - len(target))
                    high = min(bounds[text + 1], at + PASSAGE + len(target))
                    # stretches of three times the item, as the few words of a short one soon turn up in longer ones
                    starts = range(low, max(low + 1, high - 2 * len(target)), len(target))
                    stretches = [known[a : min(a + 3 * len(target), high)] for a in starts]
                    common, best_at = max((common_words(target, words), -k) for k, words in enumerate(stretches))
                    share, around = common / len(target), stretches[-best_at]
                    if share < min_common or share <= best.get((first + text, item), (0, 0))[0]:
                        continue
                    if share >= VERBATIM or not len(answer) or _holds(around, np.searchsorted(items.terms, answer)):
                        best[first + text, item] = (share, cosine)
            rows = pa.array([row for row, _ in best], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(rows),
                    pa.array([items.ids[item] for _, item in best], out_kind),
                    pa.array([share for share, _ in best.values()], pa.float64()),
                    pa.array([cosine for _, cosine in best.values()], pa.float64()),
                ],
                names=["doc_id", "item_id", "common", "cosine"],
            )

    out_kind = pa.array(items.ids).type
    return docs.mapInArrow(search, schema)
