"""A class-based bigram language model in the manner of Brown et al.

The most frequent words are grouped into classes by exchange: each word in turn moves to the class that
makes the corpus most likely, until few words move.  Every other word then joins the class that its
neighbours make most likely.  The probability of a word is that of its class after the class before it,
times that of the word within its class.  Words never seen share the probability that words seen only
once have in the corpus.

Words, their counts and their classes stay in Spark, however many there are.  Only the bigram counts
among the most frequent words, whose number is bounded, come to the process that finds the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialrank.llm.words import chunks, mixed, read_words, settled

#: Words that are put into classes by exchange, and the number of classes.
CLASSED, CLASSES = 1024, 48

#: Words whose counts and classes every task holds; those of others are joined.
HELD = 1 << 16

#: Sweeps over all classed words, at most.
SWEEPS = 8

#: Weight of a class's overall share against what follows the class before it.
PRIOR = 5.0

#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 1 << 20

END = mixed(np.array([1 << 63], np.uint64))


class ClassModel(NamedTuple):
    """``words`` (word, n, class, odds) of the whole corpus, and what tasks hold of it.

    These are the most frequent words with their counts, classes and log10 odds within the class, the
    log10 odds of each class after another, and the log10 odds of a word never seen.  The last class is
    that of words whose neighbours have none.
    """

    words: DataFrame
    tokens: int
    distinct: int
    held: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    odds: np.ndarray
    transitions: np.ndarray
    unseen: float


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For chunks of texts, the word hashes with an end token after each text, and the texts' bounds."""
    for _, part in chunks(texts):
        words, bounds = read_words(part)
        yield np.insert(words, bounds[1:], END[0]), bounds + np.arange(len(bounds))


def _places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word among the sorted ``known`` ones; their number for others."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, len(known))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        words, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return words, np.bincount(back, np.concatenate([p[1] for p in parts])).astype(np.int64)

    def batch(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    parts, size = [], 0
    for texts in batches:
        for words, _ in _tokens(texts["text"]):
            parts.append(np.unique(words, return_counts=True))
            size += len(parts[-1][0])
            if size > GATHERED:
                parts = [merged(parts)]
                size = len(parts[0][0])
                if size > GATHERED // 2:
                    yield batch(*parts.pop())
                    size = 0
    if parts:
        yield batch(*merged(parts))


def _count_bigrams(docs: DataFrame, classed: np.ndarray) -> np.ndarray:
    """How often each classed word follows another; all other words count as one."""
    side = len(classed) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(side * side, np.int64)
        for batch in batches:
            for words, _ in _tokens(batch["text"]):
                places = _places(classed, words)
                before = np.concatenate([_places(classed, END), places[:-1]])  # a text follows an end
                total += np.bincount(before * side + places, minlength=side * side)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    found = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(side * side)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(side, side)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each row of ``bigrams`` such that class bigrams predict them well.

    The last row stands for all unclassed words and keeps the last class to itself.
    """
    side = len(bigrams)
    free = max(1, min(classes, side) - 1)
    rank = np.argsort(np.argsort(-bigrams[:-1].sum(axis=1), kind="stable"))
    own = np.append(rank % free, free)
    table = np.zeros((free + 1, free + 1))
    np.add.at(table, (own[:, None], own[None, :]), bigrams)

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for word in range(side - 1):
            old, self_ = own[word], bigrams[word, word]
            after = np.bincount(own, bigrams[word], free + 1)
            before = np.bincount(own, bigrams[:, word], free + 1)
            after[old] -= self_
            before[old] -= self_
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            score = (gain(table + after) - gain(table)).sum(axis=1) + (gain(table.T + before) - gain(table.T)).sum(axis=1)
            corner = np.diag(table)
            score += gain(corner + after + before + self_) - gain(corner + after) - gain(corner + before) + gain(corner)
            score -= gain(rows + after.sum() + self_) - gain(rows) + gain(columns + before.sum() + self_) - gain(columns)
            new = int(np.argmax(score[:free]))
            if score[new] <= score[old] + 1e-9:
                new = old
            own[word] = new
            moved += new != old
            table[new] += after
            table[:, new] += before
            table[new, new] += self_
        if moved <= side // 200:
            break
    return own


def _transitions(table: np.ndarray) -> np.ndarray:
    """Log10 odds of each class (column) after another (row), smoothed by how frequent it is."""
    share = (table.sum(axis=0) + 1) / (table.sum() + len(table))
    return np.log10((table + PRIOR * share) / (table.sum(axis=1, keepdims=True) + PRIOR))


def _classes_by_neighbours(docs: DataFrame, classed: np.ndarray, classes: np.ndarray, transitions: np.ndarray) -> DataFrame:
    """The likeliest class of each word that is not ``classed``, by the classes next to it: word, class."""
    last = len(transitions) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in _tokens(batch["text"]):
                places = _places(classed, words)
                own = np.concatenate([classes[_places(classed, END)], classes[places]])
                at = np.flatnonzero(places[:-1] == len(classed))  # the end of a text is no word
                names, word = np.unique(words[at], return_inverse=True)
                # classes before a word count from 0, those after it from last
                sides = np.concatenate([own[at], own[at + 2] + last])
                kept = np.concatenate([own[at], own[at + 2]]) < last
                pairs, n = np.unique((np.tile(word, 2) * 2 * last + sides)[kept], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[pairs // (2 * last)].view(np.int64)), pa.array(pairs % (2 * last)), pa.array(n)],
                    names=["word", "near", "n"],
                )

    #: for each class nearby, the log10 odds that a class stands there
    fits = np.vstack([transitions[:last, :last], transitions[:last, :last].T])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["near"]
            table = np.zeros((len(near), 2 * last))
            found = near.flatten()
            table[near.value_parent_indices().to_numpy(), found.field("near").to_numpy()] = found.field("n").to_numpy()
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array((table @ fits).argmax(axis=1))], names=["word", "class"])

    pairs = docs.select("text").mapInArrow(count, "word long, near long, n long").groupBy("word", "near").agg(F.sum("n").alias("n"))
    # a word has at most two entries for each class
    return pairs.groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("near")).mapInArrow(choose, "word long, class long")


def _far_words(
    held: np.ndarray, classes: np.ndarray, words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict[str, pa.ListArray]]:
    """The class before each word and its own, -1 for words that tasks don't hold, and what is left to look up.

    Those are each text's ``far`` words, with the classes ``before`` and ``after`` them, and pairs of far words
    that follow each other, ``first`` and ``second``.
    """
    near = np.append(classes, -1)[_places(held, np.concatenate([END, words, END]))]  # a text follows an end
    own = near[1:-1]
    far = own < 0
    at = np.flatnonzero(far)
    pairs = np.flatnonzero(far[:-1] & far[1:])

    def lists(places: np.ndarray, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, bounds).astype(np.int32)), pa.array(values))

    return near[:-2], own, {
        "far": lists(at, words[at].view(np.int64)),
        "before": lists(at, near[at].astype(np.int16)),
        "after": lists(at, near[at + 2].astype(np.int16)),
        "first": lists(pairs, words[pairs].view(np.int64)),
        "second": lists(pairs, words[pairs + 1].view(np.int64)),
    }


#: Columns of ``_far_words``.
FAR = "far array<bigint>, before array<smallint>, after array<smallint>, first array<bigint>, second array<bigint>"


def _look_up(texts: DataFrame, words: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """The far words of ``texts`` with what ``words`` says of them, and the classes of pairs of far words.

    Nulls stand for words that ``words`` doesn't have.
    """
    far = texts.select(*keep, F.inline(F.arrays_zip("far", "before", "after"))).withColumnRenamed("far", "word")
    pairs = texts.select(*keep, F.inline(F.arrays_zip("first", "second")))
    for end in ("first", "second"):
        known = words.select(F.col("word").alias(end), F.col("class").alias(f"{end}_class"))
        pairs = pairs.join(known, end, "left").drop(end)
    return far.join(words, "word", "left"), pairs


def _count_classes(docs: DataFrame, words: DataFrame, held: np.ndarray, classes: np.ndarray, number: int) -> np.ndarray:
    """How often each class follows another; classes of words that tasks don't hold are looked up in ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(number * number, np.int64)
        names = ["far", "before", "after", "first", "second", "held"]
        for batch in batches:
            for tokens, _ in _tokens(batch["text"]):
                before, own, far = _far_words(held, classes, tokens, np.array([0, len(tokens)]))
                total += np.bincount((before * number + own)[(before >= 0) & (own >= 0)], minlength=number * number)
                yield pa.RecordBatch.from_arrays([*far.values(), pa.array([[]], pa.list_(pa.int64()))], names=names)
        *_, none = _far_words(held, classes, np.zeros(0, np.uint64), np.array([0, 0]))
        yield pa.RecordBatch.from_arrays([*none.values(), pa.array([total.tolist()], pa.list_(pa.int64()))], names=names)

    texts = settled(docs.select("text").mapInArrow(count, f"{FAR}, held array<bigint>"))
    far, pairs = _look_up(texts, words.select("word", "class"))
    sides = F.array(
        F.when(F.col("before") >= 0, F.col("before") * F.lit(number) + F.col("class")),
        F.when(F.col("after") >= 0, F.col("class") * F.lit(number) + F.col("after")),
    )
    links = far.select(F.explode(sides).alias("pair")).unionByName(
        pairs.select((F.col("first_class") * F.lit(number) + F.col("second_class")).alias("pair"))
    )
    links = links.where("pair is not null").groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    held_links = texts.select(F.posexplode("held").alias("pair", "n")).groupBy("pair").agg(F.sum("n").alias("n"))
    found = links.unionByName(held_links).toArrow()
    return np.bincount(found["pair"].to_numpy(), found["n"].to_numpy(), number * number).reshape(number, number)


def fit_class_model(docs: DataFrame) -> ClassModel:
    """Learn from the texts of ``docs`` (text; other columns are ignored); null texts count as empty."""
    spark, docs = docs.sparkSession, docs.select(F.col("text").cast("string").alias("text"))
    counts = docs.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = settled(counts)
    tokens, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    top = counts.orderBy(F.desc("n"), "word").limit(CLASSED).toArrow()
    classed = np.sort(top["word"].to_numpy().view(np.uint64))
    bigrams = _count_bigrams(docs, classed)
    classes = exchange_classes(bigrams)
    number = int(classes.max()) + 1
    table = np.zeros((number, number))
    np.add.at(table, (classes[:, None], classes[None, :]), bigrams)

    core = spark.createDataFrame(
        list(zip(classed.view(np.int64).tolist(), classes[:-1].tolist(), strict=True)), "word long, class long"
    )
    if number > 1:
        core = core.unionByName(_classes_by_neighbours(docs, classed, classes, _transitions(table)))
    words = settled(counts.join(core, "word", "left").withColumn("class", F.coalesce("class", F.lit(number - 1))))
    sums = words.groupBy("class").agg(F.sum("n").alias("sum"))
    words = settled(words.join(F.broadcast(sums), "class").select("word", "n", "class", F.log10(F.col("n") / F.col("sum")).alias("odds")))

    # the end of a text is always held, so that words beside it need no other text
    is_end = F.col("word") == int(END.view(np.int64)[0])
    top = words.orderBy(F.desc(is_end), F.desc("n"), "word").limit(HELD).toArrow()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    held, n, own, odds = (top[c].to_numpy()[order] for c in ("word", "n", "class", "odds"))
    held = held.view(np.uint64)
    # what words seen once have is kept for those never seen
    unseen = (once + 1) / (tokens + 2)
    transitions = _transitions(_count_classes(docs, words, held, own, number)) + np.log10(1 - unseen)
    return ClassModel(words, tokens, distinct, held, n, own, odds, transitions, float(np.log10(unseen / (distinct + 1))))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probabilities of each text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, n_tokens (words and one end), n_known (those seen when
    learning), base_score (words on their own, with 0.5 added to each count) and score (the class
    model).  Null and empty texts have an end token only.
    """
    parts, last = model._replace(words=None), len(model.transitions) - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, within = np.append(np.log10(parts.counts + 0.5), 0), np.append(parts.odds, 0)
        for batch in batches:
            row = 0
            for words, bounds in _tokens(batch["text"]):
                before, own, far = _far_words(parts.held, parts.classes, words, bounds)
                places, held = _places(parts.held, words), own >= 0
                steps = np.where(held & (before >= 0), parts.transitions[before, own], 0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in
                        (np.ones(len(words), np.int64), held.astype(np.int64), alone[places], steps + within[places])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(bounds) - 1), *map(pa.array, sums), *far.values()],
                    names=["doc_id", "n_tokens", "n_known", "base", "classed", *far],
                )
                row += len(bounds) - 1

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, base double, classed double, {FAR}"
    # row numbers have to stay as they are once given, so the rows are written first
    rows = settled(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    far, pairs = _look_up(rows, model.words, "row")
    steps = F.array(*[F.lit(x) for x in model.transitions.ravel().tolist()])

    def step(before: Column, after: Column) -> Column:
        return F.get(steps, (before * F.lit(last + 1) + after).cast("int"))

    # words never seen have no class: after them, classes are as likely as after the last one
    n, own = F.coalesce("n", F.lit(0)), F.coalesce("class", F.lit(last))
    here = F.when(F.col("n").isNull(), F.lit(model.unseen)).otherwise(
        F.col("odds") + F.when(F.col("before") >= 0, step(F.col("before"), own)).otherwise(0.0))
    following = F.when(F.col("after") >= 0, step(own, F.col("after"))).otherwise(0.0)
    others = far.select("row", F.log10(n + 0.5).alias("alone"), (here + following).alias("within"), (n > 0).cast("long").alias("seen"))
    between = F.coalesce(step(F.coalesce("first_class", F.lit(last)), F.col("second_class")), F.lit(0.0))
    others = others.unionByName(pairs.select("row", F.lit(0.0).alias("alone"), between.alias("within"), F.lit(0).cast("long").alias("seen")))
    others = others.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("alone", "within", "seen")])
    all_odds = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return rows.select("row", "doc_id", "n_tokens", "n_known", "base", "classed").join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("alone", F.lit(0.0)) - F.col("n_tokens") * all_odds).alias("base_score"),
        (F.col("classed") + F.coalesce("within", F.lit(0.0))).alias("score"),
    )
