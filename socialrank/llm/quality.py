"""Quality rules as a cascade: rules that reject much for little time are tried first.

A document is kept when it breaks no rule.  The order of the rules doesn't change the verdict,
only how much work it takes, because a document that breaks a rule skips those after it.  The order
comes from a sample, on which each rule is timed and the documents that it rejects are counted.
A rule's counts are part of its condition, so they are made only for documents that reach it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialrank.llm.line_dedup import BLANKS

#: Words in a window that counts as repeated when a text holds it twice.
WINDOW = 5

#: How often a rule is tried on each row of the sample, so that its own time outweighs that of starting a job.
TRIALS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


class TextCounts:
    """Counts of a ``text`` and its ``words``, as columns that cost nothing until they are used."""

    def __init__(self) -> None:
        self.text, self.words = F.col("text"), F.col("words")

    @property
    def n_words(self) -> Column:
        return F.size(self.words).cast("long")

    @property
    def word_chars(self) -> Column:
        return F.char_length(F.array_join(self.words, "")).cast("long")

    @property
    def n_symbols(self) -> Column:
        """Characters of #*$%&|<>."""
        return (F.octet_length(self.text) - F.octet_length(F.regexp_replace(self.text, r"[#*$%&|<>]+", ""))).cast("long")

    @property
    def n_capitals(self) -> Column:
        return F.octet_length(F.regexp_replace(self.text, "[^A-Z]+", "")).cast("long")

    @property
    def _lines(self) -> Column:
        return F.filter(F.split(self.text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    @property
    def n_lines(self) -> Column:
        """Lines with a word."""
        return F.size(self._lines).cast("long")

    @property
    def n_dup_lines(self) -> Column:
        """Lines with a word that equal an earlier line."""
        return _let(self._lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    @property
    def n_repeat_words(self) -> Column:
        """Words in five-word windows that occur twice or more."""
        last = F.size(self.words) - WINDOW

        def window(i: Column) -> Column:
            return F.xxhash64(*[F.get(self.words, i + k) for k in range(WINDOW)])

        def covered(starts: Column) -> Column:
            until_next = F.transform(
                starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
            )
            return F.aggregate(until_next, F.lit(0), lambda a, b: a + b)

        def repeated(placed: Column) -> Column:
            def twice(item: Column, i: Column) -> Column:
                near = [F.get(placed, i + side)["hash"] == item["hash"] for side in (-1, 1)]
                return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

            return F.sort_array(F.transform(F.filter(placed, twice), lambda x: x["at"]))

        def count(windows: Column) -> Column:
            placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
            # only texts with a repeated window have their windows sorted
            some = F.size(F.array_distinct(windows)) < F.size(windows)
            return F.when(some, _let(placed, lambda p: _let(repeated(p), covered))).otherwise(0)

        windows = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window)
        return F.when(last > 0, _let(windows, count)).otherwise(0).cast("long")


@dataclass(frozen=True)
class QualityRule:
    """A document is rejected when ``broken``, a condition on its counts, holds."""

    name: str
    broken: Callable[[TextCounts], Column]


RULES = (
    QualityRule("few_words", lambda t: t.n_words < 10),
    QualityRule("repetitive", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
    QualityRule("symbols", lambda t: 10 * t.n_symbols > 3 * t.n_words),
    QualityRule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.n_lines),
    QualityRule("long_words", lambda t: t.word_chars > 30 * t.n_words),
    QualityRule("shouting", lambda t: 2 * t.n_capitals > t.word_chars),
)

#: Counts that ``judge_quality`` reports.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def split_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and its ``words``, which most rules use; a null text counts as empty."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    bare = F.btrim("text", F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))
    return docs.withColumn("words", words)


def first_broken(rules: Sequence[QualityRule]) -> Column:
    """The name of the first of ``rules`` that a row of ``split_words`` breaks, else null; later rules aren't tried."""
    name = F.lit(None).cast("string")
    for rule in reversed(rules):
        name = F.when(rule.broken(TextCounts()), F.lit(rule.name)).otherwise(name)
    return name


def order_rules(docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 2000) -> list[QualityRule]:
    """``rules`` by documents rejected per second of their own work, judged on about ``sample_rows`` random rows."""
    rows = docs.select("doc_id").count()
    sample = split_words(docs.sample(min(1.0, sample_rows / max(rows, 1)), seed=7)).persist()
    trials = sample.select("text", "words", F.explode(F.sequence(F.lit(1), F.lit(TRIALS))))

    def try_out(broken: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = trials.agg(F.count_if(broken)).first()[0]
        return rejected, time.perf_counter() - began

    nothing = F.octet_length("text") < 0
    try_out(nothing)  # fills the cache
    _, idle = try_out(nothing)
    worth = {}
    for rule in rules:
        rejected, seconds = try_out(rule.broken(TextCounts()))
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def drop_junk(docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that break no rule; nothing is counted after the first broken one."""
    return split_words(docs).where(first_broken(order_rules(docs, rules, sample_rows)).isNull()).select("doc_id", "text")


def judge_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000) -> DataFrame:
    """For every row of ``docs``: doc_id, text, the ``REPORTED`` counts, ``broken`` (a rule, or null) and ``kept``.

    The counts are for reports and are made for all documents, apart from the cascade; ``drop_junk`` does without.
    """
    broken = first_broken(order_rules(docs, rules, sample_rows)).alias("broken")
    counts = [getattr(TextCounts(), name).alias(name) for name in REPORTED]
    return split_words(docs).select("doc_id", "text", *counts, broken).withColumn("kept", F.col("broken").isNull())
