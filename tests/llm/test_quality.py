"""The quality cascade against a plain count, and how much of it a rejected text goes through."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from socialrank.llm.quality import RULES, QualityRule, drop_junk, first_broken, judge_quality, split_words


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def plain_verdict(text):
    words, chars, symbols, lines, repeated_lines, repeated = plain_counts(text)
    capitals = len(re.findall("[A-Z]", text or ""))
    return not (words < 10 or 100 * repeated > 20 * words or 10 * symbols > 3 * words
                or 2 * repeated_lines > lines or chars > 30 * words or 2 * capitals > chars)


def made_up_texts():
    draw = random.Random(8)
    parts = ["a", "b", "word", "Ünï", "LOUD", "#", "**", "x" * 90, " ", "  ", "\n", "\n\n", "\t", "\x0b", "\x1c", "\r\n", "😀"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(60))) for _ in range(300)]
    clean = [" ".join(f"word{draw.randrange(500)}" for _ in range(40)) for _ in range(50)]
    return [None, "", " \n ", "one two three four five", "same old line\n" * 5000, *texts, *clean]


def test_counts_and_verdicts_equal_plain_ones(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        counts = r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words
        assert (counts, r.kept) == (plain_counts(text), plain_verdict(text)), repr(text)[:200]
    kept = {i for i, text in enumerate(texts) if plain_verdict(text)}
    assert {r.doc_id for r in drop_junk(docs).collect()} == kept and kept


def test_rejected_texts_skip_the_rules_that_follow(spark):
    def refuse(counts):
        return F.raise_error(F.concat(F.lit("reached by "), counts.text)).cast("boolean")

    rules = (RULES[0], QualityRule("costly", refuse))
    texts = split_words(spark.createDataFrame([(1, "few words"), (2, "a b c d e f g h i j k")], "doc_id long, text string"))
    assert texts.where("doc_id = 1").select(first_broken(rules)).first()[0] == "few_words"
    with pytest.raises(PySparkException, match="reached by a b c"):
        texts.select(first_broken(rules)).collect()
