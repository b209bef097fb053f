"""Ranked search against a plain loop over all documents, on texts made up here."""

import math
import random
import re
from collections import Counter

import numpy as np

from socialrank.llm import ball_tree
from socialrank.llm.ball_tree import BallTree, Vectors, search_ranked


def _terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def _plain(docs, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 10 + 90 * c.total() * n // max(1, length)
            score = 0
            for t in set(_terms(text)):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_search_equals_a_plain_loop(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["É", "Word", "x-y"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 30, 300])))) for i in range(500)]
    docs += [(1000 + i, "w5 w77 same, Same") for i in range(40)] + [(7, "w5 w77"), (7, "w5 w77"), (None, "w77"), (8, None), (9, "")]
    docs.append((10, "w77 " * 100_000))
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(30)]
    items += [(40, "same w77 w77"), (41, None), (42, ""), (43, "found nowhere")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as rank").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = _plain(docs, items, 10)
    monkeypatch.setattr(ball_tree, "TREE_DOCS", 100)
    for query_bytes in (1 << 20, 1000):
        assert sorted(map(tuple, search_ranked(table, asked, 10, query_bytes).collect())) == want
    assert search_ranked(table.limit(0), asked).count() == search_ranked(table, asked.limit(0)).count() == 0


def test_balls_far_from_the_query_are_left_out():
    rng = np.random.default_rng(8)
    topic = np.arange(2000) % 20
    columns = (topic[:, None] * 10 + rng.random((2000, 10)).argsort(axis=1)[:, :5]).ravel()
    vectors = Vectors(np.arange(2001) * 5, columns, rng.integers(1, 10**12, len(columns)))
    tree = BallTree(vectors, 200, leaf=20)
    ids = rng.permutation(2000)
    for asked in (np.array([3, 5, 7]), np.array([191, 199]), np.array([0, 50, 100, 150])):
        scores = [int(vectors.values[5 * i : 5 * i + 5][np.isin(columns[5 * i : 5 * i + 5], asked)].sum()) for i in range(2000)]
        best, scored = tree.best(asked, 10, ids, [])
        assert best == sorted((-s, int(i)) for s, i in zip(scores, ids, strict=True) if s)[:10]
        assert scored < 1000
