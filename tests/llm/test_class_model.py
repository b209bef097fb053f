"""The class model on made-up texts in which a word's kind decides what follows it."""

import math
import random

from socialrank.llm import class_model
from socialrank.llm.class_model import fit_class_model, score_texts

#: Kinds follow each other in turn.  The first two words of each are frequent, the others rare.
KINDS = [[f"{kind}{i}" for i in range(60)] for kind in ("noun", "verb", "mark")]


def _text(rng, words=30):
    return " ".join(KINDS[k % 3][min(rng.randrange(4), 2) if rng.random() < 0.8 else rng.randrange(60)] for k in range(words))


def test_rare_words_join_the_class_that_their_neighbours_tell(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLASSED", 10)
    monkeypatch.setattr(class_model, "CLASSES", 5)
    rng = random.Random(13)
    docs = spark.createDataFrame([(i, _text(rng)) for i in range(500)], "doc_id long, text string")
    scores = []
    for held in (1 << 16, 40):  # with few words held by tasks, the others are looked up
        monkeypatch.setattr(class_model, "HELD", held)
        model = fit_class_model(docs.where("doc_id < 400"))
        words = model.words.collect()
        assert len(words) == model.distinct and sum(r["n"] for r in words) == model.tokens
        for kind in range(5):
            assert math.isclose(sum(10 ** r["odds"] for r in words if r["class"] == kind) or 1, 1, rel_tol=1e-9)
        rows = score_texts(docs.where("doc_id >= 400"), model).collect()
        assert all(r.n_tokens == 31 for r in rows)
        scores.append((sum(r.score for r in rows), sum(r.base_score for r in rows)))
    assert math.isclose(scores[0][1], scores[1][1], rel_tol=1e-9)
    # a word's kind is worth log10(3) for each of 3,000 words
    assert scores[0][0] > scores[0][1] + 1000 and scores[1][0] > scores[1][1] + 500


def test_unseen_words_cost_more_than_any_seen_one(spark):
    docs = spark.createDataFrame([(1, "a b a b a c"), (2, None), (3, "")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a"), (2, "new"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(asked, fit_class_model(docs)).collect()}
    assert got[2].score < got[1].score < 0 and got[3].score < 0
    assert [got[i].n_known for i in (1, 2, 3)] == [2, 1, 1]


def test_words_that_tasks_do_not_hold_tell_their_class_too(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLASSED", 10)
    monkeypatch.setattr(class_model, "CLASSES", 5)
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, _text(rng) + (" unseen noun59" if i > 180 else "")) for i in range(200)], "doc_id long, text string")
    scores = []
    for held in (1 << 16, 20, 1):
        monkeypatch.setattr(class_model, "HELD", held)
        rows = score_texts(docs, fit_class_model(docs.where("doc_id < 150"))).collect()
        scores.append({r.doc_id: r.score for r in rows})
    for other in scores[1:]:
        assert all(math.isclose(other[i], scores[0][i], rel_tol=1e-9) for i in scores[0])
