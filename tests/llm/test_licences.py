"""Licence scans against plain searches, on texts made up here."""

import random

import pytest

from socialrank.llm.licence_texts import NOTICES
from socialrank.llm.licences import SuffixAutomaton, scan_licences

SCHEMA = "doc_id long, text string"


def test_matching_statistics_are_the_longest_runs_of_any_text():
    rng = random.Random(5)
    for _ in range(200):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(1, 12))] for _ in range(3)]
        automaton = SuffixAutomaton()
        for text in texts:
            automaton.add(text)
        runs = {tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        read = [rng.randrange(4) for _ in range(30)]
        for end, (_, length) in enumerate(automaton.statistics(read), 1):
            assert length == max((k for k in range(1, end + 1) if tuple(read[end - k : end]) in runs), default=0)


def test_every_place_of_a_name_is_found(spark):
    rng = random.Random(6)
    names = [("ab", "a b"), ("bab", "b A b"), ("aa", "a a a"), ("é", "é-b")]
    texts = [" ".join(rng.choice(["a", "B", "é", "x", "a,"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(5)
    for row in scan_licences(docs, names, []).collect():
        words = texts[row.doc_id].lower().replace(",", "").split()
        want = []
        for label, name in names:
            name = name.lower().replace("-", " ").split()
            want += [(k, k + len(name), label) for k in range(len(words)) if words[k : k + len(name)] == name]
        assert (row.n_words, [(s.start, s.end, s.label) for s in row.licences]) == (len(words), sorted(want))


def test_changed_notices_are_chained_and_parts_of_them_are_not_enough(spark):
    notice = dict(NOTICES)["mit"].split()
    changed = ["Ours"] * 50 + notice[:20] + ["never"] * 5 + notice[22:60] + notice[64:] + ["code"] * 50
    rows = [(1, " ".join(changed)), (2, " ".join(notice[:30])), (3, " ".join(notice[40:] + ["x"] * 40 + notice[:40]))]
    rows.append((4, " ".join((notice + ["x"] * 3) * 40)))
    found = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, SCHEMA), []).collect()}
    (span,) = found[1]
    assert (span.label, span.start) == ("mit", 50)
    assert span.end > 50 + len(notice) - 10 and 0.85 < span.covered < 1
    assert found[2] == found[3] == []
    assert len(found[4]) == 40 and {s.covered for s in found[4]} == {1.0}


def test_odd_rows_have_no_licence_and_none_is_lost(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "MIT License"), (3, "MIT"), (4, "mit\nLICENSE " * 50_000)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n_words", "'x' as licences")
    got = sorted((r.doc_id or 0, r.n_words, len(r.licences)) for r in scan_licences(docs).collect())
    assert got == [(0, 2, 1), (1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 1, 0), (4, 100_000, 50_000)]
    assert scan_licences(docs.limit(0)).count() == 0
    (row,) = scan_licences(spark.createDataFrame([(5, "no two words in order")], SCHEMA)).collect()
    assert (row.n_words, row.licences) == (5, [])


def test_names_of_one_word_are_refused(spark):
    with pytest.raises(ValueError):
        scan_licences(spark.createDataFrame([], SCHEMA), [("x", "word")])
