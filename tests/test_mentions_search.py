"""Mention authority, post search and tokenizing on a four-post corpus with known values."""

import numpy as np
import pytest

from socialrank.functions.text import UNICODE_TERM, tokens
from socialrank.operators import mentions as mn
from socialrank.operators import search as sx
from socialrank.schemas import POSTS

# post id, author, mentions (id, screen name), text
POSTS_ROWS = [
    (1, 10, [20], "mars rover lands"),
    (2, 20, [10, 20], "mars mars mission"),
    (3, 30, [20], "rover photos"),
    (4, 10, [20], "rover photos"),
]


def posts_df(spark, rows=POSTS_ROWS):
    data = [(pid, text, (author, f"user{author}"), ([(m, f"user{m}") for m in ments],), None)
            for pid, author, ments, text in rows]
    return spark.createDataFrame(data, POSTS)


def test_mention_edges_drop_self_mentions_and_repeats(spark):
    got = {(r["src"], r["dst"]) for r in mn.mention_edges(posts_df(spark)).collect()}
    assert got == {(10, 20), (20, 10), (30, 20)}


def test_authority_fixed_point(spark):
    p = posts_df(spark)
    got = {r["user_id"]: r["rank"] for r in mn.mention_authority(mn.mention_edges(p), mn.user_directory(p)).collect()}
    assert got[10] == pytest.approx(0.475439, rel=1e-4)
    assert got[20] == pytest.approx(0.491228, rel=1e-4)
    assert got[30] == pytest.approx(0.033333, rel=1e-4)


def test_authority_matches_linear_solve_on_random_graph(spark):
    rng = np.random.default_rng(7)
    edges = {(int(a), int(b)) for a, b in rng.integers(0, 40, size=(150, 2)) if a != b}
    df = spark.createDataFrame(sorted(edges), "src long, dst long")
    got = {r["user_id"]: r["rank"] for r in mn.mention_authority(df).collect()}
    users = sorted({u for e in edges for u in e})
    idx = {u: i for i, u in enumerate(users)}
    m, alpha = len(users), 0.1
    out = {u: sum(1 for s, _ in edges if s == u) for u in users}
    a = np.zeros((m, m))
    for s, d in edges:
        a[idx[d], idx[s]] += 1.0 / out[s]
    exact = np.linalg.solve(np.eye(m) - (1 - alpha) * a, np.full(m, alpha / m))
    for u in users:
        assert got[u] == pytest.approx(exact[idx[u]], rel=1e-3)


def test_unit_vectors_and_scores(spark):
    p = mn.distinct_posts(posts_df(spark))
    tf = sx.term_frequencies(p)
    idf = sx.inverse_doc_frequencies(tf, 4)
    vec = {(r["doc_id"], r["term"]): r["weight"] for r in sx.tfidf_vectors(tf, idf).collect()}
    assert vec[(1, "mars")] == pytest.approx(0.439704, abs=1e-6)
    assert vec[(1, "lands")] == pytest.approx(0.879407, abs=1e-6)
    assert vec[(3, "photos")] == pytest.approx(0.923610, abs=1e-6)
    q = spark.createDataFrame([(1, "mars rover")], "query_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in sx.cosine_scores(sx.query_vectors(q, idf), sx.tfidf_vectors(tf, idf)).collect()}
    assert scores == pytest.approx({1: 0.476070, 2: 0.653091, 3: 0.146944, 4: 0.146944}, abs=1e-6)


def test_search_cut_comes_before_authority_tie_break(spark, tmp_path):
    from socialrank.plans import search as plan

    folder = str(tmp_path)
    posts_df(spark).write.parquet(f"{folder}/posts.parquet")
    spark.createDataFrame([(1, "mars rover")], "query_id long, text string").write.parquet(
        f"{folder}/search_queries.parquet")
    order = [r["post_id"] for r in plan.search_posts_job(spark, folder).orderBy("rank").collect()]
    assert order == [2, 1, 4, 3]
    cut = [r["post_id"] for r in plan.search_posts_job(spark, folder, k=3).orderBy("rank").collect()]
    assert cut == [2, 1, 3]


def test_unknown_and_empty_queries_have_no_vector(spark):
    p = mn.distinct_posts(posts_df(spark))
    idf = sx.inverse_doc_frequencies(sx.term_frequencies(p), 4)
    q = spark.createDataFrame([(1, ""), (2, "!!!"), (3, "zzzqqq"), (4, "  MARS  ")], "query_id long, text string")
    got = {(r["query_id"], r["term"]) for r in sx.query_vectors(q, idf).collect()}
    assert got == {(4, "mars")}


def test_tokenizers(spark):
    # made-up strings for the tokenizer: a handle, punctuation only, an accented word, Cyrillic
    df = spark.createDataFrame([("@Bob hi!",), ("!!!",), ("für",), ("Привет Мир",)], "t string")
    ascii_terms = [r[0] for r in df.select(tokens("t")).collect()]
    assert ascii_terms == [["bob", "hi"], [], ["f", "r"], []]
    uni = [r[0] for r in df.select(tokens("t", UNICODE_TERM)).collect()]
    assert uni == [["bob", "hi"], [], ["für"], ["привет", "мир"]]


def test_authority_on_real_posts_matches_linear_solve(spark):
    from socialrank.plans import mentions as plan
    from tests.conftest import data_dir

    got = {r["user_id"]: r["rank"] for r in plan.mention_authority_job(spark, data_dir("sf0.01")).collect()}
    edges = [(r["src"], r["dst"]) for r in plan.mention_edges_job(spark, data_dir("sf0.01")).collect()]
    users = sorted({u for e in edges for u in e})
    idx = {u: i for i, u in enumerate(users)}
    m, alpha = len(users), 0.1
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    a = np.zeros((m, m))
    for s, d in edges:
        a[idx[d], idx[s]] += 1.0 / out[s]
    exact = np.linalg.solve(np.eye(m) - (1 - alpha) * a, np.full(m, alpha / m))
    for u in users:
        assert got[u] == pytest.approx(exact[idx[u]], rel=1e-3)
    assert all(v == 0.0 for u, v in got.items() if u not in idx)
