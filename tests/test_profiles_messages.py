"""Stored search indexes and ranks, topic authority, broker messages and live retries."""

import datetime as dt
import json
import math

import pytest
import regex

from socialrank import schemas
from socialrank.operators import mentions
from socialrank.operators.frontier import never_fetched
from socialrank.operators.mentions import topic_authority
from socialrank.plans import crawl, search
from socialrank.sources.messages import decode_messages, encode_messages
from tests.conftest import data_dir

NOON = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)


def test_second_search_reads_the_stored_index(spark, tmp_path):
    folder, index = data_dir("sf0.001"), str(tmp_path / "index")
    first = search.search_posts_job(spark, folder, index_dir=index).collect()
    # new queries on a folder without posts: only the index can answer
    spark.read.parquet(f"{folder}/search_queries.parquet").write.parquet(str(tmp_path / "search_queries.parquet"))
    second = search.search_posts_job(spark, str(tmp_path), index_dir=index).collect()
    assert first and sorted(first) == sorted(second)


def test_topic_authority_follows_mentions(spark):
    # made-up posts: 10 mentions 20, 20 and 30 mention each other, 40 is alone
    posts = [(1, 10, [20]), (2, 20, [30]), (3, 30, [20]), (4, 40, []), (5, None, [10])]
    posts = spark.createDataFrame(
        [(i, "", (u, "n"), ([(m, "n") for m in ms],), NOON) for i, u, ms in posts], schemas.POSTS)
    scores = spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.3), (2, 4, 0.1), (2, 5, 9.0)], "query_id long, doc_id long, score double")
    got = {(r.query_id, r.user_id): r.authority for r in topic_authority(scores, posts).collect()}
    into = 0.9 * 0.1 / (1 - 0.81)
    want = {(1, 10): 0.1, (1, 20): into, (1, 30): 0.9 * into, (2, 10): 0.075, (2, 20): 0.75 * into,
            (2, 30): 0.675 * into, (2, 40): 0.025}
    assert got == pytest.approx(want, rel=1e-3)


def test_topic_authority_rounds_hold_only_mentioned_users(spark, monkeypatch):
    # made-up posts: 10 and 30 mention 20
    posts = [(1, 10, [20]), (2, 20, []), (3, 30, [20])]
    posts = spark.createDataFrame([(i, "", (u, "n"), ([(m, "n") for m in ms],), NOON) for i, u, ms in posts], schemas.POSTS)
    scores = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.25), (1, 3, 0.25)], "query_id long, doc_id long, score double")
    held, materialize = [], mentions.materialize

    def watched(df, *metrics):
        out = materialize(df, *metrics)
        held.append([r.id for r in out[0].collect()])
        return out

    monkeypatch.setattr(mentions, "materialize", watched)
    got = {r.user_id: r.authority for r in topic_authority(scores, posts).collect()}
    assert got == pytest.approx({10: 0.05, 20: 0.025 + 0.9 * 0.075, 30: 0.025})
    assert held and all(ids == [20] for ids in held)


def test_messages_come_back_whole_or_not_at_all(spark):
    # made-up records with odd text, nulls and empty values
    records = [
        (1, "sn://id1", NOON, "ok", (2**62 + 1, " é \"\\\t😀 ", [3, None, 3], '{"a": 1.0}'), None),
        (2, "", None, "ok", (None, "", [], None), ""),
        (3, None, NOON, "error", None, "x" * 100_000),
    ]
    df = spark.createDataFrame(records, schemas.FETCH)
    sent = encode_messages(df, schemas.FETCH, "fetch_seq")
    got = decode_messages(sent, schemas.FETCH)
    assert sorted(got.select("record.*").collect(), key=lambda r: r.fetch_seq) == df.orderBy("fetch_seq").collect()
    for damage in ("substring(value, 1, 40)", "substring(value, 1, 5)", "X''", "cast(null as binary)", "X'FFFE00'"):
        bad = decode_messages(sent.selectExpr("fetch_seq", f"{damage} as value"), schemas.FETCH).collect()
        assert all(not r.decoded and r.record is None for r in bad)


def test_failed_and_hanging_requests_become_outcomes(spark, tmp_path):
    # a made-up API in this process: 2 hangs, 3 raises, 4 answers by its token
    def transport(user_id, endpoint, url, token):
        if user_id == 2:
            import time
            time.sleep(6)
        if user_id == 3:
            raise ConnectionError("gone")
        return 200, '{"response":[5]}' if endpoint == "friends.get" else \
            '{"response":[{"id":4,"first_name":"%s","last_name":"Lee"}]}' % token

    log = [(n, uri, NOON, status, None, None) for n, (uri, status) in enumerate(
        [("sn://id2", "error"), ("sn://id3", "timeout"), ("sn://id4", "error"), ("sn://id4", "error"), ("sn://idx", "error"),
         ("sn://id1", "error"), ("sn://id1", "ok")])]
    failed = never_fetched(spark.createDataFrame(log, schemas.FETCH)).selectExpr("hash(uri) * 1L as entry_seq", "uri", "'Ann' as token")
    got = crawl.fetch_again(failed, transport, str(tmp_path), timeout_s=2.0, keep=("token",)).collect()
    assert sorted((r.uri, r.status, r.name, r.friends) for r in got) == [
        ("sn://id2", "timeout", None, None), ("sn://id3", "error", None, None), ("sn://id4", "ok", "Ann Lee", [5]),
        ("sn://idx", "error", None, None)]
    assert {r.uri for r in spark.read.parquet(f"{tmp_path}/visited").collect()} == {"sn://id3", "sn://id4", "sn://idx"}
