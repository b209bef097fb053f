"""Crawl, monitoring and sketch jobs checked against brute force, round trips and their laws."""

import datetime as dt
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialrank.functions.ids import uri_to_id
from socialrank.operators import priority
from socialrank.operators import windows as wn
from socialrank.plans import crawl, monitoring
from tests.conftest import data_dir

SMALL = "sf0.001"


def table(name, folder=SMALL):
    return pd.read_parquet(f"{data_dir(folder)}/{name}.parquet")


def test_uri_to_id_examples(spark):
    # made-up URIs covering the damaged forms
    uris = ["sn://id12/", "sn://id1/2", "SN://ID7", " sn://id7", "sn://idka", "xx://id5", "sn://id", "sn://id-3",
            "sn://id99999999999999999999"]
    df = spark.createDataFrame([(u,) for u in uris], "uri string")
    got = [r[0] for r in df.select(uri_to_id("uri")).collect()]
    assert got == [12, 12, 7, None, None, 5, None, -3, None]


def test_top_k_per_window_and_per_count(spark):
    counts = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1), "a", 3), (dt.datetime(2026, 3, 1), "b", 3), (dt.datetime(2026, 3, 1), "c", 1)],
        "window_start timestamp, uri string, n long")
    assert [r["uri"] for r in wn.top_k_per_window(counts, 1).collect()] == ["a"]
    assert sorted((r["n"], r["uri"]) for r in wn.top_k_per_count(counts, 1).collect()) == [(1, "c"), (3, "a")]


def test_crawl_rounds_matches_a_python_crawl(spark):
    out = crawl.crawl_rounds_job(spark, data_dir(SMALL))
    got = sorted((r["round"], r["uri"], r["status"]) for r in out.collect())
    # a python crawl with the same outcome rules; reply validity comes from the used-reply table,
    # which is checked against SQL on its own
    replies = table("api_replies")
    seeds = sorted(set(table("seed_ids")["seed_id"]))
    visited = set(table("visited_uris")["uri"])
    used = (replies.sort_values(["replied_ts", "reply_id"]).groupby(["user_id", "endpoint"]).tail(1)
            .set_index(["user_id", "endpoint"]))
    valid = {r["user_id"]: r for r in spark.read.parquet(f"{data_dir(SMALL)}/api_replies.parquet").transform(
        lambda d: crawl.rp.used_calls(d)).collect()}

    def fetch(ids):
        res = {}
        for b in range(0, len(ids), 30):
            batch = ids[b:b + 30]
            slow = max(max(used.loc[(i, e), "latency_ms"] for e in ("users.get", "friends.get")
                           if (i, e) in used.index) if any((i, e) in used.index for e in ("users.get", "friends.get"))
                       else -1 for i in batch)
            for i in batch:
                c = valid.get(i)
                ok = c is not None and bool(c["p_valid"]) and bool(c["f_valid"])
                res[i] = ("timeout" if slow > 1000 else "ok" if ok else "error", c["f_friends"] if ok else None)
        return res

    want, frontier = [], sorted(seeds)
    for rnd in range(3):
        if not frontier:
            break
        res = fetch(frontier)
        for i in frontier:
            want.append((rnd, f"sn://id{i}", res[i][0]))
        visited |= {f"sn://id{i}" for i in frontier if res[i][0] in ("ok", "error")}
        nxt = {f for i in frontier if res[i][0] == "ok" for f in res[i][1]}
        frontier = sorted(f for f in nxt if f"sn://id{f}" not in visited)
    assert got == sorted(want)


def test_crawl_rounds_resumes_without_refetching(spark, tmp_path):
    run = str(tmp_path / "crawl")
    first = sorted(map(tuple, crawl.crawl_rounds_job(spark, data_dir(SMALL), rounds=2, run_dir=run).collect()))
    again = sorted(map(tuple, crawl.crawl_rounds_job(spark, data_dir(SMALL), rounds=3, run_dir=run).collect()))
    assert set(first) <= set(again)
    assert len(again) == len(set(again))


def test_write_fetched_uris_round_trip(spark):
    lines = Counter(r["line"] for r in crawl.write_fetched_uris_job(spark, data_dir("odd")).collect())
    assert lines == Counter(table("fetch_log", "odd")["uri"])


def test_read_posts_round_trip(spark):
    got = {r["id"]: r for r in read_back_posts(spark)}
    posts = table("posts", "odd")
    assert len(got) == posts["id"].nunique()
    for _, p in posts.drop_duplicates("id").iterrows():
        r = got[p["id"]]
        assert r["text"] == p["text"] and r["author_id"] == p["user"]["id"]
        assert r["mention_ids"] == [m["id"] for m in p["entities"]["user_mentions"]]


def read_back_posts(spark):
    from socialrank.plans import mentions
    return mentions.read_posts_job(spark, data_dir("odd")).collect()


def test_heavy_hitters_bounds(spark):
    log = table("fetch_log", "sf0.01")
    n = len(log)
    exact = log["uri"].value_counts()
    got = {r["uri"]: r["est"] for r in monitoring.approx_top_fetched_uris_job(spark, data_dir("sf0.01"), 0.002).collect()}
    for uri, c in exact.items():
        if c >= 0.002 * n:
            assert uri in got
        if c < 0.002 * n - 0.001 * n:
            assert uri not in got
    for uri, est in got.items():
        assert abs(est - exact[uri]) <= 0.001 * n


def test_approx_quantiles_within_rank_bound(spark):
    rep = table("api_replies", "sf0.01").drop_duplicates("reply_id")
    rep["w"] = rep["replied_ts"].dt.floor("h").dt.tz_localize(None)
    got = monitoring.approx_latency_quantiles_job(spark, data_dir("sf0.01")).collect()
    assert len(got) == rep.groupby(["endpoint", "w"]).ngroups
    for r in got:
        lat = sorted(rep[(rep["endpoint"] == r["endpoint"]) & (rep["w"] == r["window_start"])]["latency_ms"])
        assert r["replies"] == len(lat)
        for p in (50, 95, 99):
            need = math.ceil(p * len(lat) / 100)
            slack = max(1, int(0.01 * len(lat)))
            ranks = [i + 1 for i, v in enumerate(lat) if v == r[f"p{p}"]]
            assert ranks and any(abs(k - need) <= slack for k in ranks)


def test_inject_twice_publishes_each_seed_once(spark, tmp_path):
    from socialrank import schemas
    from socialrank.sources import storage

    topic = str(tmp_path / "frontier")
    crawl.inject_seeds_job(spark, data_dir("odd"), frontier_dir=topic)
    crawl.inject_seeds_job(spark, data_dir("odd"), frontier_dir=topic)
    published = storage.read_topic(spark, topic, schemas.FRONTIER)
    seeds = table("seed_ids", "odd")["seed_id"].nunique()
    assert published.count() == seeds == published.select("uri").distinct().count()
    assert published.select("entry_seq").distinct().count() == seeds


def test_window_monitor_restart_counts_each_row_once(spark, tmp_path):
    from socialrank import schemas
    from socialrank.operators.windows import window_counts
    from socialrank.sources import storage
    from socialrank.streaming import monitors

    log = spark.read.parquet(f"{data_dir(SMALL)}/fetch_log.parquet")
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    mid = log.select(F.percentile_approx("fetch_seq", 0.5, 1000)).first()[0]
    storage.publish(log.filter(F.col("fetch_seq") <= mid), topic, "a")

    def run():
        stream = storage.read_topic_stream(spark, topic, schemas.FETCH)
        monitors.start_window_monitor(stream, "crawl_ts", "1 hour", out, ckpt).awaitTermination()

    run()
    storage.publish(log.filter(F.col("fetch_seq") > mid), topic, "b")
    run()  # restart from the checkpoint
    run()  # nothing new: changes nothing
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("n", T.LongType())])
    got = {r["window_start"]: r["n"] for r in monitors.current_counts(spark, out, schema).collect()}
    want = {r["window_start"]: r["n"] for r in window_counts(log, "crawl_ts", "1 hour").collect()}
    assert got == want


def test_throughput_on_real_log_matches_brute_force(spark):
    log = table("fetch_log").sort_values("fetch_seq", kind="stable").reset_index(drop=True)
    every = 100
    marks = [(i + 1, log.loc[i, "crawl_ts"]) for i in range(len(log)) if (i + 1) % every == 0]
    want = {}
    for (t0, ts0), (t1, ts1) in zip(marks, marks[1:]):
        ns = (ts1 - ts0).value
        ms = abs(ns) // 1_000_000 * (1 if ns >= 0 else -1)
        rate = every * 1000.0 / ms if ms > 0 else None
        want[t1] = (ms, rate)
    got = {r["total"]: (r["elapsed_ms"], r["rows_per_s"])
           for r in monitoring.throughput_report_job(spark, data_dir(SMALL), every=every).collect()}
    assert set(got) == set(want)
    for k, (ms, rate) in want.items():
        assert got[k][0] == ms
        assert (got[k][1] is None) == (rate is None) and (rate is None or got[k][1] == pytest.approx(rate))


def test_status_monitor_counts_each_message_once_across_restarts(spark, tmp_path):
    from socialrank import schemas
    from socialrank.sources import storage
    from socialrank.streaming import monitors

    log = spark.read.parquet(f"{data_dir('odd')}/fetch_log.parquet")
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    mid = log.select(F.percentile_approx("fetch_seq", 0.5, 1000)).first()[0]

    def run():
        stream = storage.read_topic_stream(spark, topic, schemas.FETCH)
        monitors.start_distinct_status_counts(stream, "1 hour", out, ckpt).awaitTermination()

    storage.publish(log.filter(F.col("fetch_seq") <= mid), topic, "a")
    run()
    storage.publish(log, topic, "b")  # the first half again, plus the rest
    run()
    run()
    got = {(r["window_start"], r["status"]): r["n"] for r in monitors.status_shares(spark, out).collect()}
    batch = {(r["window_start"], r["status"]): r["n"]
             for r in monitoring.fetch_status_window_counts_job(spark, data_dir("odd")).collect()}
    assert got == batch


def test_frontier_repeat_report_matches_brute_force(spark):
    f = table("frontier_log", "odd")
    f["day"] = f["enqueued_ts"].dt.tz_convert("UTC").dt.date
    first_day = f.groupby("uri")["enqueued_ts"].min().dt.tz_convert("UTC").dt.date
    new = first_day.value_counts()
    want = {d: (int(n), int(new.get(d, 0))) for d, n in f["day"].value_counts().items()}
    got = {r["day"]: (r["messages"], r["new_uris"]) for r in crawl.frontier_repeat_report(spark, data_dir("odd")).collect()}
    assert got == want


def _plain_priority_crawl(spark, last_round, take):
    """(uri, round, links, status) of a crawl kept in python dicts."""
    replies = spark.read.parquet(f"{data_dir(SMALL)}/api_replies.parquet")
    used = {r["user_id"]: r for r in crawl.rp.used_calls(replies).collect()}
    visited, links, want = set(table("visited_uris")["uri"]), Counter(), []
    chosen = sorted(set(table("seed_ids")["seed_id"]))
    for r in range(last_round + 1):
        before = Counter(links)
        for i in chosen:
            call = used.get(i)
            ok = call is not None and bool(call["p_valid"]) and bool(call["f_valid"])
            want.append((f"sn://id{i}", r, before[i] if r else 0, "ok" if ok else "error"))
            links.update(call["f_friends"] if ok else [])
        visited |= {f"sn://id{i}" for i in chosen}
        waiting = sorted((-n, i) for i, n in links.items() if f"sn://id{i}" not in visited)
        chosen = [i for _, i in waiting[:take(len(waiting))]]
        if not chosen:
            break
    return sorted(want)


@pytest.mark.parametrize("capacity", [None, 7])
def test_priority_crawl_fetches_the_most_linked_first(spark, tmp_path, capacity):
    run = str(tmp_path / "crawl")
    crawl.priority_crawl_job(spark, data_dir(SMALL), last_round=1, capacity=capacity, run_dir=run)
    out = crawl.priority_crawl_job(spark, data_dir(SMALL), capacity=capacity, run_dir=run)  # goes on after round 1
    got = sorted((r["uri"], r["round"], r["links"], r["status"]) for r in out.collect())
    want = _plain_priority_crawl(spark, 5, lambda n: min(-(-n // 2), capacity or n))
    assert got == want
    assert len({uri for uri, *_ in got}) == len(got)


def test_first_of_a_queue_with_ties(spark, tmp_path):
    rows = [(i, n) for i, n in enumerate([1, 5, 5, 5, 2, 900, 1, 1, 4])]
    queue = priority.store_queue(spark.createDataFrame(rows, "id long, links long"), str(tmp_path / "queue"))
    order = [i for i, _ in sorted(rows, key=lambda x: (-x[1], x[0]))]
    for capacity in range(len(rows) + 2):
        assert sorted(r["id"] for r in priority.take_first(queue, 1.0, capacity).collect()) == sorted(order[:capacity])
    assert priority.take_first(queue.limit(0)).count() == 0
