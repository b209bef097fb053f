"""Crawl monitoring jobs over the fetched and frontier topics and the API replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialrank.functions.ids import DEFAULT_PREFIX
from socialrank.operators import frontier as fr
from socialrank.operators import monitoring as mo
from socialrank.operators import sketches as sk
from socialrank.operators import windows as wn
from socialrank.sources.tables import Tables


def fetch_window_counts_batch(spark: SparkSession, tables_dir: str, duration: str = "30 seconds") -> DataFrame:
    return wn.window_counts(Tables(spark, tables_dir).fetch_log, "crawl_ts", duration)


def frontier_window_counts_batch(spark: SparkSession, tables_dir: str, duration: str = "5 seconds") -> DataFrame:
    return wn.window_counts(Tables(spark, tables_dir).frontier_log, "enqueued_ts", duration)


def uri_window_counts_batch(spark: SparkSession, tables_dir: str, duration: str = "1 minute") -> DataFrame:
    return wn.window_counts(Tables(spark, tables_dir).fetch_log, "crawl_ts", duration, ("uri",)).select(
        "window_start", "uri", "n")


def top_fetched_uris_job(spark: SparkSession, tables_dir: str, k: int = 10, duration: str = "1 minute") -> DataFrame:
    counts = uri_window_counts_batch(spark, tables_dir, duration)
    return wn.top_k_per_window(counts, k).select("window_start", "rank", "uri", "n")


def top_fetched_uris_by_count_job(spark: SparkSession, tables_dir: str, k: int = 10,
                                  duration: str = "1 minute") -> DataFrame:
    counts = uri_window_counts_batch(spark, tables_dir, duration)
    return wn.top_k_per_count(counts, k).select("window_start", "n", "uri")


def unseen_links_timed(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Unvisited friend links of ok fetches, each timed by its fetch's crawl_ts."""
    t = Tables(spark, tables_dir)
    fetches = fr.link_view(t.fetch_log, "crawl_ts")
    seen = t.visited_uris.select("uri").unionByName(fr.visited_uris_of(fetches).select("uri"))
    return fr.filter_unseen(fr.extract_outlinks(fetches, prefix, keep=("crawl_ts",)), seen)


def sliding_inlink_counts_job(spark: SparkSession, tables_dir: str, duration: str = "1 hour",
                              slide: str = "15 minutes") -> DataFrame:
    links = unseen_links_timed(spark, tables_dir)
    return wn.sliding_counts(links, "crawl_ts", duration, slide, ("uri",))


def prioritize_frontier_job(spark: SparkSession, tables_dir: str, k: int = 1, duration: str = "1 hour",
                            slide: str = "15 minutes") -> DataFrame:
    counts = sliding_inlink_counts_job(spark, tables_dir, duration, slide)
    return wn.top_k_per_window(counts, k).select("window_start", "rank", "uri", "n")


def throughput_report_job(spark: SparkSession, tables_dir: str, every: int = 50000,
                          record_bytes: int = 200) -> DataFrame:
    return mo.throughput_report(Tables(spark, tables_dir).fetch_log, every=every, record_bytes=record_bytes)


def fetch_status_window_counts_job(spark: SparkSession, tables_dir: str, duration: str = "1 hour") -> DataFrame:
    return mo.status_window_counts(Tables(spark, tables_dir).fetch_log, duration)


def refetch_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.refetch_report(Tables(spark, tables_dir).fetch_log)


def late_fetch_report_job(spark: SparkSession, tables_dir: str, lateness_s: int = 600) -> DataFrame:
    return mo.late_fetch_report(Tables(spark, tables_dir).fetch_log, lateness_s)


def reply_latency_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.reply_latency_report(Tables(spark, tables_dir).api_replies)


def approx_latency_quantiles_job(spark: SparkSession, tables_dir: str, duration: str = "1 hour") -> DataFrame:
    return sk.approx_latency_quantiles(Tables(spark, tables_dir).api_replies, duration)


def approx_distinct_fetched_uris_batch(spark: SparkSession, tables_dir: str, duration: str = "1 hour") -> DataFrame:
    return sk.approx_distinct_per_window(Tables(spark, tables_dir).fetch_log, "crawl_ts", "uri", duration)


def approx_top_fetched_uris_job(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return sk.heavy_hitters(Tables(spark, tables_dir).fetch_log, "uri", share)


def frontier_wait_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long queued profiles wait until they are fetched, per day, and how many are fetched at all."""
    t = Tables(spark, tables_dir)
    return mo.wait_report(mo.first_answers(t.frontier_log, t.fetch_log))
