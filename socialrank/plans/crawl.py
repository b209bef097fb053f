"""Crawl jobs over a folder of crawl tables.

Every job takes the Spark session and the folder holding the tables (``<name>.parquet``)
and returns a DataFrame; jobs that persist state write under the session's checkpoint
folder unless given a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialrank.functions.ids import DEFAULT_PREFIX, profile_uri, uri_to_id
from socialrank.operators import fetch as fx
from socialrank.operators import frontier as fr
from socialrank.operators import priority
from socialrank.operators import profiles as pr
from socialrank.operators import replies as rp
from socialrank.session import work_path
from socialrank.sources import storage
from socialrank.sources.tables import Tables


def uri_to_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user id parsed out of each frontier URI (NULL when it carries none)."""
    t = Tables(spark, tables_dir)
    return t.frontier_log.select("entry_seq", "uri", uri_to_id("uri").alias("id"))


def build_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both API requests of every frontier message with a usable id."""
    return fx.build_requests(Tables(spark, tables_dir).frontier_log.select("entry_seq", "uri"))


def parse_friends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated friend-list replies with their friend ids."""
    return rp.parse_friends(Tables(spark, tables_dir).api_replies)


def parse_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated profile replies with display name and raw profile object."""
    return rp.parse_profiles(Tables(spark, tables_dir).api_replies)


def validate_api_replies_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split API replies into a clean table and a quarantine with a reason.

    Both tables are written as new versions under ``out_dir``; the result lists every
    distinct reply with its verdict.
    """
    out_dir = out_dir or work_path(spark, "validate_api_replies", unique=True)
    checked = rp.validate_replies(Tables(spark, tables_dir).api_replies).select(
        "reply_id", "user_id", "endpoint", "status", "body", "latency_ms", "replied_ts", "valid", "reason"
    ).persist()
    storage.write_version(checked.filter("valid").drop("valid", "reason"), f"{out_dir}/clean")
    storage.write_version(checked.filter(~F.col("valid")).drop("valid"), f"{out_dir}/quarantine")
    clean = storage.read_latest(spark, f"{out_dir}/clean").select(
        "reply_id", "user_id", "endpoint", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = storage.read_latest(spark, f"{out_dir}/quarantine").select(
        "reply_id", "user_id", "endpoint", F.lit(False).alias("valid"), "reason")
    checked.unpersist()
    return clean.unionByName(bad)


def assemble_fetches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetch outcome per frontier message, without a deadline."""
    t = Tables(spark, tables_dir)
    out = fx.assemble_fetches(t.frontier_log.select("entry_seq", "uri"), t.api_replies)
    return out.select("entry_seq", "uri", "id", "status", "name", "friends", "error")


def count_batches_job(spark: SparkSession, tables_dir: str, size: int = 30,
                      flush_partial: bool = True) -> DataFrame:
    """Frontier messages numbered in arrival order and cut into batches of ``size``."""
    f = Tables(spark, tables_dir).frontier_log.select("entry_seq", "uri")
    return fx.count_batches(f, size, flush_partial)


def deadline_batch_report_job(spark: SparkSession, tables_dir: str, size: int = 30,
                              deadline_ms: int = 1000) -> DataFrame:
    """Per fetch batch: size, slowest used reply and whether the deadline failed it."""
    t = Tables(spark, tables_dir)
    return fx.deadline_batch_report(t.frontier_log.select("entry_seq", "uri"), t.api_replies, size, deadline_ms)


def fetch_frontier_batch(spark: SparkSession, tables_dir: str, size: int = 30,
                         deadline_ms: int = 1000) -> DataFrame:
    """The fetch job's outcomes over the whole frontier, in batches of ``size`` with a deadline."""
    t = Tables(spark, tables_dir)
    out = fx.fetch_with_deadline(t.frontier_log, t.api_replies, size, deadline_ms)
    return out.select("entry_seq", "uri", "id", "batch_id", "status", "name", "friends", "crawl_ts")


def _seed_fetches(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    seeds = fr.inject_seeds(t.seed_ids, prefix)
    return fx.assemble_fetches(seeds, t.api_replies)


def batch_fetch_profiles_job(spark: SparkSession, tables_dir: str, size: int = 20,
                             prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Seed profiles fetched in batches of ``size`` by ascending id, without a deadline."""
    t = Tables(spark, tables_dir)
    seeds = fr.inject_seeds(t.seed_ids, prefix)
    batched = fx.count_batches(seeds, size, True, order="seed_id")
    out = fx.assemble_fetches(batched, t.api_replies)
    return out.select("seed_id", "batch_id", "status", "name", "friends")


def next_crawl_candidates_job(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """After fetching the seeds: unvisited friend profiles and the number of links to each."""
    t = Tables(spark, tables_dir)
    fetched = _seed_fetches(spark, tables_dir, prefix).select(
        F.col("seed_id").alias("fetch_seq"), "uri", "status",
        F.struct(F.col("id"), F.col("friends")).alias("profile"),
    )
    seen = t.visited_uris.select("uri").unionByName(
        fetched.filter(F.col("status").isin(*fr.MARKING_STATUSES)).select("uri"))
    links = fr.filter_unseen(fr.extract_outlinks(fetched, prefix), seen)
    return fr.link_counts(links).select("uri", "dst", "links")


def inject_seeds_job(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX,
                     frontier_dir: str | None = None) -> DataFrame:
    """Publish one frontier message per distinct seed; a re-run publishes no seed twice.

    Messages already on the frontier topic are skipped by an anti join, and the new ones are
    numbered after the topic's greatest entry_seq.
    """
    from socialrank.operators.numbering import number_rows
    from socialrank.schemas import FRONTIER

    frontier_dir = frontier_dir or work_path(spark, "frontier", unique=True)
    seeds = fr.inject_seeds(Tables(spark, tables_dir).seed_ids, prefix)
    published = storage.read_topic(spark, frontier_dir, FRONTIER, with_part=True)
    # only earlier injections can hold these seeds: the part filter prunes every other directory
    injected = published.filter(F.col("part").startswith("inject-")).select("uri")
    fresh = seeds.join(injected, "uri", "left_anti")
    start = published.agg(F.coalesce(F.max("entry_seq") + 1, F.lit(0))).first()[0]
    messages = number_rows(fresh, ["seed_id"], name="entry_seq", start=start).select(
        "entry_seq", "uri", F.current_timestamp().alias("enqueued_ts"), F.lit(0).cast("long").alias("found_by"))
    storage.publish(messages, frontier_dir, f"inject-{start}")
    return seeds.select("seed_id", "uri")


def mark_seen_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The visited set updated by the fetch log, written as a new version."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "visited", unique=True)
    storage.write_version(fr.mark_seen(t.visited_uris, t.fetch_log), out_dir)
    return storage.read_latest(spark, out_dir).select("uri", "crawl_ts")


def last_crawl_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frontier message the last crawl time of its exact URI, 0 when never visited."""
    t = Tables(spark, tables_dir)
    return fr.last_crawl_time(t.frontier_log.select("entry_seq", "uri"), t.visited_uris)


def extract_outlinks_job(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every friend link of the distinct ok fetches as an edge with the friend's URI."""
    return fr.extract_outlinks(fr.link_view(Tables(spark, tables_dir).fetch_log), prefix)


def filter_unseen_job(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Friend links whose URI is not in the visited set."""
    t = Tables(spark, tables_dir)
    return fr.filter_unseen(fr.extract_outlinks(fr.link_view(t.fetch_log), prefix), t.visited_uris)


def parse_fetches_batch(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The parse job over a whole fetch log: links to URIs neither visited before nor fetched."""
    t = Tables(spark, tables_dir)
    fetches = fr.link_view(t.fetch_log, "crawl_ts")
    seen = t.visited_uris.select("uri").unionByName(fr.visited_uris_of(fetches).select("uri"))
    return fr.filter_unseen(fr.extract_outlinks(fetches, prefix), seen)


def upsert_profiles_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the fetch log into the keyed profile table and return the new version."""
    t = Tables(spark, tables_dir)
    table_dir = table_dir or work_path(spark, "profiles", unique=True)
    current = storage.read_latest(spark, table_dir)
    storage.write_version(pr.merge_profiles(current, t.fetch_log), table_dir)
    return storage.read_latest(spark, table_dir).select(*pr.PROFILE_COLUMNS)


def render_profile_lines_job(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """A printable line per distinct ok fetch."""
    return pr.render_profile_lines(fr.distinct_fetches(Tables(spark, tables_dir).fetch_log), prefix)


def frontier_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frontier URIs queued but never fetched, with queue count and first queue time."""
    t = Tables(spark, tables_dir)
    return fr.queued_never_fetched(t.frontier_log, t.fetch_log).select("uri", "enqueued", "first_enqueued_ts")


def write_fetched_uris_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every fetch message's URI as a text line and read the folder back."""
    out_dir = out_dir or work_path(spark, "fetched_uris", unique=True)
    storage.write_text_lines(Tables(spark, tables_dir).fetch_log, out_dir, "uri")
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def crawl_rounds_job(spark: SparkSession, tables_dir: str, rounds: int = 3, size: int = 30,
                     deadline_ms: int = 1000, prefix: str = DEFAULT_PREFIX,
                     run_dir: str | None = None) -> DataFrame:
    """Crawl outward from the seeds for ``rounds`` rounds by replayed fetches.

    Round r fetches its frontier in batches of ``size`` by id with the batch deadline, writes
    the fetches, the URIs it marked visited (ok and error outcomes) and the next frontier
    (distinct friend URIs of ok profiles not visited so far) under ``run_dir/round=r``.  The
    visited set is the starting set plus every round's marks; it is never rewritten.  A
    round whose next frontier is committed is complete and is skipped when the job is run
    again with the same ``run_dir``, so a stopped crawl resumes after its last complete
    round, and a re-run round overwrites its own output.  Returns (round, uri, id, status).
    """
    t = Tables(spark, tables_dir)
    run_dir = run_dir or work_path(spark, "crawl_rounds", unique=True)
    replies = t.api_replies
    first = f"{run_dir}/round=0/frontier"
    if not storage.is_complete(spark, first):
        fr.inject_seeds(t.seed_ids, prefix).select("uri").write.mode("overwrite").parquet(first)
    done = []
    for r in range(rounds):
        rdir = f"{run_dir}/round={r}"
        nxt = f"{run_dir}/round={r + 1}/frontier"
        frontier = spark.read.parquet(f"{rdir}/frontier")
        if frontier.isEmpty():
            break
        done.append(r)
        if storage.is_complete(spark, nxt):
            continue
        out = fx.fetch_with_deadline(frontier, replies, size, deadline_ms, order="id")
        out.select(F.lit(r).alias("round"), "uri", "id", "status", "friends").write.mode(
            "overwrite").parquet(f"{rdir}/fetches")
        fetched = spark.read.parquet(f"{rdir}/fetches")
        fetched.filter(F.col("status").isin(*fr.MARKING_STATUSES)).select("uri").write.mode(
            "overwrite").parquet(f"{rdir}/visited")
        seen = t.visited_uris.select("uri")
        for k in range(r + 1):
            seen = seen.unionByName(spark.read.parquet(f"{run_dir}/round={k}/visited"))
        links = fetched.filter(F.col("status") == "ok").select(F.explode("friends").alias("dst")).select(
            profile_uri("dst", prefix).alias("uri")).distinct()
        links.join(seen, "uri", "left_anti").write.mode("overwrite").parquet(nxt)
    if not done:
        return spark.createDataFrame([], "round int, uri string, id bigint, status string")
    return spark.read.parquet(*[f"{run_dir}/round={r}/fetches" for r in done]).select(
        F.col("round").cast("int").alias("round"), "uri", "id", "status")


def priority_crawl_job(spark: SparkSession, tables_dir: str, last_round: int = 5, share: float = 0.5,
                       capacity: int | None = None, prefix: str = DEFAULT_PREFIX,
                       run_dir: str | None = None) -> DataFrame:
    """Crawl outward from the seeds with limited capacity, the most-linked unvisited profiles first.

    Round 0 fetches the seeds.  Each element of a fetched friend list is a link to that friend, and links
    add up over the rounds.  A later round fetches the first ``share`` of the waiting profiles (or
    ``capacity`` profiles, if that is less); the others keep waiting.  Whatever was fetched counts as
    visited, with any status.  The crawl ends after ``last_round`` or when nothing waits.

    Under ``run_dir``, each round publishes its URIs to the topic ``frontier`` and their outcomes to
    ``fetched``, and then stores the queue it leaves.  A round whose queue is stored is complete: called
    again with the same folder, the job goes on after the last one.  The visited set is the given one
    and the frontier topic; only profiles with new links are looked up in it.  Returns (uri, id, round,
    links, status), where links are those known before the round.
    """
    t = Tables(spark, tables_dir)
    run_dir = run_dir or work_path(spark, "priority_crawl", unique=True)
    frontier, fetched = f"{run_dir}/frontier", f"{run_dir}/fetched"
    chosen = fr.inject_seeds(t.seed_ids, prefix).select("uri", F.lit(0).cast("long").alias("links"))
    queue = None
    for r in range(last_round + 1):
        part, left = f"round-{r}", f"{run_dir}/queue/round={r}"
        if not storage.is_complete(spark, left):
            if queue is not None:
                chosen = priority.take_first(queue, share, capacity).select(profile_uri("id", prefix).alias("uri"), "links")
            chosen = spark.read.parquet(storage.publish(chosen, frontier, part))
            if chosen.isEmpty():
                break
            outcomes = fx.assemble_fetches(chosen, t.api_replies).select(
                "uri", "id", F.lit(r).alias("round"), "links", "status", "friends")
            outcomes = spark.read.parquet(storage.publish(outcomes, fetched, part))
            links = outcomes.where("status = 'ok'").select(F.explode("friends").alias("id")).where("id is not null")
            links = links.groupBy("id").agg(F.count(F.lit(1)).alias("links")).withColumn("uri", profile_uri("id", prefix))
            seen = t.visited_uris.select("uri").unionByName(spark.read.parquet(frontier).select("uri"))
            waiting = fr.filter_unseen(links, seen).select("id", "links")
            if queue is not None:
                still = queue.join(outcomes.select("id"), "id", "left_anti").select("id", "links")
                waiting = waiting.unionByName(still).groupBy("id").agg(F.sum("links").alias("links"))
            priority.store_queue(waiting, left)
        queue = priority.read_queue(spark, left)
    outcome = T.StructType.fromDDL("uri string, id long, round int, links long, status string")
    return storage.read_topic(spark, fetched, outcome).where(F.col("round") <= last_round)


def fetch_again(frontier: DataFrame, transport: Callable[..., tuple[int, str | None]], out_dir: str,
                timeout_s: float = 1.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fetch the URIs of ``frontier`` (entry_seq, uri) by live requests; each gets exactly one outcome.

    ``transport`` and ``keep`` are those of ``fetch_live``.  A URI times out when one of its own requests
    has no answer within ``timeout_s``.  Replies are written to ``out_dir`` before they are used, so
    nothing is requested twice; outcomes are published to its topic ``fetched``, and ok and error outcomes
    to ``visited``.  Returns (uri, id, status, name, friends, error).
    """
    spark = frontier.sparkSession
    asked = fx.with_ids(frontier).where("id is not null").dropDuplicates(["id"]).drop("id")
    replies = spark.read.parquet(storage.write_version(fx.fetch_live(asked, transport, timeout_s=timeout_s, keep=keep),
                                                       f"{out_dir}/replies"))
    late = replies.where(F.col("status") == fx.NO_ANSWER).select(F.col("user_id").alias("_late")).distinct()
    known = fx.with_ids(frontier.select("entry_seq", "uri")).join(late, F.col("id") == F.col("_late"), "left")
    out = fx.replay_calls(known, replies).select(
        "entry_seq", "uri", "id", *fx.outcome_columns(F.col("_late").isNotNull(), "no answer in time"),
        F.coalesce(fx.crawl_time(), F.current_timestamp()).alias("crawl_ts"))
    fetched = spark.read.parquet(storage.publish(fx.to_fetch_records(out), f"{out_dir}/fetched", "retries"))
    storage.publish(fr.visited_uris_of(fetched), f"{out_dir}/visited", "retries")
    return fetched.select("uri", uri_to_id("uri").alias("id"), "status", "profile.name", "profile.friends", "error")


def reply_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable API replies per endpoint, UTC day and reason, with their share of the day's replies.

    Reasons come from the same checks that decide fetch outcomes (bad status, API error,
    non-JSON or cut-off body, wrong response shape, missing names), so the report shows why
    fetches fail.  Columns: endpoint, day, reason, replies, share.
    """
    from socialrank.functions.time import utc_day
    from pyspark.sql import Window

    checked = rp.validate_replies(Tables(spark, tables_dir).api_replies).withColumn("day", utc_day("replied_ts"))
    # reasons that carry variable text (API error bodies, JSON types, endpoint names) are grouped
    reason = F.col("reason")
    kind = (
        F.when(reason.startswith("api error"), F.lit("api error"))
        .when(reason.startswith("response is ") & ~reason.startswith("response is not"),
              F.lit("response is not a list of ids"))
        .when(reason.startswith("unknown endpoint"), F.lit("unknown endpoint"))
        .otherwise(reason)
    )
    per_day = Window.partitionBy("endpoint", "day")
    counted = checked.groupBy("endpoint", "day", F.when(F.col("valid"), F.lit("ok")).otherwise(kind).alias("reason")) \
        .agg(F.count(F.lit(1)).alias("replies"))
    return counted.withColumn("share", F.col("replies") / F.sum("replies").over(per_day)).filter(
        F.col("reason") != "ok").select("endpoint", "day", "reason", "replies", "share")


def frontier_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of enqueue time: frontier messages, URIs queued for the first time, repeats.

    A URI's first queueing is its earliest enqueued_ts over the whole log; every other
    message for it is a repeat that de-duplicating the frontier would save.  Columns: day,
    messages, new_uris, repeats, repeat_share.
    """
    from socialrank.functions.time import utc_day

    f = Tables(spark, tables_dir).frontier_log.select("uri", "enqueued_ts")
    first = f.groupBy("uri").agg(F.min("enqueued_ts").alias("ts")).groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("new_uris"))
    per_day = f.groupBy(utc_day("enqueued_ts").alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    out = per_day.join(first, "day", "left").withColumn("new_uris", F.coalesce("new_uris", F.lit(0)).cast("long"))
    return out.select("day", "messages", "new_uris", (F.col("messages") - F.col("new_uris")).alias("repeats"),
                      ((F.col("messages") - F.col("new_uris")) / F.col("messages")).alias("repeat_share"))
