"""The crawl frontier and the visited set.

The visited set maps a URI string to its last crawl time.  URIs are compared as exact
strings everywhere: case, spaces and trailing slashes distinguish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialrank.functions.ids import DEFAULT_PREFIX, profile_uri

#: Fetch outcomes that mark a URI visited; a timed-out fetch may be retried.
MARKING_STATUSES = ("ok", "error")

#: Up to this many distinct keys narrow a large table by broadcast before it is joined.
NARROW_MAX_KEYS = 200_000


def narrowed(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``table`` for a join with ``keys`` by ``column``.

    When a count proves the distinct keys few (seeds, one crawl round, a final partial batch), a
    broadcast semi join leaves out all other rows, so the table is read but not shuffled.
    """
    keys = keys.select(column).filter(F.col(column).isNotNull()).distinct()
    if keys.count() <= NARROW_MAX_KEYS:
        return table.join(F.broadcast(keys), column, "left_semi")
    return table


def inject_seeds(seeds: DataFrame, prefix: str = DEFAULT_PREFIX, id_col: str = "seed_id") -> DataFrame:
    """One frontier URI per distinct seed id."""
    return seeds.select(id_col).distinct().select(id_col, profile_uri(id_col, prefix).alias("uri"))


def distinct_fetches(fetches: DataFrame, *columns) -> DataFrame:
    """Fetch messages with at-least-once repeats removed.

    Rows with the same fetch_seq are whole copies of one message, so the distinct projected
    rows are the distinct messages.  Projecting first keeps large fields (the raw profile
    JSON) out of the scan and the shuffle.
    """
    if columns:
        fetches = fetches.select(*columns)
    return fetches.distinct()


def link_view(fetches: DataFrame, *keep: str) -> DataFrame:
    """The distinct fetch messages reduced to what link extraction reads."""
    profile = F.struct(F.col("profile.id").alias("id"), F.col("profile.friends").alias("friends"))
    return distinct_fetches(fetches, "fetch_seq", "uri", "status", *keep, profile.alias("profile"))


def successful_profiles(fetches: DataFrame) -> DataFrame:
    """Successful fetches with the profile unwrapped."""
    return fetches.filter(F.col("status") == "ok").select("fetch_seq", "uri", "crawl_ts", "profile.*")


def extract_outlinks(fetches: DataFrame, prefix: str = DEFAULT_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """One link per friend element of every ok fetch: (fetch_seq, src, dst, uri), repeats kept.

    The input should already be free of repeated deliveries.  ``keep`` names extra fetch
    columns to carry along (such as crawl_ts).
    """
    ok = fetches.filter(F.col("status") == "ok")
    return ok.select(
        "fetch_seq", *keep, F.col("profile.id").alias("src"), F.explode("profile.friends").alias("dst")
    ).select("fetch_seq", "src", "dst", profile_uri("dst", prefix).alias("uri"), *keep)


def filter_unseen(links: DataFrame, seen: DataFrame) -> DataFrame:
    """Links whose uri is in no row of the visited set; repeated links stay.

    A left anti join: the visited side is reduced to its distinct URIs, so it may be large
    and is shuffled by uri unless adaptive execution finds it small enough to broadcast.
    """
    return links.join(seen.select("uri"), "uri", "left_anti").select(*links.columns)


def visited_uris_of(fetches: DataFrame) -> DataFrame:
    """(uri, crawl_ts) of fetches whose outcome marks a URI visited."""
    return fetches.filter(F.col("status").isin(*MARKING_STATUSES)).select("uri", "crawl_ts")


def mark_seen(seen: DataFrame, fetches: DataFrame) -> DataFrame:
    """New visited set: every URI seen before or fetched ok/error, with its latest crawl time.

    Nulls are ignored by max, so crawl_ts is null only when every known time is null.
    """
    marks = seen.select("uri", "crawl_ts").unionByName(visited_uris_of(fetches))
    return marks.groupBy("uri").agg(F.max("crawl_ts").alias("crawl_ts"))


def last_crawl_time(frontier: DataFrame, seen: DataFrame) -> DataFrame:
    """Per frontier row the visited crawl time in epoch microseconds, 0 when unknown."""
    s = seen.select("uri", F.unix_micros("crawl_ts").alias("_epoch"))
    return frontier.join(s, "uri", "left").select(
        *frontier.columns, F.coalesce(F.col("_epoch"), F.lit(0)).cast("long").alias("crawl_epoch")
    )


def link_counts(links: DataFrame) -> DataFrame:
    """(uri, dst, links): links per target URI, repeats counted."""
    return links.groupBy("uri").agg(F.first("dst").alias("dst"), F.count(F.lit(1)).alias("links"))


def queued_never_fetched(frontier: DataFrame, fetches: DataFrame) -> DataFrame:
    """Frontier URIs never fetched with any status: (uri, enqueued, first_enqueued_ts)."""
    queued = frontier.groupBy("uri").agg(
        F.count(F.lit(1)).alias("enqueued"), F.min("enqueued_ts").alias("first_enqueued_ts")
    )
    fetched = fetches.select("uri").distinct()  # partial aggregation shrinks hot URIs first
    return queued.join(fetched, "uri", "left_anti")


def frontier_ticks(frontier: DataFrame) -> DataFrame:
    """One 1 per frontier message; summing it gives the frontier size (works on streams)."""
    return frontier.select(F.lit(1).alias("one"))


def project_uris(fetches: DataFrame, view: str | None = None) -> DataFrame:
    """The fetch messages as a one-column table of URIs, optionally registered as a SQL view."""
    uris = fetches.select("uri")
    if view:
        uris.createOrReplaceTempView(view)
    return uris


def never_fetched(fetches: DataFrame) -> DataFrame:
    """Distinct URIs (exact strings) that were tried but never fetched successfully."""
    tried = fetches.groupBy("uri").agg(F.coalesce(F.max(F.col("status") == "ok"), F.lit(False)).alias("_ok"))
    return tried.where("not _ok and uri is not null").select("uri")
