"""The visited set as state of a stream: a micro-batch looks up only the URIs and fetches that it names.

A streaming aggregate keeps one row for each URI and each fetch that the stream ever named.  In update
mode it passes on only the rows that a micro-batch touched, so the cost of a micro-batch doesn't grow with
the number of URIs visited before.  The fetches themselves pass beside it, to be joined with what it found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialrank.functions.ids import DEFAULT_PREFIX, profile_uri
from socialrank.operators.frontier import MARKING_STATUSES, extract_outlinks


def _named(rows: DataFrame, kind: str, fetch_seq, uri, marked) -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), F.lit(fetch_seq).cast("long").alias("fetch_seq"),
                       F.lit(uri).cast("string").alias("uri"), F.lit(marked).alias("marked"))


def look_up_visits(fetches: DataFrame, visited: DataFrame | None = None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The streamed ``fetches``, and what is known of the fetches and URIs that they name.

    Rows of kind 'fetch' have ``times``, how often a fetch_seq was delivered so far, and rows of kind 'uri' have ``marked``,
    whether a fetch or a row of ``visited`` (uri), a stream too, marked the URI so far.  Other rows are the fetches.
    """
    friends = fetches.where("status = 'ok'").select(F.explode("profile.friends").alias("dst"))
    named = [
        _named(fetches, "fetch", F.col("fetch_seq"), None, False),
        _named(fetches.where(F.col("status").isin(*MARKING_STATUSES)), "uri", None, F.col("uri"), True),
        _named(friends, "uri", None, profile_uri("dst", prefix), False),
    ]
    if visited is not None:
        named.append(_named(visited, "uri", None, F.col("uri"), True))
    known = reduce(DataFrame.unionByName, named).groupBy("kind", "fetch_seq", "uri").agg(
        F.max("marked").alias("marked"), F.count(F.lit(1)).alias("times"))
    return known.unionByName(fetches.select("fetch_seq", "status", "profile"), allowMissingColumns=True)


def unvisited_links(found: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The links (fetch_seq, src, dst, uri) of one micro-batch of ``look_up_visits`` to URIs never marked.

    A fetch counts at its first delivery only: one whose deliveries are all in this micro-batch.
    """
    fetches = found.where("kind is null").groupBy("fetch_seq").agg(
        F.count(F.lit(1)).alias("here"), F.first(F.struct("status", "profile")).alias("f"))
    before = found.where("kind = 'fetch'").select(F.col("fetch_seq").alias("_seq"), "times")
    fresh = fetches.join(before, F.col("fetch_seq").eqNullSafe(F.col("_seq")) & (F.col("here") == F.col("times")), "left_semi")
    links = extract_outlinks(fresh.select("fetch_seq", "f.*"), prefix)
    return links.join(found.where("kind = 'uri' and marked").select("uri"), "uri", "left_anti").select(
        "fetch_seq", "src", "dst", "uri")
