"""Explicit schemas of the crawl tables, topics and results."""

from __future__ import annotations

from pyspark.sql import types as T

PROFILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("friends", T.ArrayType(T.LongType())),
    T.StructField("json", T.StringType()),
])

#: A fetch outcome as published on the fetched topic.
FETCH = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("uri", T.StringType()),
    T.StructField("crawl_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("profile", PROFILE),
    T.StructField("error", T.StringType()),
])

#: A frontier message as published on the frontier topic.
FRONTIER = T.StructType([
    T.StructField("entry_seq", T.LongType()),
    T.StructField("uri", T.StringType()),
    T.StructField("enqueued_ts", T.TimestampType()),
    T.StructField("found_by", T.LongType()),
])

SEED_IDS = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("added_ts", T.TimestampType()),
    T.StructField("added_by", T.StringType()),
])

API_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("replied_ts", T.TimestampType()),
])

VISITED = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("crawl_ts", T.TimestampType()),
])

LINES = T.StructType([T.StructField("line", T.StringType())])

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", USER),
    T.StructField("entities", T.StructType([
        T.StructField("user_mentions", T.ArrayType(USER)),
    ])),
    T.StructField("created_ts", T.TimestampType()),
])

SEARCH_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

TABLES = {
    "seed_ids": SEED_IDS,
    "frontier_log": FRONTIER,
    "api_replies": API_REPLIES,
    "fetch_log": FETCH,
    "visited_uris": VISITED,
    "edge_lines": LINES,
    "vertex_lines": LINES,
    "adjacency_lines": LINES,
    "posts": POSTS,
    "search_queries": SEARCH_QUERIES,
}
