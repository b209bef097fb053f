"""Mention-graph jobs over posts: user directory, edges, neighbours and authority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialrank.operators import mentions as mn
from socialrank.sources.tables import Tables


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).posts


def user_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.user_directory(_posts(spark, tables_dir))


def mention_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.mention_edges(_posts(spark, tables_dir))


def mention_neighbors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.mention_neighbors(mn.mention_edges(_posts(spark, tables_dir)))


def preview_inlinks_job(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return mn.preview_inlinks(mn.mention_edges(_posts(spark, tables_dir)), n)


def authority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, rank) for every user of the directory."""
    posts = _posts(spark, tables_dir)
    return mn.mention_authority(mn.mention_edges(posts), mn.user_directory(posts))


def mention_authority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authority(spark, tables_dir)


def post_authority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.post_authority(_posts(spark, tables_dir), authority(spark, tables_dir))


def top_authors_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most authoritative users with screen name, posts written and distinct mentioners."""
    posts = _posts(spark, tables_dir)
    edges = mn.mention_edges(posts)
    users = mn.user_directory(posts)
    ranks = mn.mention_authority(edges, users)
    top = mn.top_by_rank(ranks, "rank", "user_id", k)
    written = mn.distinct_posts(posts, "id", F.col("user.id").alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"))
    mentioned = edges.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    return (
        top.join(users, "user_id", "left").join(written, "user_id", "left").join(mentioned, "user_id", "left")
        .select("position", "user_id", "rank", "screen_name",
                F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"))
    )


def read_posts_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the posts as JSON lines, read them back with an explicit schema, quarantine bad lines."""
    from socialrank.session import work_path
    from socialrank.sources import posts as ps
    from socialrank.sources import storage

    work_dir = work_dir or work_path(spark, "read_posts", unique=True)
    ps.write_posts_jsonl(_posts(spark, tables_dir), f"{work_dir}/posts.jsonl")
    good, bad = ps.read_posts_jsonl(spark, f"{work_dir}/posts.jsonl")
    storage.write_version(bad, f"{work_dir}/quarantine")
    return good
