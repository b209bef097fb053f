"""The mention graph of posts: users, author -> mentioned edges, neighbours and authority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialrank.operators.graph import PartitionedEdges, _checkpoint, materialize, weighted_edges


def distinct_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Posts with repeated rows removed (rows equal in id are whole copies).

    Projecting ``columns`` first keeps unneeded fields out of the shuffle.
    """
    if columns:
        posts = posts.select(*columns)
    return posts.distinct()


def user_directory(posts: DataFrame) -> DataFrame:
    """(user_id, screen_name): every author or mentioned user, with its last non-null name.

    Sightings are ordered by (post id, position) with the author at position 0 and mentions
    after it; self-mentions are not sightings.  One aggregate with max_by, no window.
    """
    p = distinct_posts(posts, "id", "user", "entities")
    authors = p.select(F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("name"),
                       F.col("id").alias("post"), F.lit(0).alias("pos"))
    mentions = p.select(F.col("id").alias("post"), F.col("user.id").alias("author"),
                        F.posexplode("entities.user_mentions").alias("i", "m")).filter(
        F.col("m.id") != F.col("author")
    ).select(F.col("m.id").alias("user_id"), F.col("m.screen_name").alias("name"), "post",
             (F.col("i") + 1).alias("pos"))
    sightings = authors.unionByName(mentions).filter(F.col("user_id").isNotNull())
    named = F.when(F.col("name").isNotNull(), F.struct("post", "pos"))
    return sightings.groupBy("user_id").agg(F.max_by("name", named).alias("screen_name"))


def mention_edges(posts: DataFrame) -> DataFrame:
    """Distinct (src, dst) from author to mentioned user, without self-mentions."""
    return (
        posts.select(F.col("user.id").alias("src"), F.explode("entities.user_mentions.id").alias("dst"))
        .filter(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def mention_neighbors(edges: DataFrame) -> DataFrame:
    """(user_id, mentioned_by, mentions): sorted distinct in- and out-neighbours, never null."""
    into = edges.groupBy(F.col("dst").alias("user_id")).agg(F.sort_array(F.collect_set("src")).alias("mentioned_by"))
    out = edges.groupBy(F.col("src").alias("user_id")).agg(F.sort_array(F.collect_set("dst")).alias("mentions"))
    empty = F.array().cast("array<bigint>")
    return into.join(out, "user_id", "full").select(
        "user_id", F.coalesce("mentioned_by", empty).alias("mentioned_by"),
        F.coalesce("mentions", empty).alias("mentions"))


def preview_inlinks(edges: DataFrame, n: int = 100) -> DataFrame:
    """The n smallest user ids with their in-neighbours as comma-joined text.

    The users are chosen first, so only their neighbours are gathered.
    """
    users = edges.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct().orderBy("user_id").limit(n)
    chosen = F.broadcast(users)
    into = edges.join(chosen, F.col("dst") == F.col("user_id"), "left_semi")
    out = edges.join(chosen, F.col("src") == F.col("user_id"), "left_semi").select("src", F.lit(None).cast("long").alias("dst"))
    sources = into.select(F.col("dst").alias("user_id"), "src").unionByName(
        out.select(F.col("src").alias("user_id"), F.col("dst").alias("src")))
    neighbors = sources.groupBy("user_id").agg(F.sort_array(F.collect_set("src")).alias("mentioned_by"))
    return neighbors.select(
        "user_id", F.array_join(F.transform("mentioned_by", lambda x: x.cast("string")), ",").alias("mentioned_by"))


def mention_authority(
    edges: DataFrame, users: DataFrame | None = None, alpha: float = 0.1, rel_tol: float = 1e-4,
) -> DataFrame:
    """PageRank with teleport ``alpha`` over the mention graph, iterated to its fixed point.

    r(v) = α/m + (1 − α)·Σ r(u)/out(u) over users u mentioning v; m counts users at either
    end of an edge, out(u) the users u mentions.  Rank of users who mention nobody is not
    passed on.  Each round is written once to the checkpoint folder, and the largest change
    is observed in the same pass.  Iteration stops when that change is below
    ``rel_tol`` × α/m, the smallest possible rank: the update contracts by (1 − α), so the
    remaining error is at most (1 − α)/α times the last change, which keeps every rank within
    about 10 × ``rel_tol`` of the fixed point, relatively, at any graph size.  Users of
    ``users`` outside the graph get 0.  Returns (user_id, rank).
    """
    spark = edges.sparkSession
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    ends = _checkpoint(ends)
    m = ends.count()
    if m == 0:
        ranks = spark.createDataFrame([], "id bigint, rank double")
    else:
        out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
        wedges = PartitionedEdges(edges.join(out, "src").select("src", "dst", (1.0 / F.col("deg")).alias("weight")))
        ranks = _checkpoint(ends.select("id", F.lit(1.0 / m).alias("rank")))
        base = alpha / m
        while True:  # ends, as every round shrinks the change by alpha at least
            got = wedges.spread(ranks, "rank").withColumnRenamed("dst", "id")
            # the previous ranks hold every graph user, so one join gives new rank and change
            both = ranks.withColumnRenamed("rank", "_old").join(got, "id", "left").select(
                "id", "_old", (F.lit(base) + F.lit(1 - alpha) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank"))
            ranks, seen = materialize(both, F.max(F.abs(F.col("rank") - F.col("_old"))).alias("change"))
            ranks = ranks.select("id", "rank")
            if seen["change"] is None or seen["change"] < rel_tol * base:
                break
    ranks = ranks.withColumnRenamed("id", "user_id")
    if users is None:
        return ranks
    return users.select("user_id").join(ranks, "user_id", "left").select(
        "user_id", F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank"))


def topic_authority(
    scores: DataFrame, posts: DataFrame, alpha: float = 0.1, rel_tol: float = 1e-5,
) -> DataFrame:
    """Authority that users draw, through mentions, from the authors of posts matching each query.

    r(v) = α·p(v) + (1 − α)·Σ r(u)/out(u) over users u mentioning v, where p(v) is the share of the
    query's ``scores`` (query_id, doc_id, score) on posts by v.  Each round passes on what the last
    one added, along one more mention, until it adds no more than ``rel_tol`` of any user's
    authority.  Users whom nobody mentions keep what they start with, so rounds leave them out.
    Returns (query_id, user_id, authority) for users with any.
    """
    mentions = _checkpoint(mention_edges(posts).where("src is not null"))
    mentioned = mentions.select(F.col("dst").alias("id"), F.lit(True).alias("mentioned")).distinct()
    authors = distinct_posts(posts, F.col("id").alias("doc_id"), F.col("user.id").alias("id")).where("id is not null")
    own = scores.join(authors, "doc_id").groupBy("query_id", "id").agg(F.sum("score").alias("own"))
    own = _checkpoint(own.join(mentioned, "id", "left"))  # scores are costly and used twice
    total = own.groupBy("query_id").agg(F.sum("own").alias("total"))
    start = own.join(total, "query_id").select(
        "query_id", "id", (F.lit(alpha) * F.col("own") / F.col("total")).alias("added"), "mentioned")
    sent, ranks = start, start.where("mentioned").select("query_id", "id", F.col("added").alias("rank"))
    edges = PartitionedEdges(weighted_edges(mentions))
    while True:  # ends, as every round adds (1 - alpha) of what the last one did at most
        more = edges.spread(sent.where("added > 0").select("query_id", "id", "added"), "added", by=("query_id",)).select(
            "query_id", F.col("dst").alias("id"), (F.lit(1 - alpha) * F.col("s")).alias("added"))
        both = ranks.withColumn("added", F.lit(0.0)).unionByName(more.withColumn("rank", F.col("added")))
        sent, seen = materialize(
            both.groupBy("query_id", "id").agg(F.sum("added").alias("added"), F.sum("rank").alias("rank")),
            F.max(F.col("added") / F.col("rank")).alias("most"))
        ranks = sent.select("query_id", "id", "rank")
        if seen["most"] is None or seen["most"] <= rel_tol:
            break
    alone = start.where("mentioned is null").select("query_id", "id", F.col("added").alias("rank"))
    return ranks.unionByName(alone).select("query_id", F.col("id").alias("user_id"), F.col("rank").alias("authority"))


def post_authority(posts: DataFrame, authority: DataFrame) -> DataFrame:
    """(post_id, author_id, authority) per distinct post; 0 when the author has no rank."""
    p = distinct_posts(posts, "id", F.col("user.id").alias("author_id")).withColumnRenamed("id", "post_id")
    a = authority.select(F.col("user_id").alias("author_id"), F.col("rank"))
    return p.join(a, "author_id", "left").select(
        "post_id", "author_id", F.coalesce(F.col("rank"), F.lit(0.0)).alias("authority"))


def top_by_rank(df: DataFrame, rank_col: str, id_col: str, k: int, digits: int = 9,
                name: str = "position") -> DataFrame:
    """The k rows with the highest ``rank_col`` rounded to ``digits``, ties by id ascending.

    A global top-k: Spark plans it as a partial top-k per task and a final merge of k rows
    per task (TakeOrderedAndProject), never a full sort.
    """
    from pyspark.sql import Window
    ordered = df.orderBy(F.round(rank_col, digits).desc(), F.col(id_col).asc()).limit(k)
    w = Window.orderBy(F.round(rank_col, digits).desc(), F.col(id_col).asc())
    return ordered.withColumn(name, F.row_number().over(w).cast("int"))
