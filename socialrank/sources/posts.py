"""Posts stored as JSON lines: one object per line with id, text, user and entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialrank import schemas

#: Schema of a posts JSON line, plus the raw text of lines that do not parse.
POST_LINE = T.StructType(
    [f for f in schemas.POSTS.fields if f.name != "created_ts"]
    + [T.StructField("_corrupt", T.StringType())]
)


def write_posts_jsonl(posts: DataFrame, path: str) -> None:
    """Write posts (id, text, user, entities) as JSON lines; a retried write replaces the folder."""
    posts.select("id", "text", "user", "entities").write.mode("overwrite").json(path)


def read_posts_jsonl(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(posts, quarantine) read from JSON lines with an explicit schema.

    Posts are (id, text, author_id, author_screen_name, mention_ids), one row per line.  Lines
    that do not parse or lack id, text or user.id go to the quarantine as (line, reason).
    """
    raw = (
        spark.read.schema(POST_LINE)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .json(path)
    )
    reason = (
        F.when(F.col("_corrupt").isNotNull(), F.lit("not a JSON object"))
        .when(F.col("id").isNull(), F.lit("missing id"))
        .when(F.col("text").isNull(), F.lit("missing text"))
        .when(F.col("user.id").isNull(), F.lit("missing user.id"))
    )
    checked = raw.withColumn("_reason", reason)
    good = checked.filter(F.col("_reason").isNull()).select(
        "id", "text", F.col("user.id").alias("author_id"), F.col("user.screen_name").alias("author_screen_name"),
        F.coalesce(F.col("entities.user_mentions.id"), F.array().cast("array<bigint>")).alias("mention_ids"),
    )
    bad = checked.filter(F.col("_reason").isNotNull()).select(
        F.coalesce(F.col("_corrupt"), F.to_json(F.struct("id", "text", "user", "entities"))).alias("line"),
        F.col("_reason").alias("reason"))
    return good, bad
