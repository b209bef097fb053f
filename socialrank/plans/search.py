"""Post search jobs: the TF-IDF index, query vectors, scores, top posts and paged hits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialrank.functions import json as J
from socialrank.functions.text import ASCII_TERM, UNICODE_TERM
from socialrank.operators import mentions as mn
from socialrank.operators import profiles as pr
from socialrank.operators import search as sx
from socialrank.operators.numbering import number_rows
from socialrank.plans.graph import crawl_graph_pagerank_job
from socialrank.session import work_path
from socialrank.sources import storage
from socialrank.sources.tables import Tables


class Index:
    """idf, post vectors (and on demand authority) of one posts table, built lazily once."""

    def __init__(self, spark: SparkSession, tables_dir: str, pattern: str = ASCII_TERM):
        self.spark = spark
        t = Tables(spark, tables_dir)
        # one row per id, spread by id: counting terms per post then needs no further shuffle
        self.posts = t.posts.select("id", "text", "user").dropDuplicates(["id"])
        self.queries = t.search_queries
        self.pattern = pattern

    def tf(self) -> DataFrame:
        return sx.term_frequencies(self.posts, pattern=self.pattern)

    def n_docs(self):
        return self.posts.select(F.count(F.lit(1))).scalar()

    def idf(self) -> DataFrame:
        return sx.inverse_doc_frequencies(self.tf(), self.n_docs())

    def vectors(self) -> DataFrame:
        return sx.tfidf_vectors(self.tf(), self.idf())

    def query_vectors(self) -> DataFrame:
        return sx.query_vectors(self.queries, self.idf(), self.pattern)

    def scores(self) -> DataFrame:
        return sx.cosine_scores(self.query_vectors(), self.vectors())


def term_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Index(spark, tables_dir).tf()


def term_frequencies_unicode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Index(spark, tables_dir, UNICODE_TERM).tf()


def inverse_doc_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Index(spark, tables_dir).idf()


def tfidf_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Index(spark, tables_dir).vectors()


def query_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Index(spark, tables_dir).query_vectors()


def cosine_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Index(spark, tables_dir).scores()


def top_documents_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return sx.top_documents(Index(spark, tables_dir).scores(), k)


def hit_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ix = Index(spark, tables_dir)
    return sx.hit_counts(ix.queries, ix.scores())


def search_hits_paged_job(spark: SparkSession, tables_dir: str, page_size: int = 10) -> DataFrame:
    """Every hit of every query numbered by (rounded score desc, post id) and cut into pages.

    Numbering is distributed (range partitions plus per-partition offsets), so a query that
    matches a large share of all posts is not gathered into one task.
    """
    scores = Index(spark, tables_dir).scores().withColumn("_s", F.round("score", 6))
    numbered = number_rows(scores, [F.col("_s").desc(), F.col("doc_id").asc()], group=["query_id"],
                           name="position", start=1)
    return numbered.select(
        "query_id", F.col("position").cast("long").alias("position"), F.col("doc_id").cast("string").alias("id"),
        "score", F.floor((F.col("position") - 1) / page_size).cast("long").alias("page"))


def _field_text(schema: T.StructType, path: str):
    """The column at a dotted ``path`` as text (JSON for nested values), or None when absent."""
    dtype: T.DataType = schema
    for part in path.split("."):
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    col = F.col(path)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col)
    return col.cast("string")


def hit_field_job(spark: SparkSession, tables_dir: str, field: str = "user.screen_name",
                  default: str = "-") -> DataFrame:
    """For every hit, one dotted field of the matching post as text, or ``default``.

    Only the post id and that field are read from the posts table.
    """
    ix = Index(spark, tables_dir)
    hits = ix.scores().select("query_id", "doc_id")
    posts = Tables(spark, tables_dir).posts
    value = _field_text(posts.schema, field)
    values = posts.select(F.col("id").alias("doc_id"),
                          (value if value is not None else F.lit(None).cast("string")).alias("_v")).distinct()
    return hits.join(values, "doc_id", "left").select(
        "query_id", F.col("doc_id").cast("string").alias("id"), F.coalesce("_v", F.lit(default)).alias("value"))


def _stored(spark: SparkSession, table_dir: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The newest version of the table at ``table_dir``, made and written first when there is none."""
    if storage.latest_version_path(spark, table_dir) is None:
        storage.write_version(make(), table_dir)
    return storage.read_latest(spark, table_dir)


def text_index(spark: SparkSession, docs: DataFrame, index_dir: str,
               pattern: str = ASCII_TERM) -> tuple[DataFrame, DataFrame]:
    """(idf, vectors) of the texts of ``docs`` (id, text), built once and then read from ``index_dir``.

    Term frequencies are stored first, so that texts are cut into terms only once.
    """
    def tf() -> DataFrame:
        return _stored(spark, f"{index_dir}/tf", lambda: sx.term_frequencies(docs, pattern=pattern))

    idf = _stored(spark, f"{index_dir}/idf", lambda: sx.inverse_doc_frequencies(tf(), F.lit(docs.count())))
    return idf, _stored(spark, f"{index_dir}/vectors", lambda: sx.tfidf_vectors(tf(), idf))


def _ranked_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, text, authority) of every post."""
    everything = Tables(spark, tables_dir).posts
    ranks = mn.mention_authority(mn.mention_edges(everything), mn.user_directory(everything))
    posts = Index(spark, tables_dir).posts
    authority = ranks.select(F.col("user_id").alias("_author"), F.col("rank").alias("authority"))
    return posts.join(authority, F.col("user.id") == F.col("_author"), "left").select(
        "id", "text", F.coalesce("authority", F.lit(0.0)).alias("authority"))


def search_posts_job(spark: SparkSession, tables_dir: str, k: int = 50, index_dir: str | None = None) -> DataFrame:
    """Top k posts per query by cosine, re-ordered with author authority breaking ties.

    The idf table, post vectors and posts with their authority are stored in ``index_dir`` by the
    first call; later calls with the same folder only answer the query table.  Name a new folder
    to index newer posts.
    """
    index_dir = index_dir or work_path(spark, "search_index", unique=True)
    posts = _stored(spark, f"{index_dir}/posts", lambda: _ranked_posts(spark, tables_dir))
    idf, vectors = text_index(spark, posts, index_dir)
    cut = sx.top_documents(sx.cosine_scores(sx.query_vectors(Tables(spark, tables_dir).search_queries, idf), vectors), k)
    joined = cut.join(posts.withColumnRenamed("id", "doc_id"), "doc_id")
    w = Window.partitionBy("query_id").orderBy(
        F.round("score", 6).desc(), F.round("authority", 9).desc(), F.col("doc_id").asc())
    return joined.select("query_id", F.row_number().over(w).cast("int").alias("rank"),
                         F.col("doc_id").alias("post_id"), "text", "score", "authority")


def _ranked_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, name, text, rank) of every crawled profile; the text is its name and what it says about itself."""
    profiles = pr.merge_profiles(None, Tables(spark, tables_dir).fetch_log).where("id is not null")
    about = J.member(J.parse("json"), "$.about")
    told = F.when(J.type_of(about) == "STRING", F.variant_get(about, "$", "string"))
    text = F.concat(F.coalesce("name", F.lit("")), F.lit(" "), F.coalesce(told, F.lit("")))
    ranks = crawl_graph_pagerank_job(spark, tables_dir)
    return profiles.select("id", "name", text.alias("text")).join(ranks, "id", "left").select(
        "id", "name", "text", F.coalesce("rank", F.lit(0.0)).alias("rank"))


def search_profiles_job(spark: SparkSession, tables_dir: str, k: int = 50, index_dir: str | None = None) -> DataFrame:
    """The k profiles that match each query best by name and self-description.

    Among equal scores the profile with the higher rank in the crawl graph comes first.  Like
    posts, profiles are indexed in ``index_dir`` by the first call and only read after that.
    """
    index_dir = index_dir or work_path(spark, "profile_index", unique=True)
    profiles = _stored(spark, f"{index_dir}/profiles", lambda: _ranked_profiles(spark, tables_dir))
    idf, vectors = text_index(spark, profiles, index_dir, UNICODE_TERM)
    queries = sx.query_vectors(Tables(spark, tables_dir).search_queries, idf, UNICODE_TERM)
    cut = sx.top_documents(sx.cosine_scores(queries, vectors), k).withColumnRenamed("doc_id", "id")
    w = Window.partitionBy("query_id").orderBy(
        F.round("score", 6).desc(), F.round("rank", 12).desc(), F.col("id").asc())
    return cut.drop("position").join(profiles, "id").select(
        "query_id", F.row_number().over(w).cast("int").alias("position"), "id", "name", "score", "rank")


def topic_authority_job(spark: SparkSession, tables_dir: str, alpha: float = 0.1) -> DataFrame:
    """Per search query, the authority that users draw from the authors of matching posts."""
    t = Tables(spark, tables_dir)
    idf, vectors = text_index(spark, Index(spark, tables_dir).posts, work_path(spark, "topic_index", unique=True))
    return mn.topic_authority(sx.cosine_scores(sx.query_vectors(t.search_queries, idf), vectors), t.posts, alpha)
