"""TF-IDF post search: term frequencies, idf, unit vectors, query vectors and cosine scores.

Vectors are stored long-form, one row per (document, term).  Posts are de-duplicated by id
once; the shuffle that does it leaves the rows hash-partitioned by id, so counting terms
per post needs no further shuffle.  Queries are matched by joining their (small, checked)
term vectors to the post vectors on term, which touches only postings of query terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialrank.functions.text import ASCII_TERM, tokens

#: A query vector table up to this many rows is broadcast to the postings.
BROADCAST_QUERY_ROWS = 2_000_000


def term_frequencies(docs: DataFrame, id_col: str = "id", text_col: str = "text",
                     pattern: str = ASCII_TERM, out_id: str = "doc_id") -> DataFrame:
    """(doc_id, term, tf) for every term of every document; documents without terms give no row."""
    return (
        docs.select(F.col(id_col).alias(out_id), F.explode(tokens(text_col, pattern)).alias("term"))
        .groupBy(out_id, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def inverse_doc_frequencies(tf: DataFrame, n_docs) -> DataFrame:
    """(term, df, idf) with idf = log2(N / df), unsmoothed; ``n_docs`` is a number or a Column."""
    n = n_docs if isinstance(n_docs, F.Column) else F.lit(float(n_docs))
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select(
        "term", "df", F.log2(n.cast("double") / F.col("df")).alias("idf"))


def _weights(tf: DataFrame, idf: DataFrame, id_col: str) -> DataFrame:
    raw = tf.join(idf.select("term", "idf"), "term").select(
        id_col, "term", ((F.lit(1.0) + F.log2(F.col("tf").cast("double"))) * F.col("idf")).alias("w"))
    raw = raw.filter(F.col("w") != 0)
    # norms by aggregate + join: a document's terms are few, but an aggregate keeps it skew-proof
    norms = raw.groupBy(id_col).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, id_col).select(id_col, "term", (F.col("w") / F.col("norm")).alias("weight"))


def tfidf_vectors(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Unit-length (doc_id, term, weight); documents whose weights are all 0 have no rows."""
    return _weights(tf, idf, "doc_id")


def query_vectors(queries: DataFrame, idf: DataFrame, pattern: str = ASCII_TERM) -> DataFrame:
    """(query_id, term, weight) weighted like posts; unknown and idf-0 terms are ignored."""
    qtf = term_frequencies(queries, "query_id", "text", pattern, out_id="query_id")
    known = idf.filter(F.col("idf") != 0)
    return _weights(qtf, known, "query_id")


def _maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the join to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df


def cosine_scores(qvec: DataFrame, dvec: DataFrame) -> DataFrame:
    """(query_id, doc_id, score) for pairs sharing a term, score > 0."""
    q = _maybe_broadcast(qvec.select("query_id", "term", F.col("weight").alias("qw")), BROADCAST_QUERY_ROWS)
    return (
        dvec.join(q, "term")
        .groupBy("query_id", "doc_id")
        .agg(F.sum(F.col("qw") * F.col("weight")).alias("score"))
        .filter(F.col("score") > 0)
    )


def score_order(score: str = "score", doc: str = "doc_id", digits: int = 6):
    return [F.round(score, digits).desc(), F.col(doc).asc()]


def top_documents(scores: DataFrame, k: int = 50) -> DataFrame:
    """(query_id, position, doc_id, score): the best k per query by rounded score, then doc_id.

    ``row_number() <= k`` is planned with a per-task group limit before the shuffle, so a
    query with very many hits still sends only k rows per task.
    """
    w = Window.partitionBy("query_id").orderBy(*score_order())
    return scores.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k).select(
        "query_id", F.col("position").cast("int").alias("position"), "doc_id", "score")


def hit_counts(queries: DataFrame, scores: DataFrame) -> DataFrame:
    """(query_id, total_hits) for every query, 0 when none matched."""
    hits = scores.groupBy("query_id").agg(F.count_distinct("doc_id").alias("total_hits"))
    return queries.select("query_id").join(hits, "query_id", "left").select(
        "query_id", F.coalesce(F.col("total_hits"), F.lit(0)).cast("long").alias("total_hits"))
