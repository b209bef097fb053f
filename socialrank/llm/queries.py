"""The operators applied to whole tables; each query takes (spark, tables_dir).

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialrank.llm.ball_tree import search_ranked
from socialrank.llm.class_model import fit_class_model, score_texts
from socialrank.llm.decontamination import find_leaks
from socialrank.llm.language import fit_languages, identify_languages
from socialrank.llm.licence_texts import NAMES
from socialrank.llm.licences import scan_licences
from socialrank.llm.line_dedup import drop_shared_lines
from socialrank.llm.near_duplicates import near_duplicates
from socialrank.llm.pieces import encode_texts
from socialrank.llm.pii import find_personal_data
from socialrank.llm.prefix_trie import branch_conversations, build_trie, read_turns
from socialrank.llm.quality import judge_quality
from socialrank.llm.secrets import find_secrets
from socialrank.llm.sharding import shuffle_into_shards
from socialrank.llm.spans import counted, listed
from socialrank.sources.tables import read_table


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard (of 24) and slot in a reproducible shuffle."""
    placed = shuffle_into_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to later holders of them, and a digest of what stays."""
    left = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies at a similarity of 0.85, and whether it stands for it."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), "0.85")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of the main kinds, and all places as a list."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[counted(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(F.col("spans"), kinds), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that tell junk from prose for every document, and whether it passes all rules."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, and all places as a list."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *[counted(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(F.col("spans"), kinds), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "lang_pred", "score", "rejected")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, tables_dir, "documents"), model)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its words found in order."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability, by a model learnt from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(True))
    model = fit_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


#: Phrases that hint at a licence without telling its version.
LICENCE_HINTS = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where phrases that hint at one stand."""
    found = scan_licences(read_table(spark, tables_dir, "documents"), names=[*LICENCE_HINTS, *NAMES])
    hints = F.filter("licences", lambda s: s["label"].isin([label for label, _ in LICENCE_HINTS]))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return found.withColumn("hints", hints).select(
        "doc_id", "n_words",
        F.size("hints").cast("long").alias("n_base"),
        F.array_min(F.col("hints")["start"]).alias("first_word"),
        F.array_max(F.col("hints")["start"]).alias("last_word"),
        labels(F.col("hints")).alias("base_labels"),
        labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.col("licences")["covered"]), F.lit(0.0)).alias("score"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item by the terms they share."""
    return search_ranked(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared beginnings of branched conversations: members, branches and what sharing saves, for each."""
    return build_trie(*branch_conversations(read_turns(read_table(spark, tables_dir, "conversations"))))
