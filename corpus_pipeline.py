"""A text collection prepared for training, in stages that each read what the last one wrote.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` applies them in
order to the documents table.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialrank.llm.decontamination import find_leaks
from socialrank.llm.language import fit_languages, identify_languages
from socialrank.llm.line_dedup import drop_shared_lines
from socialrank.llm.near_duplicates import near_duplicates
from socialrank.llm.pieces import encode_texts
from socialrank.session import work_path
from socialrank.sources.tables import read_table


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not among ``unwanted``; rows without a doc_id stay."""
    ids = unwanted.select(F.col("doc_id").alias("_unwanted")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("_unwanted"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those unlike any language that the labels know."""
    found = identify_languages(docs, fit_languages(docs))
    return _without(docs, found.where("rejected"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that three or more documents hold, everywhere but in the last of them."""
    return drop_shared_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs, "0.8").where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids, with the vocabulary in the folder TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus_pipeline", name, unique=True)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
