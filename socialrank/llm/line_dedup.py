"""Lines that many documents share, dropped everywhere but in one document.

Lines are compared by the hash of their key: the line without white space at its ends, with A-Z
lower-cased.  The hashes, not the texts, are range-partitioned and sorted by hash and then by
document, latest first; a pass over that order sees each key's first holder and how many documents
hold it.  Before that, each key is reduced to a few rows, however many documents hold it.  What
comes back for a document is a bitmap of the lines it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialrank.llm.words import ascii_lower

#: White space stripped from both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"

#: Rows that a key is reduced to, at most, before it is sorted.
PARTIALS = 16


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per row of ``docs`` and line that is long enough: doc_id, text_hash, the key's 128-bit hash, pos."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line")
    )
    lines = lines.where(F.octet_length("line") >= min_chars)
    key = lines.select("doc_id", "text_hash", "pos", F.btrim("line", F.lit(BLANKS)).alias("key")).where(F.char_length("key") >= min_chars)
    low = key.select("doc_id", "text_hash", "pos", ascii_lower(F.col("key")).alias("key"))
    return low.select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines that documents keep, for those that lose any.

    Takes doc_id and text; returns doc_id, text_hash (which tells rows with the same doc_id apart),
    n_dropped and keep, an array of 64-bit words in which
    bit i mod 64 of word i div 64 is set when line i stays.  Words beyond the last line lost are
    left out: their lines stay.
    """
    keys = _line_keys(docs, min_chars)
    partial = (
        keys.groupBy("h1", "h2", "doc_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("h1", "h2", F.pmod(F.col("doc_id"), F.lit(PARTIALS)).alias("part"))
        .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("latest"))
    )
    in_order = Window.partitionBy("h1", "h2").orderBy(F.desc("latest"))
    holders = (
        partial.repartitionByRange("h1")
        .select(
            "h1", "h2", "latest",
            F.row_number().over(in_order).alias("nth"),
            F.sum("docs").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("docs"),
        )
        .where((F.col("nth") == 1) & (F.col("docs") >= min_docs))
        .select("h1", "h2", "latest")
    )
    lost = keys.join(holders, ["h1", "h2"]).where("doc_id != latest").select("doc_id", "text_hash", "pos").distinct()
    words = lost.groupBy("doc_id", "text_hash", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("lost"), F.count(F.lit(1)).alias("n")
    )
    per_doc = words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "lost"))).alias("lost"),
        F.max("word").alias("last"),
        F.sum("n").alias("n_dropped"),
    )
    keep = F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.bitwise_not(F.coalesce(F.col("lost")[w], F.lit(0).cast("long"))))
    return per_doc.select("doc_id", "text_hash", "n_dropped", keep.alias("keep"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the text left when shared lines are dropped, and n_lines and n_dropped.

    A key of at least ``min_chars`` characters that at least ``min_docs`` documents hold loses all
    its lines except those in the document with the largest doc_id.  A null text is one empty
    line and comes back empty.  Rows that repeat a doc_id count as one document, though each loses
    only lines of its own; rows without a doc_id stay as they are.  Other columns pass through;
    columns of the input named n_lines or n_dropped are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = keep_bitmaps(slim, min_chars, min_docs)
    # in a struct, no column of the input can have the name of one used here
    rows = docs.select(F.struct(*others).alias("row"))
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64(F.col("row.text").cast("string")) == F.col("text_hash"))
    joined = rows.join(marks, same, "left")

    def stays(_: Column, i: Column) -> Column:
        word = F.get("keep", F.shiftright(i, 6))
        return word.isNull() | (F.getbit(word, i % 64) == 1)

    lines = _lines(F.col("row.text"))
    text = F.when(F.col("keep").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in others],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
