"""Text graph files: edge lines, vertex lines and adjacency lines.

Each reader takes a DataFrame with one string column ``line`` (as ``spark.read.text`` gives)
and returns typed rows; ``read_*_file`` variants read a text folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialrank.functions.ids import parse_long


def _fields(line_col: str = "line"):
    # split keeps empty fields, so two spaces give an empty field
    return F.split(F.col(line_col), " ", -1)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Lines ``src dst [more...]`` with single-space separators, as (src, dst, valid)."""
    f = _fields()
    src = parse_long(F.get(f, 0))
    dst = parse_long(F.get(f, 1))
    return lines.select(
        F.col("line"),
        src.alias("src"),
        dst.alias("dst"),
    ).withColumn("valid", F.col("src").isNotNull() & F.col("dst").isNotNull())


def read_edge_lines(lines: DataFrame) -> DataFrame:
    """Typed directed edges (src, dst); repeats and self-loops kept, malformed lines dropped."""
    return parse_edge_lines(lines).filter("valid").select("src", "dst")


def invalid_edge_lines(lines: DataFrame) -> DataFrame:
    """The lines ``read_edge_lines`` sets aside, for a quarantine table or a count."""
    return parse_edge_lines(lines).filter(~F.col("valid")).select("line")


def read_vertex_lines(lines: DataFrame) -> DataFrame:
    """Distinct vertex ids: the first single-space field of each line when it is an integer."""
    vid = parse_long(F.get(_fields(), 0))
    return lines.select(vid.alias("id")).filter(F.col("id").isNotNull()).distinct()


def read_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Rows (src, targets) from lines ``src t1 t2 ...``.

    Empty tokens are dropped; blank lines are skipped, and a line with any token that is
    not a 64-bit integer is skipped as invalid.
    """
    toks = F.filter(F.split(F.col("line"), " ", -1), lambda t: t != "")
    parsed = F.transform(toks, lambda t: parse_long(t))
    return (
        lines.select(parsed.alias("ids"))
        .filter((F.size("ids") > 0) & F.forall("ids", lambda x: x.isNotNull()))
        .select(F.get("ids", 0).alias("src"), F.slice("ids", 2, 1 << 30).alias("targets"))
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text folder or file as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
