"""Printable lines and console output for monitors and results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def render_lines(df: DataFrame, template: str, *columns: str | Column) -> DataFrame:
    """One ``line`` per row from a ``format_string`` template, e.g. ``'%s %d'``."""
    return df.select(F.format_string(template, *columns).alias("line"))


def window_count_line(counts: DataFrame) -> DataFrame:
    """``<window_start> <n>`` lines of a window count table."""
    return render_lines(counts, "%s %d", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"), "n")


def uri_count_line(counts: DataFrame) -> DataFrame:
    """``<window_start> <uri> <n>`` lines of per-URI window counts."""
    return render_lines(counts, "%s %s %d", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"), "uri", "n")


def search_result_line(results: DataFrame) -> DataFrame:
    """``<rank>. <post_id> <score> <authority> <text>`` lines of search results."""
    return render_lines(results, "%d. %d %.6f %.9f %s", "rank", "post_id", "score", "authority", "text")


def to_console(stream: DataFrame, mode: str = "update") -> StreamingQuery:
    """Print a streaming DataFrame's updates to the console sink."""
    return stream.writeStream.outputMode(mode).format("console").option("truncate", "false").start()
