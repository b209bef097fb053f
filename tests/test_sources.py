"""Generated inputs, printable lines and the text graph readers on odd lines."""

import datetime as dt

from socialrank.operators.frontier import frontier_ticks, project_uris
from socialrank.sources import console, generated
from socialrank.sources import lines as ln


def test_vertex_range_and_messages(spark):
    assert [r["id"] for r in generated.vertex_range(spark, 3, 6).collect()] == [3, 4, 5, 6]
    msgs = generated.generate_messages(spark, 5, num_partitions=2).orderBy("seq").collect()
    assert [m["value"] for m in msgs] == [f"message {i}" for i in range(5)]


def test_render_lines(spark):
    counts = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 30), "sn://id1", 4)],
                                   "window_start timestamp, uri string, n long")
    assert console.window_count_line(counts).first()["line"] == "2026-03-01 00:00:30 4"
    assert console.uri_count_line(counts).first()["line"] == "2026-03-01 00:00:30 sn://id1 4"


def test_ticks_and_uri_view(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "uri string")
    assert frontier_ticks(df).groupBy().sum("one").first()[0] == 3
    project_uris(df, "fetched_uris_view")
    assert spark.sql("SELECT count(*) FROM fetched_uris_view").first()[0] == 3


def test_line_readers_on_odd_lines(spark):
    # made-up lines with the usual dirt: blank, comment, two spaces, lone id, extra fields
    lines = spark.createDataFrame([("1 2",), ("",), ("# c",), ("1  2",), ("7",), ("3 4 x",), ("5 y",), ("-1 +2",)],
                                  "line string")
    assert sorted(tuple(r) for r in ln.read_edge_lines(lines).collect()) == [(-1, 2), (1, 2), (3, 4)]
    assert ln.invalid_edge_lines(lines).count() == 5
    adj = spark.createDataFrame([("1 2 2 1",), ("3",), ("4 x",), ("  ",), ("5  6 ",)], "line string")
    assert sorted((r["src"], r["targets"]) for r in ln.read_adjacency_lines(adj).collect()) == [
        (1, [2, 2, 1]), (3, []), (5, [6])]
