"""Streaming jobs when a micro-batch runs again, rows come late, or requests fail."""

import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialrank import schemas
from socialrank.sources import storage
from socialrank.streaming import monitors


def rows(df):
    return sorted(map(str, df.collect()))


def test_window_monitor_counts_rows_days_late(spark, tmp_path):
    topic, out, ckpt = (str(tmp_path / x) for x in ("topic", "out", "ckpt"))
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()), T.StructField("n", T.LongType())])
    for part, days in enumerate((["2026-03-10"], ["2026-03-05", "2026-03-11"], ["2026-03-10"])):
        sent = spark.createDataFrame([(d,) for d in days], "day string").select(
            F.lit(part).cast("long").alias("entry_seq"), F.to_timestamp("day").alias("enqueued_ts"))
        storage.publish(sent, topic, str(part))
        stream = storage.read_topic_stream(spark, topic, schemas.FRONTIER)
        monitors.start_window_monitor(stream, "enqueued_ts", "1 day", out, ckpt).awaitTermination()
    got = {r.window_start.day: r.n for r in monitors.current_counts(spark, out, schema).collect()}
    assert got == {5: 1, 10: 2, 11: 1}


def made_up_replies(spark, friends, slow=()):
    """Two replies per made-up user; those of users in ``slow`` took five seconds."""
    replies = [
        (2 * n + k, n, endpoint, 200, body, 5000 if n in slow else 5)
        for n, found in friends.items()
        for k, (endpoint, body) in enumerate([
            ("friends.get", '{"response":%s}' % found),
            ("users.get", '{"response":[{"id":%d,"first_name":"A","last_name":"B"}]}' % n)])
    ]
    return spark.createDataFrame(
        replies, "reply_id long, user_id long, endpoint string, status int, body string, latency_ms long"
    ).withColumn("replied_ts", F.to_timestamp(F.lit("2026-03-01")))
