"""The live crawl monitor against a plain count, over late rows, repeated deliveries and a restart."""

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from socialrank.sources import storage
from socialrank.streaming.crawl_monitor import CrawlMonitor
from tests.conftest import data_dir


def _plain(folder):
    log = pd.read_parquet(f"{data_dir(folder)}/fetch_log.parquet", columns=["fetch_seq", "uri", "crawl_ts", "status"])
    log = log.drop_duplicates("fetch_seq").sort_values(["crawl_ts", "fetch_seq"])
    log["again"] = log.duplicated("uri")
    want = []
    for minute, rows in log.groupby(log["crawl_ts"].dt.floor("min")):
        top = sorted(Counter(rows["uri"]).items(), key=lambda x: (-x[1], x[0].encode()))[:10]
        want.append((minute.timestamp(), len(rows), int((rows["status"] != "ok").sum()), int(rows["again"].sum()),
                     [u for u, _ in top], [n for _, n in top]))
    return want


def _rows(frame):
    return sorted((r["at"], *r[1:6]) for r in frame.withColumn("window_start", F.unix_micros("window_start") / 1e6)
                  .withColumnRenamed("window_start", "at").collect())


def test_minutes_over_shuffled_parts_repeats_and_a_restart(spark, tmp_path):
    log = spark.read.parquet(f"{data_dir('odd')}/fetch_log.parquet")
    topic, out, ckpt = (str(tmp_path / x) for x in ("fetched", "out", "ckpt"))
    shuffled = F.pmod(F.xxhash64("fetch_seq"), F.lit(3))
    for part in range(3):
        rows = log.where(shuffled == part)
        if part:
            rows = rows.unionByName(log.where((shuffled == part - 1) & (F.col("fetch_seq") % 10 == 0)))  # delivered again
        storage.publish(rows.coalesce(1), topic, str(part))
        monitor = CrawlMonitor(spark, topic, out)
        monitor.start(ckpt, max_files_per_trigger=1).awaitTermination()
        assert monitor.minutes().count() > 0
    assert _rows(monitor.minutes()) == _plain("odd")
    rates = monitor.rates().collect()
    assert sum(r["rows"] for r in rates) == log.select("fetch_seq").distinct().count()
    assert all(r["bytes_per_s"] > r["rows_per_s"] > 0 for r in rates if r["rows"])
