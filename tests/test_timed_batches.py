"""Batches with a time limit against a plain loop, over several micro-batches and a restart."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from socialrank.operators import timed_batches
from socialrank.sources import storage
from socialrank.streaming.timed_batches import TimedBatchJob

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _plain(rows, size, wait):
    """(entry_seq, batch_id, arrived, released) of messages (entry_seq, enqueued), times in seconds."""
    batches, latest = [], 0
    for seq, enqueued in sorted(rows):
        latest = max(latest, enqueued)
        if not batches or len(batches[-1]) == size or latest > batches[-1][0][1] + wait:
            batches.append([])
        batches[-1].append((seq, latest))
    return [(seq, n, at, b[-1][1] if len(b) == size else b[0][1] + wait) for n, b in enumerate(batches) for seq, at in b]


def _seconds(frame):
    at = [F.unix_micros(c) / 1e6 for c in ("arrived_ts", "released_ts")]
    return sorted(map(tuple, frame.select("entry_seq", "batch_id", *at).collect()))


@pytest.mark.parametrize(("block", "size", "pace"), [(7, 5, 20), (10, 10, 1), (9, 4, 200)])
def test_batches_over_blocks_micro_batches_and_a_restart(spark, tmp_path, monkeypatch, block, size, pace):
    monkeypatch.setattr(timed_batches, "BLOCK", block)
    rng, now, rows = random.Random(pace), 0, []
    for seq in range(120):
        now += rng.choice([0, 0, pace, 3 * pace])
        rows.append((seq * 3, max(0, now - rng.choice([0, 0, 50]))))
    frame = spark.createDataFrame([(s, f"sn://id{s}", START + dt.timedelta(seconds=t), 0) for s, t in rows],
                                  "entry_seq long, uri string, enqueued_ts timestamp, found_by long")
    topic, out = str(tmp_path / "frontier"), str(tmp_path / "out")
    for part, (low, high) in enumerate([(0, 100), (100, 110), (110, 400)]):
        storage.publish(frame.where((F.col("entry_seq") >= low) & (F.col("entry_seq") < high)).coalesce(1), topic, str(part))
        job = TimedBatchJob(spark, topic, out, size, 60)
        job.start(str(tmp_path / "ckpt")).awaitTermination()
    origin = START.timestamp()
    want = [(s, n, origin + a, origin + r) for s, n, a, r in _plain(rows, size, 60)]
    before = _seconds(job.batches())
    assert before == want[:len(before)]
    assert len(want) - len(before) <= size
    job.release_due(START)
    assert _seconds(job.batches()) == before
    job.release_due()
    job.release_due()
    assert _seconds(job.batches()) == want
