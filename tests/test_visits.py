"""Links to unvisited profiles, looked up in the state of a stream."""

from socialrank import schemas
from socialrank.functions.ids import DEFAULT_PREFIX
from socialrank.sources import storage
from socialrank.streaming.visits import NewLinkJob

BATCHES, FETCHES = 20, 40

#: Where a user's friends stand in the order of fetching: as many were fetched before in every micro-batch.
FRIENDS = (-70, -55, -1, 1, 50, 90)


def test_cost_of_a_micro_batch_stays_level(spark, tmp_path):
    """Made-up users, 40 fetched in each micro-batch, who list fetched, later and visited users; with a restart."""
    topic, out, checkpoint = (str(tmp_path / x) for x in ("topic", "out", "checkpoint"))

    def uri(user):
        return f"{DEFAULT_PREFIX}{user}"

    marked, want, bytes_read = {uri(n) for n in range(7000, 7100)}, [], []
    visited = spark.createDataFrame([(u,) for u in marked], "uri string")
    for n in range(BATCHES):
        rows = []
        for user in range(n * FETCHES, (n + 1) * FETCHES):
            friends = [(user + k) % 5000 for k in FRIENDS] + [7000 + user % 200]
            status = ("ok", "ok", "ok", "error", "timeout")[user % 5]
            profile = (user, f"user {user}", friends, "{}") if status == "ok" else None
            rows.append((user, uri(user), None, status, profile, None))
        marked |= {r[1] for r in rows if r[3] != "timeout"}
        want += [(r[0], r[0], f) for r in rows if r[4] for f in r[4][2] if uri(f) not in marked]
        # the first fetch of the log is delivered again and again
        first = (0, uri(0), None, "ok", (0, "user 0", [999], "{}"), None)
        storage.publish(spark.createDataFrame(rows + [first] * (n > 0), schemas.FETCH).coalesce(1), topic, f"{n:02}")
        if n in (BATCHES // 2 - 1, BATCHES - 1):
            query = NewLinkJob(spark, topic, visited, out).start(checkpoint, max_files_per_trigger=1)
            query.awaitTermination()
            for progress in query.recentProgress:
                if progress["numInputRows"]:
                    bytes_read.append(sum(s["customMetrics"]["rocksdbTotalBytesRead"] for s in progress["stateOperators"]))
    got = NewLinkJob(spark, topic, visited, out).links()
    assert sorted((r.fetch_seq, r.src, r.dst) for r in got.collect()) == sorted(want)
    assert len(bytes_read) == BATCHES
    assert sum(bytes_read[-5:]) < 1.5 * sum(bytes_read[2:7]), bytes_read


def test_visits_are_looked_up_without_python(spark, tmp_path):
    """Python workers would ask the state for one URI at a time, which takes most of a large micro-batch."""
    topic, out, checkpoint = (str(tmp_path / x) for x in ("topic", "out", "checkpoint"))
    fetches = [(1, f"{DEFAULT_PREFIX}1", None, "ok", (1, "made up", [1, 2, 3], "{}"), None)]
    storage.publish(spark.createDataFrame(fetches, schemas.FETCH), topic, "0")
    job = NewLinkJob(spark, topic, spark.createDataFrame([(f"{DEFAULT_PREFIX}2",)], "uri string"), out)
    query = job.start(checkpoint)
    query.awaitTermination()
    assert {s["operatorName"] for p in query.recentProgress for s in p["stateOperators"]} == {"stateStoreSave"}
    assert [tuple(r) for r in job.links().collect()] == [(1, 1, 3, f"{DEFAULT_PREFIX}3")]
