"""People you may know: users whom many of a user's friends list as a friend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialrank.operators.graph import materialize

#: Users with more friends than this have their candidates counted by several tasks.
MANY_FRIENDS = 5000

#: Pairs of users that a task counts in memory.
PAIRS_A_TASK = 500_000


def suggest_friends(profiles: DataFrame, k: int = 10) -> DataFrame:
    """For each user of ``profiles`` (id, name, friends), the ``k`` users whom most of their friends list.

    Friend lists count as sets, without nulls and the user themselves; friendship counts in the
    direction in which it is listed.  Users whom someone lists already are not suggested to them.
    Returns id, position (from 1; ties by smaller id), suggested_id, suggested_name and shared, the number of
    friends who list the suggested user.

    Each user is joined to their friends' lists.  A friend whose list would be copied for more users than
    a task's fair share allows is split into pieces, each of which serves some of those users.
    """
    friends = F.array_except(F.array_compact(F.coalesce("friends", F.array().cast("array<bigint>"))), F.array("id"))
    lists, _ = materialize(profiles.where("id is not null").select("id", "name", friends.alias("friends")))
    listed = lists.select("id", F.explode("friends").alias("friend"))

    # how many pairs of users come about through each friend
    load = listed.groupBy("friend").agg(F.count(F.lit(1)).alias("users")).join(
        lists.select(F.col("id").alias("friend"), F.size("friends").alias("length")), "friend")
    load, seen = materialize(load.select("friend", (F.col("users") * F.col("length")).alias("pairs")),
                             F.sum("pairs").alias("pairs"))
    tasks = (seen["pairs"] or 0) // PAIRS_A_TASK + 1
    share = max(1, (seen["pairs"] or 0) // int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # at most one friend for each task can exceed a task's share, so this is small enough to broadcast
    hot = F.broadcast(load.where(F.col("pairs") > share).select(
        "friend", F.ceil(F.col("pairs") / share).cast("int").alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    served = lists.select(F.col("id").alias("friend"), "friends").join(hot, "friend", "left").select(
        "friend", "friends", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))

    def count(some: DataFrame, *, whole: bool) -> DataFrame:
        users = some.select("id", F.explode("friends").alias("friend")).join(hot, "friend", "left").select(
            "id", "friend", F.pmod(F.xxhash64("id"), pieces).cast("int").alias("piece"))
        through = users.join(served, ["friend", "piece"]).select("id", "friends", F.lit(1).alias("one"))
        # a user's own friends join the count as zeros that mark them, which saves a second join
        through = through.unionByName(some.select("id", "friends", F.lit(0).alias("one")))
        # lists that move whole take a fraction of the room of their pairs, which are then counted where they are
        through = through.repartition(tasks, "id") if whole else through
        pairs = through.select("id", F.explode("friends").alias("suggested_id"), "one").where("id != suggested_id")
        return pairs.groupBy("id", "suggested_id").agg(F.sum("one").alias("shared"), F.min("one").alias("unknown"))

    few = F.size("friends") <= MANY_FRIENDS
    counts = count(lists.where(few), whole=True).unionByName(count(lists.where(~few), whole=False))
    best = Window.partitionBy("id").orderBy(F.desc("shared"), "suggested_id")
    top = counts.where("unknown = 1").withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    names = lists.select(F.col("id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    return top.join(names, "suggested_id", "left").select("id", "position", "suggested_id", "suggested_name", "shared")
