"""Friend suggestions against a plain count, with a user whom everybody lists."""

import random
from collections import Counter

from socialrank.operators import suggestions
from socialrank.operators.suggestions import suggest_friends


def test_suggestions_with_a_hub_nulls_and_repeats(spark):
    draw = random.Random(4)
    # made-up users: 1 is listed by all and lists many; 7 has no list, 8 an empty one
    lists = {u: [1, *(draw.randrange(1, 70) for _ in range(5)), None, u] for u in range(2, 60)}
    lists[1] = [*range(30, 80), 30]
    lists[7], lists[8] = None, []
    rows = [(u, f"user {u}", friends) for u, friends in lists.items()] + [(None, "nobody", [1, 2])]
    got = {}
    for r in suggest_friends(spark.createDataFrame(rows, "id long, name string, friends array<long>"), 4).collect():
        got.setdefault(r.id, []).append((r.position, r.suggested_id, r.suggested_name, r.shared))

    sets = {u: {f for f in friends or [] if f not in (None, u)} for u, friends in lists.items()}
    want = {}
    for u, friends in sets.items():
        shared = Counter(w for f in friends for w in sets.get(f, ()) if w != u and w not in friends)
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:4]
        if best:
            want[u] = [(n, w, f"user {w}" if w in lists else None, c) for n, (w, c) in enumerate(best, 1)]
    assert {u: sorted(rows) for u, rows in got.items()} == want


def test_no_profiles_give_no_suggestions(spark):
    assert suggest_friends(spark.createDataFrame([], "id long, name string, friends array<long>")).count() == 0


def test_candidates_counted_by_several_tasks_are_the_same(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(u, f"user {u}", [draw.randrange(90) for _ in range(draw.randrange(12))]) for u in range(80)]  # made-up users
    profiles = spark.createDataFrame(rows, "id long, name string, friends array<long>")
    got = []
    for many in (5000, 5, 0):
        monkeypatch.setattr(suggestions, "MANY_FRIENDS", many)
        got.append(sorted(map(tuple, suggest_friends(profiles, 3).collect())))
    assert got[0] and got[1] == got[0] and got[2] == got[0]
