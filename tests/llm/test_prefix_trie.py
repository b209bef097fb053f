"""Tree contraction and the conversation trie against plain loops, on made-up trees and chat turns."""

import hashlib
import random
import zlib
from collections import defaultdict

from socialrank.llm import prefix_trie
from socialrank.llm.prefix_trie import branch_conversations, build_trie, read_turns
from socialrank.llm.tree_contraction import subtree_totals


def test_totals_of_chains_stars_and_random_trees(spark):
    rng = random.Random(9)
    parents = {0: None} | {i: i - 1 for i in range(1, 150)}  # a chain
    parents |= {i: rng.choice([0, 5, 149]) for i in range(150, 250)}  # with leaves at three places
    parents |= {250: None} | {i: rng.randrange(250, i) for i in range(251, 400)}  # and a second tree
    rows = [((i,), None if p is None else (p,), i % 7, "kept") for i, p in parents.items()]
    tree = spark.createDataFrame(rows, "node struct<id:long>, above struct<id:long>, size long, note string")
    sizes, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in parents.values():
        children[p] += 1
    for i in parents:
        at = i
        while at is not None:
            sizes[at] += i % 7
            leaves[at] += not children[i]
            at = parents[at]
    got = {r.node.id: r for r in subtree_totals(tree, ["size"]).collect()}
    assert got.keys() == parents.keys()
    for i, r in got.items():
        assert (r.above and r.above.id, r.size, r.children, r.leaves, r.note) == (parents[i], sizes[i], children[i], leaves[i], "kept")


def _plain(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(v)] for c, v in turns.items()}
    whole, members, children = {}, defaultdict(list), defaultdict(int)
    for c, own in sorted(turns.items()):
        taken = zlib.crc32(str(c).encode()) % 9
        whole[c] = tuple(turns.get(c - c % 5, [])[:taken] + own[taken:])
        for d in range(len(whole[c]) + 1):
            members[whole[c][:d]].append(c)
    for node in members:
        children[node[:-1]] += node != ()
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in convs if whole[c] == node)
        parent = members[node[:-1]][0] if node else None
        leaves = sum(not children[n] for n in below)
        out.append((convs[0], len(node), parent, len(convs), children[node], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(10)
    rows = [(c, t, rng.choice("ua"), rng.choice(["é", "yes", "no"])) for c in range(10, 60) for t in range(rng.randrange(9))]
    rows += [(61, t, "u", f"turn {t}") for t in range(40)] + [(62, t, "u", f"turn {t}") for t in range(40)]
    rows += [(70, None, "u", "x"), (70, None, "u", "x"), (70, 0, None, None), (71, 3, "a", ""), (None, 1, "u", "x"), (72, 1, "u", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as size", "2 as pos")
    monkeypatch.setattr(prefix_trie, "PIECE", 7)
    monkeypatch.setattr(prefix_trie, "LISTED", 4)

    def trie(conversations):
        return sorted(map(tuple, build_trie(*branch_conversations(read_turns(conversations))).collect()), key=str)

    assert trie(table) == _plain(rows)
    assert trie(table.limit(0)) == []
