"""PageRank, delta PageRank, degrees and hop distance on small graphs with known ranks."""

import pytest
from pyspark.sql import functions as F

from socialrank.operators import graph as g

# the fifteen-vertex example graph: vertex -> targets
FIFTEEN = {1: [2, 15], 2: [3, 4, 5, 6, 7], 3: [13], 4: [2], 5: [11, 12], 6: [1, 7, 8], 7: [1, 8],
           8: [1, 9, 10], 9: [1, 14], 10: [1, 13], 11: [1, 12], 12: [1], 13: [14], 14: [12], 15: [1]}
RANKS_10 = {1: 0.250774, 2: 0.146808, 3: 0.034762, 4: 0.034762, 5: 0.034762, 6: 0.034762, 7: 0.044649,
            8: 0.038914, 9: 0.021025, 10: 0.021025, 11: 0.024832, 12: 0.086876, 13: 0.048628, 14: 0.060278,
            15: 0.117145}
RANKS_18 = {1: 0.251186, 2: 0.146460, 3: 0.034886, 4: 0.034886, 5: 0.034886, 6: 0.034886, 7: 0.044775,
            8: 0.038922, 9: 0.021025, 10: 0.021025, 11: 0.024833, 12: 0.086602, 13: 0.048604, 14: 0.060233,
            15: 0.116793}
# the five-vertex delta example: vertex -> targets, ranks after initialisation and at the end
FIVE = {1: [2, 3, 4], 2: [1], 3: [5], 4: [2, 3], 5: [2, 4]}
FIVE_INIT = {1: 0.2, 2: 0.256667, 3: 0.171667, 4: 0.171667, 5: 0.2}
FIVE_FINAL = {1: 0.238068, 2: 0.244788, 3: 0.170473, 4: 0.171783, 5: 0.174902}


def edges_of(spark, adj):
    return spark.createDataFrame([(s, d) for s, ts in adj.items() for d in ts], "src long, dst long")


def ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def close(got, want, tol=1e-6):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=tol), k


def test_pagerank_stops_at_round_cap(spark):
    v = spark.range(1, 16).select(F.col("id"))
    close(ranks(g.pagerank(v, edges_of(spark, FIFTEEN))), RANKS_10)


def test_pagerank_converges(spark):
    v = spark.range(1, 16).select(F.col("id"))
    close(ranks(g.pagerank(v, edges_of(spark, FIFTEEN), max_iter=100)), RANKS_18)


def test_pagerank_leaks_and_drops_vertices_without_inlinks(spark):
    v = spark.range(1, 5).select(F.col("id"))
    e = spark.createDataFrame([(1, 2), (2, 3), (2, 4), (3, 2)], "src long, dst long")
    close(ranks(g.pagerank(v, e, max_iter=1, eps=0)), {2: 0.4625, 3: 0.14375, 4: 0.14375})
    close(ranks(g.pagerank(v, e, max_iter=2, eps=0)), {2: 0.1596875, 3: 0.2340625, 4: 0.2340625})


def test_delta_pagerank(spark):
    adj = spark.createDataFrame(list(FIVE.items()), "src long, targets array<long>")
    close(ranks(g.delta_pagerank(adj, max_iter=0)), FIVE_INIT)
    close(ranks(g.delta_pagerank(adj, threshold=2e-5)), FIVE_FINAL)


def test_delta_pagerank_leaky_graph(spark):
    adj = spark.createDataFrame([(1, [2]), (2, [3, 4]), (3, [2])], "src long, targets array<long>")
    close(ranks(g.delta_pagerank(adj, n=4, max_iter=0)), {1: 0.0375, 2: 0.4625, 3: 0.14375, 4: 0.10625})
    close(ranks(g.delta_pagerank(adj, n=4)), {1: 0.0375, 2: 0.158494, 3: 0.104872, 4: 0.067372})


def test_degrees_and_adjacency_keep_parallel_edges_and_self_loops(spark):
    e = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (3, 1)], "src long, dst long")
    deg = {r["id"]: (r["out_degree"], r["in_degree"]) for r in g.degree_report(e).collect()}
    assert deg == {1: (2, 1), 2: (1, 3), 3: (1, 0)}
    adj = {r["src"]: (r["targets"], r["out_degree"]) for r in g.build_adjacency(e).collect()}
    assert adj == {1: ([2, 2], 2), 2: ([2], 1), 3: ([1], 1)}


def test_hop_distance_matches_breadth_first_search(spark):
    # a chain with a shortcut and an unreachable pair
    edges = [(1, 2), (2, 3), (3, 4), (1, 4), (4, 5), (9, 10), (5, 5)]
    e = spark.createDataFrame(edges, "src long, dst long")
    seeds = spark.createDataFrame([(1,), (7,)], "id long")
    got = {r["id"]: r["hops"] for r in g.hop_distance(seeds, e).collect()}
    assert got == {1: 0, 7: 0, 2: 1, 4: 1, 3: 2, 5: 2}
    capped = {r["id"]: r["hops"] for r in g.hop_distance(seeds, e, max_hops=1).collect()}
    assert capped == {1: 0, 7: 0, 2: 1, 4: 1}
