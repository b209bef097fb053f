"""The authority of posts and authors against a plain PageRank over the mentions."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from socialrank.plans import mentions
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def plain():
    """Distinct posts by id, who mentions whom, and each user's rank at the fixed point."""
    posts = {p["id"]: p for p in pq.read_table(f"{data_dir('odd')}/posts.parquet").to_pylist()}
    edges = defaultdict(set)
    for p in posts.values():
        for user in (p["entities"] or {}).get("user_mentions") or []:
            author = (p["user"] or {}).get("id")
            if user and None not in (author, user["id"]) and user["id"] != author:
                edges[author].add(user["id"])
    users = set(edges).union(*edges.values())
    ranks = dict.fromkeys(users, 1 / len(users))
    for _ in range(300):
        new = dict.fromkeys(users, 0.1 / len(users))
        for author, named in edges.items():
            for user in named:
                new[user] += 0.9 * ranks[author] / len(named)
        ranks = new
    return posts, edges, ranks


def test_post_authority_is_the_rank_of_the_author(spark, plain):
    posts, _, ranks = plain
    got = mentions.post_authority_job(spark, data_dir("odd")).collect()
    assert sorted(r.post_id for r in got) == sorted(posts)
    assert any(r.authority for r in got)
    for r in got:
        assert r.author_id == (posts[r.post_id]["user"] or {}).get("id")
        assert r.authority == pytest.approx(ranks.get(r.author_id, 0), rel=2e-3)


def test_top_authors_have_the_highest_ranks(spark, plain):
    posts, edges, ranks = plain
    got = mentions.top_authors_job(spark, data_dir("odd"), 20).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 21))
    assert [r.rank for r in got] == pytest.approx(sorted(ranks.values(), reverse=True)[:20], rel=2e-3)
    written = Counter((p["user"] or {}).get("id") for p in posts.values())
    mentioned = Counter(user for named in edges.values() for user in named)
    for r in got:
        assert r.rank == pytest.approx(ranks[r.user_id], rel=2e-3)
        assert (r.posts, r.mentioned_by) == (written[r.user_id], mentioned[r.user_id])
