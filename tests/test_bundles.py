"""Closed hashtag sets against all subsets of made-up tag lists."""

import random
from itertools import combinations

import pytest

from shoptalk.plans.bundles import hashtag_bundles, post_tags
from shoptalk.sources.tables import read_tweets


def closed_sets(posts, least):
    counts = {}
    for tags in posts.values():
        for size in range(1, len(tags) + 1):
            for chosen in combinations(sorted(tags), size):
                counts[chosen] = counts.get(chosen, 0) + 1
    every = set().union(*posts.values()) if posts else set()
    return {
        s: n
        for s, n in counts.items()
        if n >= least
        and len(s) > 1
        and not any(counts.get(tuple(sorted({*s, t})), 0) == n for t in every - set(s))
    }


@pytest.mark.parametrize(("seed", "share"), [(1, 0.001), (2, 0.05), (3, 0.2)])
def test_bundles_are_the_closed_frequent_sets(spark, seed, share):
    rng = random.Random(seed)
    campaign = ["Sale", "sale", "éclair", "tv"]
    posts = {i: set(rng.sample("abcdef", rng.randrange(1, 5))) for i in range(80)}
    posts |= {100 + i: {*campaign, *rng.sample("abc", rng.randrange(3))} for i in range(12)}
    rows = [(i, t) for i, tags in posts.items() for t in tags]
    got = hashtag_bundles(spark.createDataFrame(rows, "id long, tag string"), min_support=share).collect()
    expected = closed_sets(posts, max(5, -(-share * len(posts) // 1)))
    assert {tuple(r.tags): r.posts for r in got} == expected
    assert len(got) == len(expected)
    assert all(r.support == r.posts / len(posts) for r in got)


def test_a_long_list_posted_again_and_again_is_one_bundle(spark):
    tags = [f"t{i:02}" for i in range(40)]
    rows = [(i, t) for i in range(6) for t in tags]
    got = hashtag_bundles(spark.createDataFrame(rows, "id long, tag string")).collect()
    assert [(r.tags, r.posts) for r in got] == [(tags, 6)]


def test_bundles_of_stored_posts(spark, sf0001):
    tags = post_tags(read_tweets(spark, sf0001))
    posts = {}
    for r in tags.collect():
        posts.setdefault(r.id, set()).add(r.tag)
    got = {tuple(r.tags): r.posts for r in hashtag_bundles(tags).collect()}
    assert got == closed_sets(posts, 5)
    assert hashtag_bundles(tags.limit(0)).count() == 0
