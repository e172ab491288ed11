"""Labels from large keyword tables against first-match rules and plain substring search."""

import random

import pytest
from pyspark.sql import functions as F

from shoptalk.functions.rules import first_match
from shoptalk.operators.dedup import current_copies
from shoptalk.operators.keyword_search import label_by_keywords
from shoptalk.plans import watchlist
from shoptalk.sources.tables import read_tweets


def letters(rng, most):
    return "".join(rng.choices("aabé🤔 A", k=rng.randrange(most)))


@pytest.mark.parametrize("sizes", [{}, {"block": 11, "bucket": 50}])
def test_labels_equal_first_match_rules(spark, sizes):
    rng = random.Random(9)
    keywords = sorted({letters(rng, 5) for _ in range(80)} - {""}, key=lambda _: rng.random())
    rules = [(i, k, f"L{i % 7}") for i, k in enumerate(keywords, 1)]
    texts = spark.createDataFrame([(i, letters(rng, 12)) for i in range(200)], "id long, text string")
    table = spark.createDataFrame(rules, "priority long, keyword string, label string")
    got = {r.id: (r.label, r.keywords) for r in label_by_keywords(texts, table, **sizes).collect()}
    by_rules = first_match(F.col("text"), tuple(r[1:] for r in rules))
    expected = {r.id: (r.label, sum(k in r.text for k in keywords)) for r in texts.withColumn("label", by_rules).collect()}
    assert got == expected


def test_ten_thousand_keywords(spark):
    table = spark.range(1, 10_001).selectExpr("id AS priority", "concat('<', id, '>') AS keyword", "string(id) AS label")
    texts = spark.createDataFrame([(1, "<9999> <17> <10001>"), (2, "<0>"), (3, "")], "id long, text string")
    got = {r.id: (r.label, r.keywords) for r in label_by_keywords(texts, table).collect()}
    assert got == {1: ("17", 2), 2: (None, 0), 3: (None, 0)}
    assert {r.keywords for r in label_by_keywords(texts, table.limit(0)).collect()} == {0}
    assert label_by_keywords(texts.limit(0), table).count() == 0


def test_watchlist_of_stored_names(spark, sf0001):
    raw = read_tweets(spark, sf0001)
    names = [r.name for r in watchlist.names_in_posts(raw).collect()]
    names.sort(key=lambda n: (-len(n), n))
    got = {r.tweet_id: (r.label, r.names) for r in watchlist.label_posts_by_watchlist_job(spark, sf0001).collect()}
    for r in current_copies(raw, keep=[F.col("text")]).where("text IS NOT NULL").collect():
        found = [n for n in names if n in r.text]
        assert got.pop(r.id) == (found[0] if found else None, len(found))
    assert not got
