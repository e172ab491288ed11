"""Approximate queries against exact answers computed by brute force, at sf0.01."""

import math

from pyspark.sql import functions as F

from shoptalk.functions.text import post_wall_clock, utc_date, utc_instant
from shoptalk.operators.labelling import retail_posts
from shoptalk.plans import hashtags as H
from shoptalk.plans import labels as L
from shoptalk.plans import timeline as T
from shoptalk.plans.inputs import tweets_and_rules


def rank_ok(values, q, got, slack=0.01):
    """``got`` is one of ``values`` whose 1-based ascending rank lies within
    ``slack * n`` of ``ceil(q * n)``."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack * n + 1e-9 for r in ranks)


def test_distinct_authors_within_five_percent(spark, sf001):
    tweets, book = tweets_and_rules(spark, sf001)
    exact = {r["ecomsite"]: r["authors"] for r in L.distinct_authors_by_retailer(tweets, book).collect()}
    approx = {r["ecomsite"]: r["authors_estimate"] for r in L.approx_distinct_authors_by_retailer(tweets, book).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_retweet_quantiles_rank_bounds(spark, sf001):
    tweets, book = tweets_and_rules(spark, sf001)
    values = {}
    for r in retail_posts(tweets, book).where(F.col("retweets").isNotNull()).select("ecomsite", "retweets").collect():
        values.setdefault(r["ecomsite"], []).append(r["retweets"])
    for r in L.approx_retweet_quantiles(tweets, book).collect():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(values[r["ecomsite"]], q, r[col]), (r["ecomsite"], col)


def test_capture_lag_quantiles_rank_bounds(spark, sf001):
    tweets, _ = tweets_and_rules(spark, sf001)
    post = post_wall_clock(F.col("created_at"))
    rows = tweets.select(
        utc_date(F.col("captured_at")).alias("day"),
        ((F.unix_micros("captured_at") - F.unix_micros(utc_instant(post))) / F.lit(1e6)).alias("lag"),
    ).where(F.col("lag").isNotNull())
    values = {}
    for r in rows.collect():
        values.setdefault(r["day"], []).append(r["lag"])
    got = T.capture_lag_quantiles(tweets).collect()
    assert {r["capture_day"] for r in got} == set(values)
    for r in got:
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert rank_ok(values[r["capture_day"]], q, r[col]), (r["capture_day"], col)


def test_heavy_hashtags_bounds(spark, sf001):
    tweets, _ = tweets_and_rules(spark, sf001)
    tags = (
        tweets.where(F.col("text").isNotNull() & (F.col("lang") == "en"))
        .select(F.explode("entities.hashtags.text").alias("t"))
        .where(F.col("t").isNotNull())
    )
    exact = {r["t"]: r["n"] for r in tags.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r["hashtagText"]: r["est_count"] for r in H.approx_heavy_hashtags(tweets).collect()}
    assert {t for t, n in exact.items() if n >= 0.005 * total} <= set(got)
    assert all(exact[t] >= 0.004 * total for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.001 * total for t in got)


def test_distinct_hashtags_daily_within_five_percent(spark, sf001):
    tweets, _ = tweets_and_rules(spark, sf001)
    rows = tweets.select(
        F.to_date(post_wall_clock(F.col("created_at"))).alias("day"),
        F.explode("entities.hashtags.text").alias("t"),
    ).where(F.col("day").isNotNull() & F.col("t").isNotNull())
    exact = {r["day"]: r["n"] for r in rows.groupBy("day").agg(F.count_distinct("t").alias("n")).collect()}
    got = {r["day"]: r["tags_estimate"] for r in H.approx_distinct_hashtags_daily(tweets).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
