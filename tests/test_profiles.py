"""Profiles at posting time against a plain search through all sightings."""

import os

import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from shoptalk.functions.text import post_time
from shoptalk.operators.dedup import current_copies
from shoptalk.plans.profiles import author_profile_at_posting
from shoptalk.sources.tables import read_tweets


def low(value):
    return (value is not None, value)


@pytest.mark.parametrize("hours_earlier", [0, 60])
def test_profile_is_the_latest_one_seen_before(spark, hours_earlier):
    # Capture times moved back put sightings before many posts, and after others.
    raw = read_tweets(spark, os.path.join(data_root(), "sf0.001"))
    raw = raw.withColumn("captured_at", F.col("captured_at") - F.expr(f"INTERVAL {hours_earlier} HOURS"))
    seen = {}
    for r in raw.selectExpr("captured_at", "user.*").collect():
        if r.id is not None:
            seen.setdefault(r.id, []).append((r.captured_at, r.followers_count, r.screen_name, r.verified))
    expected = {}
    times_of = [F.col("user.id").alias("user_id"), post_time(F.col("created_at")).alias("at")]
    for r in current_copies(raw, keep=times_of).collect():
        if r.user_id is None or r.at is None:
            continue
        times = [s[0] for s in seen[r.user_id]]
        before = [t for t in times if t <= r.at]
        time = max(before) if before else min(times)
        best = max((s for s in seen[r.user_id] if s[0] == time), key=lambda s: tuple(map(low, s[1:])))
        expected[r.id] = (r.user_id, time, best[2], best[3], best[1])
    got = author_profile_at_posting(raw).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    assert len(got) == len(expected) > 0
