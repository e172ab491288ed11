"""Profile history against a row-by-row walk of each account's captures.
The accounts are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from shoptalk.plans.accounts import profile_history, refresh_profile_history
from shoptalk.sources.tables import read_tweets


def brute(rows):
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[1], r[2] is not None, r[2] or ""))
        last = object()
        starts = []
        for _, t, name, ver in items:
            if (name, ver) != last:
                starts.append((t, name, ver))
                last = (name, ver)
        for i, (t, name, ver) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((user, t, nxt, name, ver, nxt is None))
    return sorted(out, key=repr)


def test_versions_across_hour_buckets(spark):
    t0 = dt.datetime(2020, 4, 1, 9, 0)
    rows = [
        (1, t0, "a", False),
        (1, t0 + dt.timedelta(minutes=10), "a", False),
        (1, t0 + dt.timedelta(hours=1), "a", False),
        (1, t0 + dt.timedelta(hours=2), "b", False),
        (1, t0 + dt.timedelta(hours=2, minutes=5), "a", False),
        (1, t0 + dt.timedelta(hours=5), "a", True),
        (2, t0, None, None),
        (2, t0 + dt.timedelta(hours=3), None, None),
        (2, t0 + dt.timedelta(hours=4), "z", None),
    ]
    df = spark.createDataFrame(
        [(u, t, n, v) for u, t, n, v in rows],
        "uid bigint, captured_at timestamp, sn string, ver boolean",
    ).select(
        F.struct(F.col("uid").alias("id"), F.col("sn").alias("screen_name"), F.col("ver").alias("verified")).alias("user"),
        "captured_at",
    )
    got = sorted((tuple(r) for r in profile_history(df).collect()), key=repr)
    assert got == brute(rows)


def test_matches_brute_force_on_stored_posts(spark, sf0001):
    tweets = read_tweets(spark, sf0001)
    rows = [
        (r[0], r[1], r[2], r[3])
        for r in tweets.where(F.col("user.id").isNotNull())
        .select("user.id", "captured_at", "user.screen_name", "user.verified")
        .collect()
    ]
    got = sorted((tuple(r) for r in profile_history(tweets).collect()), key=repr)
    assert got == brute(rows)


def test_later_load_extends_history(spark, sf0001):
    from shoptalk.plans.accounts import extend_profile_history

    tweets = read_tweets(spark, sf0001)
    middle = tweets.select(F.percentile_approx(F.unix_micros("captured_at"), 0.5, 100000)).first()[0]
    early = tweets.where(F.unix_micros("captured_at") <= middle)
    late = tweets.where(F.unix_micros("captured_at") > middle)
    history = profile_history(early).cache()
    extended = sorted(
        (tuple(r) for r in extend_profile_history(history, late.where(F.col("user.id").isNotNull())).collect()),
        key=repr,
    )
    whole = sorted((tuple(r) for r in profile_history(tweets).collect()), key=repr)
    assert extended == whole


def test_late_rows_enter_the_history(spark, scratch):
    t0 = dt.datetime(2020, 4, 1, 9, 0)
    rows = [(u, t0 + dt.timedelta(minutes=m), n, v) for u, m, n, v in [(1, 0, "a", True), (1, 90, "a", True), (2, 5, None, None), (2, 9, "z", None)]]
    # The first arrives late, the second at a time already read, the third in order.
    late = [(1, t0 + dt.timedelta(minutes=30), "b", True), (1, t0 + dt.timedelta(minutes=90), "c", None), (3, t0 + dt.timedelta(days=1), "n", False)]

    def posts(given):
        df = spark.createDataFrame(given, "uid bigint, captured_at timestamp, sn string, ver boolean")
        return df.selectExpr("named_struct('id', uid, 'screen_name', sn, 'verified', ver) AS user", "captured_at")

    base = f"{scratch}/history"
    for given, all_rows in ((rows, rows), (late, rows + late), (rows + late, rows + late)):
        got = sorted((tuple(r) for r in refresh_profile_history(posts(given), base).collect()), key=repr)
        assert got == brute(all_rows)
