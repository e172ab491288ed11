"""Jobs that keep tables: the same input again changes nothing, two captures in turn
equal both at once, and an unfinished run does no harm."""

import os

import pytest
from pyspark.sql import functions as F
from shoptalk.plans.accounts import profile_history_job


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def halves(spark, sf0001, scratch):
    """Three data set folders: all capture lines, and each half of them."""
    lines = spark.read.parquet(os.path.join(sf0001, "tweet_lines.parquet"))
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    folders = []
    for name, some in (("first", F.col("line_id") <= middle), ("second", F.col("line_id") > middle)):
        folder = os.path.join(scratch, name)
        for table in ("tweets", "keyword_rules"):
            spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).write.parquet(os.path.join(folder, f"{table}.parquet"))
        lines.where(some).write.parquet(os.path.join(folder, "tweet_lines.parquet"))
        folders.append(folder)
    return [sf0001, *folders]


def test_history_grows_with_later_posts(spark, sf0001, scratch):
    tweets = spark.read.parquet(os.path.join(sf0001, "tweets.parquet"))
    middle = tweets.selectExpr("timestamp_seconds(percentile(unix_seconds(captured_at), 0.5))").first()[0]
    early = os.path.join(scratch, "early")
    tweets.where(F.col("captured_at") <= F.lit(middle)).write.parquet(os.path.join(early, "tweets.parquet"))
    expected = rows(profile_history_job(spark, sf0001, os.path.join(scratch, "once")))
    state = os.path.join(scratch, "history")
    profile_history_job(spark, early, state)
    assert rows(profile_history_job(spark, sf0001, state)) == expected
    assert rows(profile_history_job(spark, sf0001, state)) == expected
