"""The nightly run: merge a new capture into the stored posts, drop deleted posts, renew the reports.

Posts and delete notices are stored together as one numbered version after each run.  A
run starts from the latest version, so captures add up.  Merging picks each post's best
copy, whatever was merged before, so running again with the same capture changes nothing.
Notices are kept: a copy of a deleted post that arrives later is dropped too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.plans.jobs import run_reports
from shoptalk.session import scratch_path
from shoptalk.sources import capture
from shoptalk.sources.tables import read_capture_lines
from shoptalk.sources.versions import finish_version, latest_version, new_version

#: The fields that the reports read, and those that decide between copies.
FIELDS = ("id", "captured_at", "captured", "created_at", "text", "lang", "retweet_count", "favorite_count", "place", "entities", "user")


def _record(df: DataFrame, captured: bool, **fields) -> DataFrame:
    return df.select(
        F.col(fields["id"]).alias("id"),
        F.col(fields["stamp"]).alias("captured_at"),
        F.lit(captured).alias("captured"),
        "created_at",
        "text",
        "lang",
        "retweet_count",
        "favorite_count",
        F.struct(F.col(fields["country"]).alias("country_code")).alias("place"),
        F.struct(F.transform(fields["tags"], lambda t: F.struct(t.alias("text"))).alias("hashtags")).alias("entities"),
        F.struct(*[F.col(c).alias(n) for n, c in fields["user"].items()]).alias("user"),
    )


def stored_records(tweets: DataFrame) -> DataFrame:
    """Stored posts with the fields that the nightly run keeps."""
    user = {n: f"user.{n}" for n in ("id", "screen_name", "followers_count", "created_at")}
    return _record(
        tweets, False, id="id", stamp="captured_at", country="place.country_code", tags="entities.hashtags.text", user=user
    )


def captured_records(parsed: DataFrame) -> DataFrame:
    """Posts among parsed capture lines, in the same shape."""
    user = {"id": "user_id", "screen_name": "screen_name", "followers_count": "followers_count", "created_at": "user_created_at"}
    return _record(
        parsed.where("kind = 'post'"), True, id="tweet_id", stamp="received_at", country="country_code", tags="hashtags", user=user
    )


def merge_records(copies: DataFrame) -> DataFrame:
    """One record for each post id: the copy of the latest time, captured before stored, with most retweets.

    Copies still tied prefer text, then an author, then more favourites.
    """
    rank = F.struct(
        "captured_at",
        "captured",
        "retweet_count",
        F.col("text").isNotNull().alias("has_text"),
        F.col("user.id").isNotNull().alias("has_author"),
        "favorite_count",
        # Ties beyond this differ in details; the order makes the choice repeatable.
        F.hash(*[c for c in FIELDS if c != "id"]).alias("rest"),
    )
    best = copies.groupBy("id").agg(F.max_by(F.struct(*[c for c in FIELDS if c != "id"]), rank).alias("best"))
    return best.select("id", "best.*")


def refresh_posts(spark: SparkSession, tweets: DataFrame, lines: DataFrame, base: str) -> DataFrame:
    """Merge capture lines into the posts stored at ``base``; the first run starts from ``tweets``."""
    before, after = latest_version(spark, base), new_version(spark, base)
    # Each line is parsed once, for its post or its notice.
    capture.write_parsed(capture.parse_capture_lines(lines), os.path.join(after, "capture"))
    parsed = spark.read.parquet(os.path.join(after, "capture"))
    deleted = parsed.where("kind = 'delete' AND tweet_id IS NOT NULL").select(F.col("tweet_id").alias("id"))
    if before:
        stored = spark.read.parquet(os.path.join(before, "posts"))
        deleted = deleted.unionByName(spark.read.parquet(os.path.join(before, "deleted")))
    else:
        stored = stored_records(tweets)
    deleted.distinct().write.parquet(os.path.join(after, "deleted"))
    gone = spark.read.parquet(os.path.join(after, "deleted"))
    left = stored.unionByName(captured_records(parsed)).join(gone, "id", "left_anti")
    merge_records(left).write.parquet(os.path.join(after, "posts"))
    finish_version(spark, after)
    return spark.read.parquet(os.path.join(after, "posts"))


def nightly_report_refresh(
    spark: SparkSession, tweets: DataFrame, lines: DataFrame, book: RuleBook, base: str
) -> DataFrame:
    """Refresh the posts at ``<base>/state``, write all ten reports to ``<base>/reports`` and return their rows."""
    posts = refresh_posts(spark, tweets, lines, os.path.join(base, "state"))
    return run_reports(spark, posts, book, os.path.join(base, "reports"), range(1, 11))


def nightly_report_refresh_job(spark, folder: str, out: str | None = None) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return nightly_report_refresh(
        spark, tweets, read_capture_lines(spark, folder), book, out or scratch_path(spark, "nightly")
    )
