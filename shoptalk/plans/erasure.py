"""Erase posts that were deleted on the platform, with the reposts that repeat them.

Posts, raw capture lines and annotations are written again without them, as one
numbered version, so a run that stops halfway leaves nothing half cleaned.  The
delete notices stay among the lines, and the erased ids are kept with the
version: copies and reposts that arrive later are erased too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.session import scratch_path
from shoptalk.sources import capture
from shoptalk.sources.tables import read_annotations, read_capture_lines, read_tweets, table_path
from shoptalk.sources.versions import finish_version, latest_version, new_version


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def erased_ids(deleted: DataFrame, reposts: DataFrame) -> DataFrame:
    """``deleted`` (``tweet_id``) and, along any chain of ``reposts`` (``tweet_id,
    reposted_id``), all that repeats them, each once.

    Every pass follows the chains one link further from the ids found last, so
    there are as many passes as the longest chain has links.
    """
    spark = deleted.sparkSession
    found = newest = _stored(deleted.where("tweet_id IS NOT NULL").distinct(), scratch_path(spark, "erased"))
    while not newest.isEmpty():
        repeats = reposts.join(newest.select(F.col("tweet_id").alias("reposted_id")), "reposted_id", "left_semi")
        fresh = repeats.select("tweet_id").distinct().join(found, "tweet_id", "left_anti")
        newest = _stored(fresh, scratch_path(spark, "erased"))
        found = found.unionByName(newest)
    return found


def erase_deleted_posts(
    spark: SparkSession, tweets: DataFrame, lines: DataFrame, annotations: DataFrame, base: str
) -> DataFrame:
    """Write the three tables without erased posts as the next version at ``base``.

    Returns one row for each erased id that had rows: whether a notice names it
    (``deleted``) or it repeats an erased post (``repost``), and its rows in each table.
    """
    before, after = latest_version(spark, base), new_version(spark, base)
    # Each line is parsed once.  Only ids are kept of it: texts of erased posts must not stay behind.
    parsed = _stored(
        capture.parse_capture_lines(lines)
        .where("kind IN ('post', 'delete') AND tweet_id IS NOT NULL")
        .select("line_id", "kind", "tweet_id", "reposted_id"),
        scratch_path(spark, "line_ids"),
    )
    notices = parsed.where("kind = 'delete'").select("tweet_id")
    posts = parsed.where("kind = 'post'")
    known = notices
    if before:
        earlier = spark.read.parquet(os.path.join(before, "erased"))
        notices = notices.unionByName(earlier.where("reason = 'deleted'").select("tweet_id"))
        known = notices.unionByName(earlier.select("tweet_id"))
    reposts = _stored(
        tweets.select(F.col("id").alias("tweet_id"), F.col("retweeted_status.id").alias("reposted_id"))
        .unionByName(posts.select("tweet_id", "reposted_id"))
        .where("reposted_id IS NOT NULL")
        .distinct(),
        scratch_path(spark, "reposts"),
    )
    named = notices.distinct().withColumn("named", F.lit(True))
    erased = _stored(
        erased_ids(known, reposts)
        .join(named, "tweet_id", "left")
        .select("tweet_id", F.when(F.col("named"), "deleted").otherwise("repost").alias("reason")),
        os.path.join(after, "erased"),
    )
    gone = erased.select("tweet_id")
    tweets.join(gone, tweets.id == gone.tweet_id, "left_anti").write.parquet(table_path(after, "tweets"))
    annotations.join(gone, "tweet_id", "left_anti").write.parquet(table_path(after, "post_annotations"))
    gone_lines = posts.join(gone, "tweet_id", "left_semi").select("line_id")
    lines.join(gone_lines, "line_id", "left_anti").write.parquet(table_path(after, "tweet_lines"))
    finish_version(spark, after)

    tables = {"tweet_rows": tweets.select(F.col("id").alias("tweet_id")), "capture_lines": posts, "annotations": annotations}
    rows = None
    for name, table in tables.items():
        part = table.select("tweet_id", F.lit(name).alias("table"))
        rows = part if rows is None else rows.unionByName(part)
    counts = (
        rows.join(gone, "tweet_id", "left_semi")
        .groupBy("tweet_id")
        .agg(*[F.count_if(F.col("table") == name).alias(name) for name in tables])
    )
    return erased.join(counts, "tweet_id").select("tweet_id", "reason", *tables)


def erase_deleted_posts_job(spark, folder: str, out: str | None = None) -> DataFrame:
    return erase_deleted_posts(
        spark,
        read_tweets(spark, folder),
        read_capture_lines(spark, folder),
        read_annotations(spark, folder),
        out or scratch_path(spark, "erasure"),
    )
