"""Each post with its author's profile as known when it was posted.

An as-of join without a range join: posts and sightings of an account are put in one
order of time, and each post looks back to the latest sighting before it.  The order is
kept within hours, and each hour takes over the last sighting of the hours before, so an
account with very many posts spreads over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptalk.functions.text import post_time
from shoptalk.operators.dedup import current_copies
from shoptalk.sources.tables import read_tweets


def sightings(raw: DataFrame) -> DataFrame:
    """``(user_id, seen_at, profile)``: each account's profile at each capture time.

    Of several profiles at one time, the one with most followers counts, then the last
    screen name, then a verified one; nulls come last.
    """
    profile = F.struct("user.followers_count", "user.screen_name", "user.verified")
    seen = raw.where("user.id IS NOT NULL").groupBy(F.col("user.id").alias("user_id"), F.col("captured_at").alias("seen_at"))
    return seen.agg(F.max(profile).alias("profile"))


def author_profile_at_posting(raw: DataFrame) -> DataFrame:
    """The latest sighting of its author at or before each current post's time, or else the first one after.

    Posts without an author or a readable time are left out.
    """
    posts = current_copies(raw, keep=[F.col("user.id").alias("user_id"), post_time(F.col("created_at")).alias("at")])
    posts = posts.where("user_id IS NOT NULL AND at IS NOT NULL")
    seen = sightings(raw).select("user_id", F.struct("seen_at", "profile").alias("seen"))
    hour = F.floor(F.unix_seconds("at") / 3600).alias("hour")
    events = (
        seen.select("user_id", F.col("seen.seen_at").alias("at"), F.lit(None).cast("long").alias("id"), "seen")
        .unionByName(posts.select("user_id", "at", "id"), allowMissingColumns=True)
        .select("*", hour)
    )
    hours = events.groupBy("user_id", "hour").agg(F.max("seen").alias("last"), F.min("seen").alias("first"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    earlier, later = by_hour.rowsBetween(Window.unboundedPreceding, -1), by_hour.rowsBetween(0, Window.unboundedFollowing)
    carried = hours.select(
        "user_id", "hour", F.max("last").over(earlier).alias("before"), F.min("first").over(later).alias("after")
    )
    # A sighting at a post's own time comes before the post.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", F.col("id").isNotNull())
    found = events.withColumn("inside", F.max("seen").over(so_far)).where("id IS NOT NULL")
    return (
        found.join(carried, ["user_id", "hour"])
        .select(F.col("id").alias("tweet_id"), "user_id", F.coalesce("inside", "before", "after").alias("s"))
        .select("tweet_id", "user_id", "s.seen_at", "s.profile.screen_name", "s.profile.verified", "s.profile.followers_count")
    )


def author_profile_at_posting_job(spark, folder: str) -> DataFrame:
    return author_profile_at_posting(read_tweets(spark, folder))
