"""Account-level analyses: followers, activity, authorship per retailer, profile history.

One automated account may write a large share of all rows, so every
per-account count is a partial-then-final aggregation (the hot account
collapses to one row per partition before the shuffle), and every per-group
top-k is limited on the map side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, first_match
from shoptalk.functions.text import post_wall_clock, year_of
from shoptalk.operators.dedup import current_copies
from shoptalk.operators.ranking import numbered, top_per_group
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.session import scratch_path
from shoptalk.sources.tables import read_tweets
from shoptalk.sources.versions import finish_version, latest_version, new_version

HISTORY_COLUMNS = ("user_id", "valid_from", "valid_to", "screen_name", "verified", "is_current")


def distinct_accounts_by_year(raw: DataFrame) -> DataFrame:
    """Distinct accounts and rows per account-creation year (cut from the profile time text)."""
    rows = raw.where(F.col("user.id").isNotNull() & F.col("user.created_at").isNotNull()).select(
        year_of(F.col("user.created_at")).alias("year"), F.col("user.id").alias("user_id")
    )
    out = rows.groupBy("year").agg(
        F.count_distinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("rows")
    )
    return out.orderBy(F.desc("year"))


def top_followed_accounts(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most followers, each once, with their latest screen name."""
    rows = raw.where(F.col("user.id").isNotNull() & F.col("user.followers_count").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.followers_count").alias("followers"),
        "captured_at",
    )
    # Latest capture first, then more followers, then the smaller name with null last.
    name_order = F.struct(
        (-F.unix_micros("captured_at")).alias("t"),
        (-F.col("followers")).alias("f"),
        F.col("screen_name").isNull().alias("missing"),
        F.col("screen_name").alias("name"),
    )
    per_account = rows.groupBy("user_id").agg(
        F.max("followers").alias("followers"), F.min_by("screen_name", name_order).alias("screen_name")
    )
    order = [F.desc("followers"), F.asc("user_id")]
    top = per_account.orderBy(*order).limit(k)
    return numbered(top, order).select("rank", "user_id", "screen_name", "followers")


def follower_change(raw: DataFrame) -> DataFrame:
    """Per account: followers at its first and last captured row, and the change."""
    rows = raw.where(F.col("user.id").isNotNull() & F.col("user.followers_count").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        F.col("user.followers_count").alias("f"),
        "captured_at",
    )
    out = rows.groupBy("user_id").agg(
        F.min_by("f", F.struct("captured_at", "f")).alias("first_followers"),
        F.max_by("f", F.struct("captured_at", "f")).alias("last_followers"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select(
        "user_id",
        "first_followers",
        "last_followers",
        (F.col("last_followers") - F.col("first_followers")).alias("change"),
        "rows",
    )


def high_volume_authors(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most distinct posts, their share, and active days.

    A post's author is the author of its current copy.  The share divides by
    the number of authored posts, a one-row aggregate joined to the top rows.
    """
    current = current_copies(
        raw,
        keep=[
            F.col("user.id").alias("user_id"),
            F.to_date(post_wall_clock(F.col("created_at"))).alias("day"),
        ],
    ).where(F.col("user_id").isNotNull())
    per_author = current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("day").alias("active_days")
    )
    order = [F.desc("posts"), F.asc("user_id")]
    top = numbered(per_author.orderBy(*order).limit(k), order)
    # The total is one row; it meets the k top rows on a constant key.
    total = current.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    return top.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "rank",
        "user_id",
        "posts",
        (F.col("posts") / F.col("total")).cast("double").alias("share"),
        "active_days",
    ).orderBy("rank")


def top_authors_by_retailer(raw: DataFrame, book: RuleBook = RuleBook(), k: int = 5) -> DataFrame:
    """The ``k`` accounts posting most about each retailer, with their share of its posts.

    Per-retailer totals are a separate aggregation with one row per retailer
    label, joined by broadcast: its size is bounded by the rule table.
    """
    label = F.when(F.col("text").isNotNull(), first_match(F.col("text"), book.retailer))
    rows = current_copies(
        raw, keep=[label.alias("ecomsite"), F.col("user.id").alias("user_id")]
    ).where(F.col("ecomsite").isNotNull() & F.col("user_id").isNotNull())
    counts = rows.groupBy("ecomsite", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    totals = rows.groupBy("ecomsite").agg(F.count(F.lit(1)).alias("total"))
    top = top_per_group(counts, "ecomsite", [F.desc("posts"), F.asc("user_id")], k)
    return top.join(F.broadcast(totals), "ecomsite").select(
        "ecomsite",
        "rank",
        "user_id",
        "posts",
        (F.col("posts") / F.col("total")).cast("double").alias("share"),
    )


def profile_history(raw: DataFrame) -> DataFrame:
    """Slowly changing profile table: one row per account and unbroken stretch of
    the same (screen name, verified flag), in capture order.

    A version starts where the pair differs from the previous row's (nulls
    equal to nulls); ``valid_to`` is the next version's start.  An account's
    rows are compared within capture-hour buckets, and the first row of a
    bucket with the last state of the account's previous bucket (a table with
    one row per account and hour), so even an account holding a large share of
    all rows is spread over many tasks.
    """
    rows = raw.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        "captured_at",
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.verified").alias("verified"),
        F.date_trunc("hour", "captured_at").alias("bucket"),
    )
    state = F.struct("screen_name", "verified")
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy(
        "captured_at", F.asc_nulls_first("screen_name")
    )
    last_states = rows.groupBy("user_id", "bucket").agg(
        F.max_by(state, F.struct("captured_at", "screen_name")).alias("last_state")
    )
    previous = last_states.select(
        "user_id",
        "bucket",
        F.lag("last_state").over(Window.partitionBy("user_id").orderBy("bucket")).alias("before"),
    )
    prev_row = F.struct(F.lag("screen_name").over(in_bucket), F.lag("verified").over(in_bucket))
    first_in_bucket = F.row_number().over(in_bucket) == 1
    flagged = rows.join(previous, ["user_id", "bucket"]).withColumn(
        "_start",
        F.when(first_in_bucket, F.col("before").isNull() | ~state.eqNullSafe(F.col("before"))).otherwise(
            ~state.eqNullSafe(prev_row)
        ),
    )
    starts = flagged.where("_start")
    per_account = Window.partitionBy("user_id").orderBy("captured_at", F.asc_nulls_first("screen_name"))
    versions = starts.select(
        "user_id",
        F.col("captured_at").alias("valid_from"),
        F.lead("captured_at").over(per_account).alias("valid_to"),
        "screen_name",
        "verified",
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def profile_rows(raw: DataFrame) -> DataFrame:
    """Profile observations ``(user, captured_at)`` of stored rows, as the history reads them."""
    return raw.where(F.col("user.id").isNotNull()).select("user", "captured_at")


def extend_profile_history(history: DataFrame, later: DataFrame) -> DataFrame:
    """Append the versions of a later load to a history, closing open versions.

    Closed versions stay as they are.  Each account's open version is fed back
    as one observation at its start, ahead of the new rows, so a new version
    closes it (``valid_to`` set, ``is_current`` false) and an unchanged state
    extends it.  Only open versions and new rows are reprocessed.
    """
    closed = history.where(~F.col("is_current"))
    reopened = history.where(F.col("is_current")).select(
        F.struct(
            F.col("user_id").alias("id"),
            F.col("screen_name").alias("screen_name"),
            F.col("verified").alias("verified"),
        ).alias("user"),
        F.col("valid_from").alias("captured_at"),
    )
    observed = later.select(
        F.struct(
            F.col("user.id").alias("id"),
            F.col("user.screen_name").alias("screen_name"),
            F.col("user.verified").alias("verified"),
        ).alias("user"),
        "captured_at",
    )
    return closed.unionByName(profile_history(reopened.unionByName(observed)))


def distinct_accounts_by_year_job(spark, folder: str) -> DataFrame:
    return distinct_accounts_by_year(read_tweets(spark, folder))


def top_followed_accounts_job(spark, folder: str) -> DataFrame:
    return top_followed_accounts(read_tweets(spark, folder))


def follower_change_job(spark, folder: str) -> DataFrame:
    return follower_change(read_tweets(spark, folder))


def high_volume_authors_job(spark, folder: str) -> DataFrame:
    return high_volume_authors(read_tweets(spark, folder))


def top_authors_by_retailer_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return top_authors_by_retailer(tweets, book)


def refresh_profile_history(tweets: DataFrame, base: str) -> DataFrame:
    """Bring the history stored at ``base`` up to ``tweets`` and return it.

    The distinct observations of each profile are kept beside the history.  Rows may
    arrive late or at a time already read: the accounts that have new observations are
    worked out again from all of theirs, and the others' versions stay as they are.
    """
    spark = tweets.sparkSession
    before, after = latest_version(spark, base), new_version(spark, base)
    profile = F.struct("user.id", "user.screen_name", "user.verified").alias("user")
    seen = tweets.where("user.id IS NOT NULL").select("captured_at", profile).distinct()
    path = os.path.join(after, "observed")
    if not before:
        seen.write.parquet(path)
        history = profile_history(spark.read.parquet(path))
    else:
        known = spark.read.parquet(os.path.join(before, "observed"))
        new = os.path.join(after, "new")
        seen.subtract(known).write.parquet(new)
        fresh = spark.read.parquet(new)
        known.unionByName(fresh).write.parquet(path)
        changed = fresh.select(F.col("user.id").alias("user_id")).distinct()
        observed = spark.read.parquet(path).withColumn("user_id", F.col("user.id"))
        old = spark.read.parquet(os.path.join(before, "history"))
        history = old.join(changed, "user_id", "left_anti").unionByName(
            profile_history(observed.join(changed, "user_id", "left_semi"))
        )
    history.select(*HISTORY_COLUMNS).write.parquet(os.path.join(after, "history"))
    finish_version(spark, after)
    return spark.read.parquet(os.path.join(after, "history"))


def profile_history_job(spark, folder: str, out: str | None = None) -> DataFrame:
    return refresh_profile_history(read_tweets(spark, folder), out or scratch_path(spark, "profile_history"))
