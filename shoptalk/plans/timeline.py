"""Time-based analyses: calendar series, rolling windows, spikes and capture delay.

Post times are parsed strictly from the platform's time text; rows whose time
does not parse are dropped.  Calendar days, hours and minutes are UTC
whatever the session time zone.  Daily series run over the current copy of
each post (one row per id), so a post captured twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, first_match
from shoptalk.functions.text import post_wall_clock, utc_date, utc_instant
from shoptalk.operators.dedup import current_copies
from shoptalk.operators.labelling import retail_posts
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.sources.tables import read_tweets


def _retail_times(raw: DataFrame, book: RuleBook) -> DataFrame:
    """Retail rows (repeats kept) with their parsed UTC wall-clock post time."""
    return (
        retail_posts(raw, book)
        .withColumn("wall", post_wall_clock(F.col("created_at")))
        .where(F.col("wall").isNotNull())
    )


def posts_by_weekday_hour(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Retail posts per weekday (1 Monday to 7 Sunday) and UTC hour."""
    rows = _retail_times(raw, book).select(
        (F.weekday("wall") + 1).alias("weekday"), F.hour("wall").alias("hour")
    )
    return rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("posts"))


def posts_per_minute_series(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Retail posts per calendar minute, days kept apart."""
    rows = _retail_times(raw, book).select(
        F.timestamp_seconds(F.floor(F.unix_seconds(utc_instant(F.col("wall"))) / 60) * 60).alias("minute_start")
    )
    return rows.groupBy("minute_start").agg(F.count(F.lit(1)).alias("posts"))


# Account-age bands at posting time: (label, upper bound in days, exclusive).
AGE_BANDS = (("under_30d", 30), ("30d_1y", 365), ("1y_5y", 1825))


def account_age_at_post(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Retail posts per retailer by the author account's age at posting, in four bands."""
    rows = raw.where(F.col("text").isNotNull()).select(
        first_match(F.col("text"), book.retailer).alias("ecomsite"),
        post_wall_clock(F.col("created_at")).alias("wall"),
        post_wall_clock(F.col("user.created_at")).alias("account"),
    )
    rows = rows.where(
        F.col("ecomsite").isNotNull() & F.col("wall").isNotNull() & F.col("account").isNotNull()
    )
    seconds = F.unix_micros(utc_instant(F.col("wall"))) - F.unix_micros(utc_instant(F.col("account")))
    age = F.floor(seconds / F.lit(86_400_000_000))
    band = None
    for label, upper in AGE_BANDS:
        band = F.when(age < upper, F.lit(label)) if band is None else band.when(age < upper, F.lit(label))
    band = band.otherwise(F.lit("over_5y"))
    return rows.groupBy("ecomsite", band.alias("band")).agg(F.count(F.lit(1)).alias("posts"))


def _lags(raw: DataFrame) -> DataFrame:
    """Rows with a parseable post time: capture day and capture delay in seconds."""
    post = utc_instant(post_wall_clock(F.col("created_at")))
    return raw.select(
        utc_date(F.col("captured_at")).alias("capture_day"),
        ((F.unix_micros("captured_at") - F.unix_micros(post)) / F.lit(1e6)).alias("lag"),
    ).where(F.col("lag").isNotNull())


def late_capture_report(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC capture day: rows, rows captured over an hour late, and the largest delay."""
    out = _lags(raw).groupBy("capture_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )
    return out.withColumn("late_share", (F.col("late_rows") / F.col("rows")).cast("double"))


def capture_lag_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate capture-delay percentiles per UTC capture day (mergeable summaries)."""
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    out = _lags(raw).groupBy("capture_day").agg(q.alias("q"))
    return out.select(
        "capture_day",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p95", "p99"))],
    )


def current_retail_times(raw: DataFrame, book: RuleBook, *cols) -> DataFrame:
    """Current copies with text, a retailer and a parseable time: ``(id, ecomsite, wall)`` and ``cols``."""
    label = F.when(F.col("text").isNotNull(), first_match(F.col("text"), book.retailer))
    current = current_copies(
        raw, keep=[label.alias("ecomsite"), post_wall_clock(F.col("created_at")).alias("wall"), *cols]
    )
    return current.where(F.col("ecomsite").isNotNull() & F.col("wall").isNotNull())


def retailer_daily_mentions(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Current retail posts per UTC post day and retailer."""
    rows = current_retail_times(raw, book)
    # One row per post id after the current-copy pick: rows are distinct ids.
    return rows.groupBy(F.to_date("wall").alias("day"), "ecomsite").agg(
        F.count(F.lit(1)).alias("posts")
    )


def offer_share_daily(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Per UTC post day and retailer: current retail posts, those using offer
    wording, and their share, to follow promotion campaigns over time."""
    label = F.when(F.col("text").isNotNull(), first_match(F.col("text"), book.retailer))
    offer = first_match(F.col("text"), book.offer).isNotNull()
    current = current_copies(
        raw,
        keep=[
            label.alias("ecomsite"),
            post_wall_clock(F.col("created_at")).alias("wall"),
            offer.alias("offer"),
        ],
    ).where(F.col("ecomsite").isNotNull() & F.col("wall").isNotNull())
    out = current.groupBy(F.to_date("wall").alias("day"), "ecomsite").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("offer").alias("offer_posts")
    )
    return out.withColumn("share", (F.col("offer_posts") / F.col("posts")).cast("double"))


def retailer_share_of_voice_daily(daily: DataFrame) -> DataFrame:
    """Each retailer's share of the day's retail posts.

    The window is per day over the daily counts: one row per retailer, so each
    partition holds at most as many rows as there are retailer labels.
    """
    total = F.sum("posts").over(Window.partitionBy("day"))
    return daily.withColumn("share", (F.col("posts") / total).cast("double"))


def retailer_mention_spikes(
    daily: DataFrame, lookback: int = 3, min_posts: int = 20, factor: float = 2.0
) -> DataFrame:
    """Days on which a retailer's posts reach ``factor`` times its mean over the
    ``lookback`` preceding days (and at least ``min_posts``).

    Missing days count as zero between the first and last day of the whole
    input: each retailer's calendar is generated from that range.  The daily
    counts hold one row per day and retailer label, so their size is bounded
    by the observation period and the rule table, not by the data volume; the
    range is a window over them.
    """
    everything = Window.partitionBy()
    calendar = (
        daily.select(
            "ecomsite",
            F.min("day").over(everything).alias("first_day"),
            F.max("day").over(everything).alias("last_day"),
        )
        .distinct()
        .select("ecomsite", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    )
    filled = calendar.join(daily, ["ecomsite", "day"], "left").select(
        "ecomsite", "day", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")
    )
    w = Window.partitionBy("ecomsite").orderBy("day")
    prior = w.rowsBetween(-lookback, -1)
    with_base = filled.select(
        "day",
        "ecomsite",
        "posts",
        F.avg("posts").over(prior).alias("baseline"),
        F.count(F.lit(1)).over(prior).alias("_n"),
    ).where(F.col("_n") == lookback)
    spikes = with_base.where(
        (F.col("posts") >= min_posts) & (F.col("posts") >= F.lit(factor) * F.col("baseline"))
    )
    return spikes.select(
        "day",
        "ecomsite",
        "posts",
        F.col("baseline").cast("double").alias("baseline"),
        F.when(F.col("baseline") > 0, F.col("posts") / F.col("baseline")).cast("double").alias("ratio"),
    )


def rolling_24h_mentions(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Current retail posts per retailer in 24-hour windows sliding by one hour."""
    rows = current_retail_times(raw, book).withColumn("ts", utc_instant(F.col("wall")))
    windows = rows.groupBy(F.window("ts", "24 hours", "1 hour").alias("w"), "ecomsite").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return windows.select(F.col("w.start").alias("window_start"), "ecomsite", "posts")


def posts_by_weekday_hour_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return posts_by_weekday_hour(tweets, book)


def posts_per_minute_series_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return posts_per_minute_series(tweets, book)


def account_age_at_post_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return account_age_at_post(tweets, book)


def late_capture_report_job(spark, folder: str) -> DataFrame:
    return late_capture_report(read_tweets(spark, folder))


def capture_lag_quantiles_job(spark, folder: str) -> DataFrame:
    return capture_lag_quantiles(read_tweets(spark, folder))


def retailer_daily_mentions_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return retailer_daily_mentions(tweets, book)


def offer_share_daily_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return offer_share_daily(tweets, book)


def retailer_share_of_voice_daily_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return retailer_share_of_voice_daily(retailer_daily_mentions(tweets, book))


def retailer_mention_spikes_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return retailer_mention_spikes(retailer_daily_mentions(tweets, book))


def rolling_24h_mentions_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return rolling_24h_mentions(tweets, book)
