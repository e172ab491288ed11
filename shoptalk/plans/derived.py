"""Views derived from finished reports, as the charts and the web table show them.

Each takes a finished report (at most a few hundred rows) and reshapes it:
percentages for the pie chart, the band of ranks a chart shows, fractional
hours for a line plot, and the one-row-per-name view of the follower table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptalk.functions.text import fractional_hour
from shoptalk.operators.ranking import last_per_key, rank_band, share_of_total
from shoptalk.plans import reports as R
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.sources.tables import read_tweets


def category_shares(category_report: DataFrame) -> DataFrame:
    """Each category's percentage of the report total, one decimal, half to even."""
    return share_of_total(category_report).select("rank", "category", "count", "pct").orderBy("rank")


def top_followed_by_name(follower_report: DataFrame) -> DataFrame:
    """One row per screen name (null is one name): the value of its last row and its first rank."""
    return last_per_key(follower_report, "screen_name", "rank")


def hashtag_rank_band(hashtag_report: DataFrame, first: int = 2, last: int = 11) -> DataFrame:
    """Ranks 2 to 11 of the hashtag report: the band its chart shows."""
    return rank_band(hashtag_report, first, last).select("rank", "hashtagText", "count")


def minute_curve(minute_report: DataFrame) -> DataFrame:
    """The minute report with each ``HH:mm`` key as a fractional hour."""
    return minute_report.withColumn("hour_fraction", fractional_hour(F.col("time_in_hour"))).orderBy(
        "position"
    )


def category_shares_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return category_shares(R.posts_by_category(tweets, book))


def top_followed_by_name_job(spark, folder: str) -> DataFrame:
    return top_followed_by_name(R.top_followed(read_tweets(spark, folder)))


def hashtag_rank_band_job(spark, folder: str) -> DataFrame:
    return hashtag_rank_band(R.top_hashtags(read_tweets(spark, folder)))


def minute_curve_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return minute_curve(R.posts_by_minute(tweets, book))
