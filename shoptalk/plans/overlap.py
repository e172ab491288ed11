"""How many accounts retailers share, for any range of days, from stored daily summaries.

A summary is a theta sketch of the accounts that posted about a retailer on one day.
Sketches of several days merge without counting an account twice, and two
retailers' sketches intersect, so posts are read once, when their day is added.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.plans.timeline import current_retail_times
from shoptalk.session import scratch_path

#: Sketches keep up to two to this power of accounts: a standard error under one in a hundred.
PRECISION = 14

SUMMARIES = "ecomsite string, accounts binary, day date"


def account_days(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """``(ecomsite, day, user_id)`` of current retail posts with an author; repeats are kept."""
    rows = current_retail_times(raw, book, F.col("user.id").alias("user_id")).where("user_id IS NOT NULL")
    return rows.select("ecomsite", F.to_date("wall").alias("day"), "user_id")


def add_days(posts: DataFrame, path: str) -> None:
    """Store the summaries of the days in ``posts``; those of other days stay as they are."""
    summaries = posts.groupBy("ecomsite", "day").agg(F.theta_sketch_agg("user_id", PRECISION).alias("accounts"))
    (
        summaries.select("ecomsite", "accounts", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def weeks_ending(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``(first_day, last_day)``: for each day with a summary, the ``days`` days that end with it."""
    return summaries.select(F.col("day").alias("last_day"), F.date_sub("day", days - 1).alias("first_day")).distinct()


def _in_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows with the last day of each range that has their day; ranges are listed day by day."""
    days = ranges.select("last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return rows.join(days, "day")


def audience_overlap(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(last_day, site_a, site_b, accounts_either, accounts_both)`` for pairs of retailers in each range."""
    merged = _in_ranges(summaries, ranges).groupBy("last_day", "ecomsite").agg(
        F.theta_union_agg("accounts", PRECISION).alias("accounts")
    )
    a = merged.select("last_day", F.col("ecomsite").alias("site_a"), F.col("accounts").alias("a"))
    b = merged.select("last_day", F.col("ecomsite").alias("site_b"), F.col("accounts").alias("b"))
    return a.join(b, "last_day").where("site_a < site_b").select(
        "last_day",
        "site_a",
        "site_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", PRECISION)).cast("double").alias("accounts_either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("accounts_both"),
    )


def exact_overlap(posts: DataFrame, ranges: DataFrame) -> DataFrame:
    """The same from the posts themselves, to measure the estimates."""
    active = _in_ranges(posts.distinct(), ranges).select("last_day", "ecomsite", "user_id").distinct()
    sizes = active.groupBy("last_day", "ecomsite").agg(F.count(F.lit(1)).alias("n"))
    # An account's retailers are at most those of the rule table.
    sites = active.groupBy("last_day", "user_id").agg(F.sort_array(F.collect_set("ecomsite")).alias("sites"))
    one = sites.select("last_day", "sites", F.explode("sites").alias("site_a"))
    both = (
        one.select("last_day", "site_a", F.explode("sites").alias("site_b"))
        .where("site_a < site_b")
        .groupBy("last_day", "site_a", "site_b")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    a = sizes.select("last_day", F.col("ecomsite").alias("site_a"), F.col("n").alias("a"))
    b = sizes.select("last_day", F.col("ecomsite").alias("site_b"), F.col("n").alias("b"))
    pairs = a.join(b, "last_day").where("site_a < site_b").join(both, ["last_day", "site_a", "site_b"], "left")
    shared = F.coalesce("both", F.lit(0))
    return pairs.select(
        "last_day", "site_a", "site_b", (F.col("a") + F.col("b") - shared).alias("either"), shared.alias("both")
    )


def largest_error(estimated: DataFrame, exact: DataFrame) -> float | None:
    """The largest error of an estimate, as a share of the accounts about either retailer."""
    off = F.greatest(F.abs(F.col("accounts_either") - F.col("either")), F.abs(F.col("accounts_both") - F.col("both")))
    return estimated.join(exact, ["last_day", "site_a", "site_b"]).agg(F.max(off / F.col("either"))).first()[0]


def retailer_audience_overlap(
    spark: SparkSession, raw: DataFrame, book: RuleBook, folder: str
) -> tuple[DataFrame, float | None]:
    """Summarise all posts in ``folder``, answer the week up to each day, and measure the largest error."""
    posts = account_days(raw, book)
    path = os.path.join(folder, "summaries")
    add_days(posts, path)
    summaries = read_summaries(spark, path)
    ranges = weeks_ending(summaries)
    overlap = audience_overlap(summaries, ranges)
    error = largest_error(overlap, exact_overlap(posts, ranges))
    spark.createDataFrame([(error,)], "largest_error double").write.mode("overwrite").parquet(os.path.join(folder, "metrics"))
    return overlap, error


def retailer_audience_overlap_job(spark, folder: str, out: str | None = None) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return retailer_audience_overlap(spark, tweets, book, out or scratch_path(spark, "audience_overlap"))[0]
