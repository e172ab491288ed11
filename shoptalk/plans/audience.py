"""What accounts do after mentioning a retailer, and what unhappy posts talk about.

All counts run over the current copy of each post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook
from shoptalk.functions.text import utc_instant
from shoptalk.operators.ranking import top_per_group
from shoptalk.operators.sequence import with_previous
from shoptalk.plans.annotations import annotation_consensus
from shoptalk.plans.current import current_retail, folded_words
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.plans.timeline import current_retail_times
from shoptalk.sources.tables import read_annotations


def _authored(raw: DataFrame, book: RuleBook) -> DataFrame:
    return current_retail_times(raw, book, F.col("user.id").alias("user_id")).where("user_id is not null")


def retailer_switches(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """How often an account's next retail post is about another retailer, by pair of retailers."""
    minute = F.floor(F.unix_seconds(utc_instant(F.col("wall"))) / 60)
    posts = _authored(raw, book).withColumn("minute", minute)
    moves = with_previous(posts, "user_id", "minute", ["wall", "id"], "ecomsite", "from_site")
    pairs = (
        moves.where("from_site != ecomsite")
        .groupBy("from_site", F.col("ecomsite").alias("to_site"))
        .agg(F.count("*").alias("switches"), F.count_distinct("user_id").alias("accounts"))
    )
    return pairs.withColumn("share", F.col("switches") / F.sum("switches").over(Window.partitionBy("from_site")))


def retailer_audience_retention(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Accounts by the day they first mention a retailer, and how many mention it again on later days."""
    days = _authored(raw, book).select("ecomsite", "user_id", F.to_date("wall").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("ecomsite", "user_id"))
    counts = (
        days.withColumn("cohort_day", first)
        .groupBy("ecomsite", "cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("accounts"))
    )
    cohort = Window.partitionBy("ecomsite", "cohort_day")
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("days_later") == 0, F.col("accounts"))).over(cohort)
    ).withColumn("share", F.col("accounts") / F.col("cohort_size"))


def retailer_sentiment_keywords(
    raw: DataFrame, annotations: DataFrame, book: RuleBook = RuleBook(), k: int = 20
) -> DataFrame:
    """The ``k`` words per retailer whose share of its negative posts most exceeds their share of all its posts."""
    negative = annotation_consensus(annotations).where("sentiment = 'negative'")
    posts = current_retail(raw, book, F.col("text")).join(
        negative.select(F.col("tweet_id").alias("id"), F.lit(1).alias("negative")), "id", "left"
    )
    sizes = posts.groupBy("ecomsite").agg(F.count("negative").alias("all_negative"), F.count("*").alias("all_posts"))
    words = posts.select("ecomsite", "negative", F.explode(F.array_distinct(folded_words(F.col("text")))).alias("word"))
    counts = words.groupBy("ecomsite", "word").agg(F.count("negative").alias("negative_posts"), F.count("*").alias("posts"))

    def exact(name: str) -> F.Column:
        return F.col(name).cast("decimal(18,0)")

    # Both shares over a common denominator, which is the same for all words of a retailer.
    lead = exact("negative_posts") * exact("all_posts") - exact("posts") * exact("all_negative")
    ahead = counts.where("negative_posts > 0").join(sizes, "ecomsite").withColumn("lead", lead).where("lead > 0")
    top = top_per_group(ahead, "ecomsite", [F.desc("lead"), F.asc("word")], k)
    excess = F.col("negative_posts") / F.col("all_negative") - F.col("posts") / F.col("all_posts")
    return top.select("ecomsite", "rank", "word", "negative_posts", "posts", excess.alias("excess"))


def retailer_switches_job(spark, folder: str) -> DataFrame:
    return retailer_switches(*tweets_and_rules(spark, folder))


def retailer_audience_retention_job(spark, folder: str) -> DataFrame:
    return retailer_audience_retention(*tweets_and_rules(spark, folder))


def retailer_sentiment_keywords_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return retailer_sentiment_keywords(tweets, read_annotations(spark, folder), book)
