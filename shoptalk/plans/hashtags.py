"""Hashtag analyses beyond the standard hashtag report.

Hashtag keys are open-ended and heavy-tailed, so every per-group top-k here
is a ``row_number`` window with a ``rank <= k`` filter, which Spark limits on
the map side before the shuffle; no retailer's tags are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook
from shoptalk.functions.text import fold_case_width, post_wall_clock
from shoptalk.operators.dedup import current_copies
from shoptalk.operators.labelling import explode_hashtags, in_language, posts_of, retail_posts
from shoptalk.operators.pairs import unordered_pairs
from shoptalk.operators.ranking import numbered, top_per_group
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.sources.tables import read_tweets


def top_hashtags_by_retailer(raw: DataFrame, book: RuleBook = RuleBook(), k: int = 5) -> DataFrame:
    """The ``k`` most used hashtags in each retailer's retail posts, all languages."""
    retail = retail_posts(raw, book)
    tags = retail.select(
        "ecomsite", F.explode(F.col("hashtags").getField("text")).alias("hashtagText")
    ).where(F.col("hashtagText").isNotNull())
    counts = tags.groupBy("ecomsite", "hashtagText").agg(F.count(F.lit(1)).alias("count"))
    top = top_per_group(counts, "ecomsite", [F.desc("count"), F.asc("hashtagText")], k)
    return top.select("ecomsite", "rank", "hashtagText", "count")


def top_hashtags_folded(raw: DataFrame, k: int = 12) -> DataFrame:
    """The hashtag report with spelling variants merged.

    English posts in any regional variant (``en``, ``en-gb``, ``EN``); each tag
    is folded with NFKC and lower case, and ``variants`` counts the distinct
    original spellings merged into it.
    """
    lang = F.lower(F.col("lang"))
    english = posts_of(raw).where((lang == "en") | lang.startswith("en-"))
    # Count each original spelling first, then fold only the distinct spellings:
    # the normalising function runs once per spelling, not once per occurrence.
    spellings = explode_hashtags(english).groupBy("hashtagText").agg(F.count(F.lit(1)).alias("n"))
    folded = spellings.withColumn("tag", fold_case_width(F.col("hashtagText"))).where(F.col("tag") != "")
    counts = folded.groupBy("tag").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).alias("variants")
    )
    order = [F.desc("count"), F.asc("tag")]
    return numbered(counts.orderBy(*order).limit(k), order).select("rank", "tag", "count", "variants")


def approx_heavy_hashtags(raw: DataFrame, share: float = 0.005) -> DataFrame:
    """Hashtags making up at least ``share`` of hashtag occurrences in ``en`` posts.

    Counts are exact partial-then-final aggregates; the threshold divides by
    the total number of occurrences, a one-row aggregate broadcast to them.
    """
    tags = explode_hashtags(in_language(posts_of(raw), "en"))
    counts = tags.groupBy("hashtagText").agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    # The total is one row, broadcast to the per-tag counts on a constant key.
    total = tags.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.where(F.col("est_count") >= F.lit(share) * F.col("total")).select("hashtagText", "est_count")


def approx_distinct_hashtags_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hashtags per UTC post day (HyperLogLog++, 1% standard error)."""
    rows = raw.select(
        F.to_date(post_wall_clock(F.col("created_at"))).alias("day"),
        F.explode(F.col("entities.hashtags.text")).alias("tag"),
    ).where(F.col("day").isNotNull() & F.col("tag").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct("tag", rsd).cast("double").alias("tags_estimate"))


def hashtag_cooccurrence(raw: DataFrame, min_posts: int = 5) -> DataFrame:
    """Pairs of distinct tags used together in at least ``min_posts`` current posts."""
    tags = current_copies(raw, keep=[F.col("entities.hashtags.text").alias("tags")])
    posts = tags.select(unordered_pairs(F.col("tags")).alias("pairs"))
    pairs = posts.select(F.explode("pairs").alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    return counts.where(F.col("posts") >= min_posts)


def top_hashtags_by_retailer_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return top_hashtags_by_retailer(tweets, book)


def top_hashtags_folded_job(spark, folder: str) -> DataFrame:
    return top_hashtags_folded(read_tweets(spark, folder))


def approx_heavy_hashtags_job(spark, folder: str) -> DataFrame:
    return approx_heavy_hashtags(read_tweets(spark, folder))


def approx_distinct_hashtags_daily_job(spark, folder: str) -> DataFrame:
    return approx_distinct_hashtags_daily(read_tweets(spark, folder))


def hashtag_cooccurrence_job(spark, folder: str) -> DataFrame:
    return hashtag_cooccurrence(read_tweets(spark, folder))
