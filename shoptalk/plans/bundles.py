"""Sets of hashtags of any size that are used together, by frequent-itemset mining (FP-growth).

Only closed sets are reported: those that no further tag extends without losing posts.
Tags that always occur together are mined as one, so a long list of tags that is
posted again and again costs one entry and not one for each of its subsets.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptalk.operators.dedup import current_copies
from shoptalk.session import shared_dir
from shoptalk.sources.tables import read_tweets

BUNDLES = "tags array<string>, posts long, support double"


def post_tags(raw: DataFrame) -> DataFrame:
    """``(id, tag)`` for the different hashtags of each current post, case kept."""
    tags = F.array_distinct(F.col("entities.hashtags.text")).alias("tags")
    return current_copies(raw, keep=[tags]).select("id", F.explode("tags").alias("tag")).where("tag IS NOT NULL")


def hashtag_bundles(tags: DataFrame, min_posts: int = 5, min_support: float = 0.001) -> DataFrame:
    """``(tags, posts, support)`` for closed sets of two or more tags; ``tags`` holds each (id, tag) once."""
    spark = tags.sparkSession
    shared_dir(spark)
    tags = tags.checkpoint()
    tagged = tags.agg(F.count_distinct("id")).first()[0]
    least = max(min_posts, math.ceil(min_support * tagged))
    # Equal digests of the posts' ids: the tags have the same posts.
    digest = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")]
    frequent = tags.groupBy("tag").agg(*digest).where(F.col("n") >= least)
    twins = frequent.groupBy("n", "x", "y").agg(F.min("tag").alias("tag"), F.collect_list("tag").alias("twins"))
    twins = twins.select("tag", "twins").checkpoint()
    baskets = tags.join(twins, "tag", "left_semi").groupBy("id").agg(F.collect_list("tag").alias("items"))
    baskets = baskets.checkpoint()
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], BUNDLES)
    # Half a post less, so that rounding never asks for one more.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("posts")).checkpoint()
    smaller = sets.where(F.size("items") > 1).select(
        F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("items"), "posts"
    )
    closed = sets.join(smaller.distinct(), ["items", "posts"], "left_anti")
    members = closed.select("items", "posts", F.explode("items").alias("tag")).join(twins, "tag")
    whole = members.groupBy("items", "posts").agg(F.array_sort(F.flatten(F.collect_list("twins"))).alias("tags"))
    return whole.where(F.size("tags") > 1).select("tags", "posts", (F.col("posts") / tagged).alias("support"))


def hashtag_bundles_job(spark, folder: str) -> DataFrame:
    return hashtag_bundles(post_tags(read_tweets(spark, folder)))
