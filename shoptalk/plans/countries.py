"""Likely countries of posts without a tagged place.

Two thirds of the posts carry no place.  Their country is taken from the author's
other posts, or else from posts whose authors name the same profile location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptalk.operators.dedup import current_copies
from shoptalk.plans.current import normalised_text
from shoptalk.sources.tables import read_tweets


def most_frequent(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value, share)``: each key's most frequent value, the first in order among equals.

    Rows are counted per key and value before keys are brought together, so a
    key with very many rows reaches a task as one row per value.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.groupBy(key)
        .agg(F.min(F.struct((-F.col("n")).alias("less"), value)).alias("best"), F.sum("n").alias("total"))
        .select(key, f"best.{value}", (-F.col("best.less") / F.col("total")).alias("share"))
    )


def fill_post_countries(raw: DataFrame) -> DataFrame:
    """``(tweet_id, country, source, share)`` for each current post.

    ``source`` is ``place`` for a tagged country, ``author`` for the most frequent
    one of the author's tagged posts, ``location`` for that of the tagged posts with
    the same profile location (case, width and white space aside).  ``share`` is
    the country's share of the posts compared.  All three are null if none compare.
    """
    posts = current_copies(
        raw,
        keep=[
            F.col("user.id").alias("user_id"),
            F.nullif(F.col("place.country_code"), F.lit("")).alias("code"),
            F.col("user.location").alias("written"),
        ],
    )
    # Each spelling is folded once, however many posts have it.
    places = posts.where("written IS NOT NULL").select("written").distinct()
    folded = F.nullif(normalised_text(F.col("written")), F.lit(""))
    places = places.select("written", folded.alias("location")).where("location IS NOT NULL")

    located = posts.where("code IS NOT NULL")
    by_author = most_frequent(located, "user_id", "code")
    by_spelling = located.where("written IS NOT NULL").groupBy("written", "code").agg(F.count(F.lit(1)).alias("n"))
    counts = by_spelling.join(places, "written").groupBy("location", "code").agg(F.sum("n").alias("n"))
    by_location = places.join(
        counts.groupBy("location")
        .agg(F.min(F.struct((-F.col("n")).alias("less"), "code")).alias("best"), F.sum("n").alias("total"))
        .select("location", "best.code", (-F.col("best.less") / F.col("total")).alias("share")),
        "location",
    ).drop("location")

    def found(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(key, F.struct(F.col("code").alias("country"), F.lit(name).alias("source"), "share").alias(name))

    tagged = F.when(
        F.col("code").isNotNull(),
        F.struct(F.col("code").alias("country"), F.lit("place").alias("source"), F.lit(1.0).alias("share")),
    )
    return (
        posts.join(found(by_author, "user_id", "author"), "user_id", "left")
        .join(found(by_location, "written", "location"), "written", "left")
        .select(F.col("id").alias("tweet_id"), F.coalesce(tagged, "author", "location").alias("f"))
        .select("tweet_id", "f.country", "f.source", "f.share")
    )


def fill_post_countries_job(spark, folder: str) -> DataFrame:
    return fill_post_countries(read_tweets(spark, folder))
