"""Projections, filters and keyword labelling of posts.

The relations built here are the ones SQL users query by name:

``raw``            every stored row
``posts``          rows with text, flattened to 11 columns
``retail``         posts that mention a retailer (``ecomsite`` not null)
``with_category``  retail posts with a nullable ``category``
``categorized``    retail posts that have a category
``with_language``  retail posts with a ``language`` label
``with_offer``     retail posts with offer wording, as ``(ecomsite, offers)``
``tags``           one row per hashtag occurrence in posts whose ``lang`` is ``en``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, first_match


def flatten_posts(raw: DataFrame) -> DataFrame:
    """Project nested post fields to the flat columns the reports use."""
    return raw.select(
        F.col("id").alias("tweet_id"),
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("username"),
        F.col("lang"),
        F.col("user.verified").alias("verified"),
        F.col("user.location").alias("location"),
        F.col("text"),
        F.col("created_at"),
        F.col("retweet_count").alias("retweets"),
        F.col("entities.hashtags").alias("hashtags"),
        F.col("place.country_code").alias("country"),
    )


def require(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of the columns is null; empty strings stay."""
    cond = None
    for c in cols:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def in_language(df: DataFrame, lang: str = "en") -> DataFrame:
    """Rows whose raw language code equals ``lang`` exactly (``en-gb`` is not ``en``)."""
    return df.where(F.col("lang") == F.lit(lang))


def retailer_of(text: Column, book: RuleBook) -> Column:
    return first_match(text, book.retailer)


def tag_retailer(df: DataFrame, book: RuleBook = RuleBook(), source: str = "text") -> DataFrame:
    return df.withColumn("ecomsite", retailer_of(F.col(source), book))


def tag_category(df: DataFrame, book: RuleBook = RuleBook(), source: str = "text") -> DataFrame:
    return df.withColumn("category", first_match(F.col(source), book.category))


def tag_language(df: DataFrame, book: RuleBook = RuleBook(), source: str = "lang") -> DataFrame:
    """Relabel the platform language code by substring rules; this detects nothing."""
    return df.withColumn("language", first_match(F.col(source), book.language))


def tag_offer(df: DataFrame, book: RuleBook = RuleBook(), source: str = "text") -> DataFrame:
    return df.withColumn("offers", first_match(F.col(source), book.offer))


def posts_of(raw: DataFrame) -> DataFrame:
    """``posts``: flattened rows with non-null text."""
    return require(flatten_posts(raw), "text")


def retail_posts(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """``retail``: posts that mention a retailer, with their ``ecomsite`` label."""
    return require(tag_retailer(posts_of(raw), book), "ecomsite")


def categorized_posts(retail: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """``categorized``: retail posts with a product category."""
    return require(tag_category(retail, book), "category")


def hashtag_texts(hashtags: Column) -> Column:
    """The ``text`` field of each element of a hashtag array, in order."""
    return hashtags.getField("text")


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag element with non-null text, as ``hashtagText``.

    A null or empty hashtag list gives no row; a tag repeated in one post
    gives a row each time.
    """
    return posts.select(F.explode(hashtag_texts(F.col("hashtags"))).alias("hashtagText")).where(
        F.col("hashtagText").isNotNull()
    )


def label_posts(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Label every post with text: retailer, then category, language and offer
    for the posts that have a retailer (null otherwise)."""
    ecomsite = retailer_of(F.col("text"), book)
    labelled = raw.where(F.col("text").isNotNull()).select(
        F.col("id").alias("tweet_id"),
        "captured_at",
        F.col("user.id").alias("user_id"),
        "text",
        "lang",
        ecomsite.alias("ecomsite"),
    )
    retail = F.col("ecomsite").isNotNull()
    return labelled.select(
        "tweet_id",
        "captured_at",
        "user_id",
        "ecomsite",
        F.when(retail, first_match(F.col("text"), book.category)).alias("category"),
        F.when(retail, first_match(F.col("lang"), book.language)).alias("language"),
        F.when(retail, first_match(F.col("text"), book.offer)).alias("offers"),
    )


def relations(raw: DataFrame, book: RuleBook = RuleBook()) -> dict[str, DataFrame]:
    """The named relations of the labelling chain, lazily defined."""
    posts = posts_of(raw)
    retail = retail_posts(raw, book)
    with_category = tag_category(retail, book)
    return {
        "raw": raw,
        "posts": posts,
        "retail": retail,
        "with_category": with_category,
        "categorized": require(with_category, "category"),
        "with_language": require(tag_language(retail, book), "language"),
        "with_offer": require(tag_offer(retail, book).select("ecomsite", "offers"), "offers"),
        "tags": explode_hashtags(in_language(posts, "en")),
    }


def register_views(raw: DataFrame, book: RuleBook = RuleBook()) -> dict[str, DataFrame]:
    """Register each relation as a temporary view so SQL can query it by name."""
    rels = relations(raw, book)
    for name, df in rels.items():
        df.createOrReplaceTempView(name)
    return rels
