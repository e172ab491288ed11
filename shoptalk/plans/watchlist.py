"""Label posts from a watchlist of very many names, such as a product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptalk.operators.dedup import current_copies
from shoptalk.operators.keyword_search import label_by_keywords
from shoptalk.operators.ranking import global_rank
from shoptalk.session import shared_dir
from shoptalk.sources.tables import read_tweets


def names_in_posts(raw: DataFrame) -> DataFrame:
    """``(name)``: every hashtag, mentioned account and author, as written."""
    names = F.concat(
        *[
            F.coalesce(F.col(c), F.array().cast("array<string>"))
            for c in ("entities.hashtags.text", "entities.user_mentions.screen_name")
        ],
        F.array("user.screen_name"),
    )
    return raw.select(F.explode(names).alias("name")).where("name != ''").distinct()


def rules_of_names(names: DataFrame) -> DataFrame:
    """A rule for each distinct name, labelled with the name: longer ones first, then in code-point order."""
    shared_dir(names.sparkSession)
    ranked = global_rank(names, [F.desc(F.length("name")), F.asc("name")], name="priority", kind="long")
    return ranked.select("priority", F.col("name").alias("keyword"), F.col("name").alias("label"))


def label_posts_by_watchlist(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tweet_id, label, names)`` for each current post with text: the first name in it, and how many there are."""
    posts = current_copies(raw, keep=[F.col("text")]).where("text IS NOT NULL")
    found = label_by_keywords(posts, rules)
    return found.select(F.col("id").alias("tweet_id"), "label", F.col("keywords").alias("names"))


def label_posts_by_watchlist_job(spark, folder: str) -> DataFrame:
    """The posts' own names stand in for a catalogue."""
    raw = read_tweets(spark, folder)
    return label_posts_by_watchlist(raw, rules_of_names(names_in_posts(raw)))
