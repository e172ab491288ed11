"""One copy per post id.

Posts are captured more than once: exact repeats, and later captures with
higher counters.  Ids are nearly unique (a handful of copies each), so picking
one copy per id is a ``row_number`` over ``partitionBy(id)`` with a ``= 1``
filter.  Spark pre-filters such a window on the map side before the shuffle
(``WindowGroupLimit``), so repeats are dropped before they are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


# Top-level post fields counted when comparing how complete two copies are.
COPY_FIELDS = (
    "created_at",
    "text",
    "lang",
    "retweet_count",
    "favorite_count",
    "in_reply_to_status_id",
    "in_reply_to_user_id",
    "retweeted_status",
    "place",
    "entities",
    "user",
)


def _missing_fields(tweets: DataFrame, key: str) -> Column:
    present = [c for c in COPY_FIELDS if c in tweets.columns and c != key]
    total = F.lit(0)
    for c in present:
        total = total + F.col(c).isNull().cast("int")
    return total


def current_copies(tweets: DataFrame, key: str = "id", keep=None) -> DataFrame:
    """The latest captured copy of each post.

    Ties on ``captured_at`` go to the larger ``retweet_count``, then the larger
    ``favorite_count`` (nulls lowest); copies still tied prefer the one that
    has text, then the one that has an author, then the one with fewer
    missing fields.  Exact repeats collapse to one row.

    With ``keep`` (a list of column expressions), only the key and those
    columns come out, and only they cross the shuffle: derive labels and
    times from the text before the shuffle instead of moving the text.
    """
    order = [
        F.desc_nulls_last("_captured"),
        F.desc_nulls_last("_retweets"),
        F.desc_nulls_last("_favorites"),
        F.col("_no_text"),
        F.col("_no_author"),
        F.col("_missing"),
    ]
    staged = tweets.select(
        F.col(key),
        F.col("captured_at").alias("_captured"),
        F.col("retweet_count").alias("_retweets"),
        F.col("favorite_count").alias("_favorites"),
        F.col("text").isNull().alias("_no_text"),
        F.col("user.id").isNull().alias("_no_author"),
        _missing_fields(tweets, key).alias("_missing"),
        *(keep if keep is not None else [F.col(c) for c in tweets.columns if c != key]),
    )
    picked = _pick(staged, key, order)
    return picked.drop("_captured", "_retweets", "_favorites", "_no_text", "_no_author", "_missing")


def first_copies(tweets: DataFrame, key: str = "id") -> DataFrame:
    """The earliest captured copy of each post; ties to the smaller ``retweet_count``
    (nulls lowest, so first)."""
    return _pick(tweets, key, [F.asc_nulls_last("captured_at"), F.asc_nulls_first("retweet_count")])


def write_keyed_table(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Write ``df`` as Parquet clustered by ``key``: rows hash-partitioned on the
    key and sorted within each file, so later lookups and joins on the key read
    few row groups."""
    dealt = df.repartition(partitions, key) if partitions else df.repartition(key)
    (
        dealt
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .parquet(path)
    )
