"""Labelled retail posts for partners, without anything that leads to an author.

The export has no ids, names or texts.  An author appears as a keyed hash
(HMAC-SHA256) of the account id, which nobody can compute or test guesses
against without the secret.  Country and year of the account are blanked where
fewer than ``least`` accounts share them.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, first_match
from shoptalk.functions.text import post_time, utc_date, year_of
from shoptalk.operators.dedup import current_copies
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.session import scratch_path

EXPORTED = ("author_key", "ecomsite", "category", "offers", "post_day", "country", "account_year")


def keyed_hash(ids: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of ids, in hexadecimal.

    The secret travels inside the function, so query plans and event logs don't show it.
    """

    @F.pandas_udf("string")
    def author_key(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.new(secret, t.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return author_key(ids.cast("string"))


def anonymised_posts(raw: DataFrame, book: RuleBook, secret: bytes, least: int = 10) -> DataFrame:
    """Current retail posts with an author, as :data:`EXPORTED` columns.

    A group is all posts of the same country and account year, null being a value
    of its own.  Groups of fewer than ``least`` accounts lose both values.  Posts
    that then have neither are left out if they come from fewer than ``least`` accounts.
    """
    text = F.col("text")
    kept = [
        F.col("user.id").alias("user_id"),
        first_match(text, book.retailer).alias("ecomsite"),
        first_match(text, book.category).alias("category"),
        first_match(text, book.offer).alias("offers"),
        utc_date(post_time(F.col("created_at"))).alias("post_day"),
        F.col("place.country_code").alias("country"),
        year_of(F.col("user.created_at")).alias("account_year"),
    ]
    posts = current_copies(raw, keep=kept).where("user_id IS NOT NULL AND ecomsite IS NOT NULL")
    posts = posts.drop("id").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = posts.groupBy(F.col("country").alias("_country"), F.col("account_year").alias("_year")).agg(
        F.count_distinct("user_id").alias("accounts")
    )
    same = F.col("country").eqNullSafe(F.col("_country")) & F.col("account_year").eqNullSafe(F.col("_year"))
    wide = F.col("accounts") >= least
    blanked = posts.join(sizes, same).withColumns(
        {c: F.when(wide, F.col(c)) for c in ("country", "account_year")}
    )
    neither = F.col("country").isNull() & F.col("account_year").isNull()
    hidden = blanked.where(neither).select("user_id").distinct().limit(least).count()
    shared = blanked if hidden >= least else blanked.where(~neither)
    return shared.select(keyed_hash(F.col("user_id"), secret).alias("author_key"), *EXPORTED[1:])


def anonymised_post_export_job(
    spark: SparkSession, folder: str, secret: bytes | None = None, out: str | None = None
) -> DataFrame:
    """Write the export and return it.

    Exports with the same secret have the same keys.  Without one, a secret is drawn
    and forgotten, and nobody can link the export to another.
    """
    raw, book = tweets_and_rules(spark, folder)
    path = out or scratch_path(spark, "shared_posts")
    anonymised_posts(raw, book, secret or secrets.token_bytes(32)).write.parquet(path)
    return spark.read.parquet(path)
