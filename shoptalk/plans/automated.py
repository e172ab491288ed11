"""Recognise automated accounts by how they post, and report without them.

An account with enough posts counts as automated if most of its posts repeat an
earlier text of its own but for links, names and numbers, or if a schedule shows:
all its posts fall on a few minutes of the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.functions.text import post_time
from shoptalk.operators.dedup import current_copies
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.plans.jobs import run_reports
from shoptalk.session import scratch_path

#: What changes from post to post in a template: links, names and numbers.
FILLED_IN = r"https?://\S+|@\w+|[0-9]+"


def posting_habits(raw: DataFrame) -> DataFrame:
    """``(user_id, posts, repeated, minutes)`` over current posts with an author.

    ``repeated`` is the share of posts whose text the account used before, and
    ``minutes`` the number of different minutes of the hour at which it posts.
    Texts are counted first, so an account of any size adds up from small rows.
    """
    minute = F.floor(F.unix_seconds(post_time(F.col("created_at"))) / 60) % 60
    kept = [
        F.col("user.id").alias("user_id"),
        F.xxhash64(F.regexp_replace(F.lower("text"), FILLED_IN, "")).alias("template"),
        F.col("text").isNotNull().alias("has_text"),
        minute.cast("int").alias("minute"),
    ]
    posts = current_copies(raw, keep=kept).where("user_id IS NOT NULL AND has_text")
    per_text = posts.groupBy("user_id", "template").agg(
        F.count("*").alias("n"), F.bit_or(F.expr("shiftleft(1L, minute)")).alias("minutes")
    )
    return per_text.groupBy("user_id").agg(
        F.sum("n").alias("posts"),
        (F.sum(F.col("n") - 1) / F.sum("n")).alias("repeated"),
        F.bit_count(F.bit_or("minutes")).alias("minutes"),
    )


def automated_accounts(raw: DataFrame, posts: int = 20, repeated: float = 0.5, minutes: int = 4) -> DataFrame:
    """Habits of the accounts with at least ``posts`` posts that look automated."""
    return posting_habits(raw).where(
        (F.col("posts") >= posts) & ((F.col("repeated") >= repeated) | (F.col("minutes") <= minutes))
    )


def reports_without_automated_accounts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the automated accounts and the ten reports over everybody else's posts; return the reports' rows."""
    raw, book = tweets_and_rules(spark, folder)
    base = out or scratch_path(spark, "reports_without_automated")
    accounts = f"{base}/automated_accounts"
    automated_accounts(raw).write.mode("overwrite").parquet(accounts)
    found = spark.read.parquet(accounts).select(F.col("user_id").alias("_automated"))
    people = raw.join(found, F.col("user.id") == F.col("_automated"), "left_anti")
    return run_reports(spark, people, book, f"{base}/reports", range(1, 11))
