"""Loading a data set folder's tables for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptalk.functions.rules import RuleBook
from shoptalk.sources.tables import read_keyword_rules, read_tweets


def tweets_and_rules(spark: SparkSession, folder: str) -> tuple[DataFrame, RuleBook]:
    """The stored posts and the rule book compiled from the folder's rule table."""
    return read_tweets(spark, folder), RuleBook.from_table(read_keyword_rules(spark, folder))
