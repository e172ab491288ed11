"""Readers for the stored tables of a data set folder.

A data set folder holds one Parquet table per name (``tweets.parquet``,
``keyword_rules.parquet`` and so on).  Every reader declares its schema, so a
scan reads only the columns a plan uses and never samples the data to guess
types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoptalk import schema as S


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, declared=None) -> DataFrame:
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(folder, name))


def read_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Captured post copies: repeats and later captures of one id included."""
    return read_table(spark, folder, "tweets", S.TWEETS)


def read_keyword_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyword_rules", S.KEYWORD_RULES)


def read_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_annotations", S.POST_ANNOTATIONS)


def read_capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_lines", S.TWEET_LINES)
