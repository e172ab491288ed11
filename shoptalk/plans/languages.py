"""Detect the language of posts that the platform left undetermined.

A complement naive Bayes model over character n-grams, trained on the posts whose
language the platform did determine.  Text is read without case and white space.
N-grams are hashed into a fixed number of slots, so the model has one number for each
language and slot, however many posts it is trained on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptalk.operators.dedup import current_copies
from shoptalk.session import scratch_path
from shoptalk.sources.tables import read_tweets

UNDETERMINED = "und"
HOLDOUT_MODULUS = 5
SLOTS = 1 << 16
TEXTS_AT_ONCE = 500


@F.pandas_udf(T.ArrayType(T.StringType()))
def letter_runs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """All runs of 1 to 4 characters, of a few texts at a time as they are many.

    Spark's own list functions take about ten times as long for so many short strings.
    """
    for texts in batches:
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            yield texts.iloc[start : start + TEXTS_AT_ONCE].map(
                lambda t: [t[i : i + n] for n in range(1, 5) for i in range(len(t) - n + 1)], na_action="ignore"
            )


def with_letter_runs(posts: DataFrame) -> DataFrame:
    """Add ``runs``: all runs of 1 to 4 characters of ``text``, case and white space aside.

    Upper case comes first and lower case second, so that letters fold together which only one
    of the two changes.
    """
    # White space goes in between, as the optimizer drops the first of two case changes in a row.
    folded = F.lower(F.regexp_replace(F.upper("text"), r"(?U)[\s\p{Cf}]+", ""))
    return posts.withColumn("runs", letter_runs(folded))


def language_posts(raw: DataFrame) -> DataFrame:
    """``(tweet_id, text, lang)`` of the current posts with text; ``lang`` is null if undetermined."""
    known = F.when(F.col("lang") != UNDETERMINED, F.col("lang"))
    posts = current_copies(raw, keep=[F.col("text"), known.alias("lang")]).where("text IS NOT NULL")
    return posts.withColumnRenamed("id", "tweet_id")


def train(posts: DataFrame) -> PipelineModel:
    """Fit the model to posts with a language."""
    stages = [
        StringIndexer(inputCol="lang", outputCol="y", handleInvalid="keep"),
        HashingTF(inputCol="runs", outputCol="features", numFeatures=SLOTS, binary=True),
        NaiveBayes(featuresCol="features", labelCol="y", modelType="complement", smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(with_letter_runs(posts))


def detect(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``detected_lang`` and ``confidence`` to posts; texts without letters get the most frequent language."""
    scored = model.transform(with_letter_runs(posts))
    named = IndexToString(inputCol="prediction", outputCol="detected_lang", labels=model.stages[0].labels)
    return named.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def learned_language_detector(spark: SparkSession, raw: DataFrame, folder: str) -> tuple[DataFrame, dict]:
    """The languages of undetermined posts, and how well held-out posts were told.

    Posts with an id divisible by 5 are held out of training.  The model and its
    scores are stored in ``folder``.
    """
    # Training, testing and detection all read the posts, so they are picked once.
    path = scratch_path(spark, "language_posts")
    language_posts(raw).write.parquet(path)
    posts = spark.read.parquet(path)
    known = posts.where("lang IS NOT NULL")
    held_out = F.col("tweet_id") % HOLDOUT_MODULUS == 0
    if known.where(~held_out).isEmpty():
        return spark.createDataFrame([], "tweet_id long, detected_lang string, confidence double"), {}
    model = train(known.where(~held_out))
    most_frequent = model.stages[0].labels[0]
    scores = (
        detect(model, known.where(held_out))
        .agg(
            F.count(F.lit(1)).cast("double").alias("held_out_posts"),
            F.avg((F.col("lang") == F.col("detected_lang")).cast("double")).alias("held_out_accuracy"),
            F.avg((F.col("lang") == most_frequent).cast("double")).alias("most_frequent_accuracy"),
        )
    )
    model.write().overwrite().save(os.path.join(folder, "model"))
    scores.write.mode("overwrite").parquet(os.path.join(folder, "metrics"))
    found = detect(model, posts.where("lang IS NULL")).select("tweet_id", "detected_lang", "confidence")
    return found, spark.read.parquet(os.path.join(folder, "metrics")).first().asDict()


def learned_language_detector_job(spark, folder: str, out: str | None = None) -> DataFrame:
    return learned_language_detector(spark, read_tweets(spark, folder), out or scratch_path(spark, "language_model"))[0]
