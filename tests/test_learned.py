"""Learned classifiers: output shape, held-out metrics, and invariance to case
and white space.  The probe texts are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from shoptalk.plans import learned as L
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.sources.tables import read_annotations


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    tweets, book = tweets_and_rules(spark, sf001)
    folder = str(tmp_path_factory.mktemp("category_model"))
    out, metrics = L.learned_category_classifier(spark, tweets, read_annotations(spark, sf001), book, folder)
    return tweets, book, folder, out, metrics


def test_one_prediction_per_current_post(trained):
    tweets, _, _, out, _ = trained
    expected = tweets.where(F.col("text").isNotNull()).select("id").distinct().count()
    rows = out.collect()
    assert len({r["tweet_id"] for r in rows}) == len(rows)
    assert {r["category"] for r in rows} <= set(L.CATEGORY_LABELS)
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    assert len(rows) <= expected


def test_metrics_are_stored_with_the_model(spark, trained):
    _, _, folder, _, metrics = trained
    assert os.path.isdir(os.path.join(folder, "model"))
    stored = L.load_metrics(spark, folder)
    assert stored["held_out_posts"] == metrics["held_out_posts"] > 0
    assert 0.0 <= stored["held_out_accuracy"] <= 1.0


def test_case_and_space_do_not_change_predictions(spark, trained):
    _, book, folder, _, _ = trained
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(os.path.join(folder, "model"))
    base = ["new phone from amazon", "Best deal on jeans at walmart", "lamp  for the house", "no item here"]
    variants = []
    for i, t in enumerate(base):
        variants += [(i, t), (i, t.upper()), (i, "  " + t.replace(" ", "\t ") + "\n")]
    df = L.model_input(spark.createDataFrame(variants, "tweet_id long, text string"), book)
    got = L.predict(model, df).groupBy("tweet_id").agg(F.count_distinct("predicted").alias("n")).collect()
    assert all(r["n"] == 1 for r in got)
