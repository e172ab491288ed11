"""The language model on posts that it was not trained on."""

from pyspark.sql import functions as F

from shoptalk.plans import languages
from shoptalk.sources.tables import read_tweets


def test_detector_beats_the_most_frequent_language(spark, sf0001, scratch):
    raw = read_tweets(spark, sf0001)
    found, scores = languages.learned_language_detector(spark, raw, scratch)
    assert scores["held_out_accuracy"] > max(scores["most_frequent_accuracy"], 0.8)
    posts = languages.language_posts(raw)
    assert found.count() == posts.where("lang IS NULL").count() > 0
    codes = {r.lang for r in posts.select("lang").distinct().collect()}
    rows = found.collect()
    assert {r.detected_lang for r in rows} <= codes - {None, "und"}
    assert all(0 <= r.confidence <= 1 for r in rows)


def test_case_and_white_space_change_nothing(spark, sf0001):
    posts = languages.language_posts(read_tweets(spark, sf0001))
    model = languages.train(posts.where("lang IS NOT NULL"))
    changed = F.upper(F.regexp_replace("text", r"\s+", "  \n "))
    before, after = (
        {r.tweet_id: (r.detected_lang, r.confidence) for r in languages.detect(model, df).collect()}
        for df in (posts, posts.withColumn("text", changed))
    )
    assert before == after


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([("A b",), ("",), (" \t",), ("Straße",)], "text string")
    runs = [sorted(r.runs) for r in languages.with_letter_runs(rows).collect()]
    assert runs[:3] == [["a", "ab", "b"], [], []]
    assert "asse" in runs[3]


def test_nothing_to_learn_from(spark, sf0001, scratch):
    found, scores = languages.learned_language_detector(spark, read_tweets(spark, sf0001).limit(0), scratch)
    assert found.count() == 0
    assert scores == {}


def test_posts_are_picked_once(spark, sf0001, scratch, capsys):
    found, _ = languages.learned_language_detector(spark, read_tweets(spark, sf0001), scratch)
    found.explain()
    plan = capsys.readouterr().out
    # Picking current copies needs a window; detection reads the picked posts.
    assert "letter_runs" in plan
    assert "Window" not in plan
