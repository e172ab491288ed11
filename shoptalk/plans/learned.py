"""Text classifiers trained on the annotators' consensus labels, as an
alternative to the brittle keyword rules.

Each classifier is a Spark ML pipeline: a Unicode-aware tokenizer that lower
cases (so case and white space never change a prediction), word unigrams and
bigrams, hashed term frequencies, IDF weighting and a logistic regression.
Training aggregates gradients across the cluster; prediction is a map-side
transform, so scoring every post scales with the posts.

Labelled posts whose ``tweet_id`` is divisible by 5 are held out and never
seen in training; the held-out scores are returned with the predictions and
stored next to the trained model.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, contains_any, first_match
from shoptalk.operators.dedup import current_copies
from shoptalk.functions.text import squash_space
from shoptalk.plans.annotations import annotation_consensus
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.session import scratch_path
from shoptalk.sources.tables import read_annotations

HOLDOUT_MODULUS = 5
CATEGORY_LABELS = ("ELECTRONICS", "MOBILES", "FASHION", "BOOKS", "BEAUTY", "HOUSEHOLD", "OTHER")
SENTIMENTS = ("positive", "neutral", "negative")


def current_texts(raw: DataFrame) -> DataFrame:
    """``(tweet_id, text)`` of every post whose current copy has text."""
    return (
        current_copies(raw, keep=[F.col("text")])
        .where(F.col("text").isNotNull())
        .withColumnRenamed("id", "tweet_id")
    )


def labelled_texts(texts: DataFrame, annotations: DataFrame, field: str) -> DataFrame:
    """Posts with a consensus value for ``field``, with their text and a held-out flag."""
    consensus = annotation_consensus(annotations).where(F.col(field).isNotNull())
    return texts.join(
        consensus.select("tweet_id", F.col(field).cast("string").alias("label")), "tweet_id"
    ).withColumn("held_out", (F.col("tweet_id") % HOLDOUT_MODULUS) == 0)


def model_input(texts: DataFrame, book: RuleBook) -> DataFrame:
    """The columns the models read: ``text`` and the keyword rules' own labels on
    the lower-cased, space-squashed text, which the models take as two extra
    tokens and learn how far to trust.  Folding first keeps every input of the
    model blind to case and white space."""
    folded = squash_space(F.lower(F.col("text")))
    return texts.withColumn(
        "rule_category", F.coalesce(first_match(folded, book.category), F.lit("OTHER"))
    ).withColumn("rule_offer", contains_any(folded, [kw for kw, _ in book.offer]).cast("string"))


# Tokens: runs of Unicode letters or digits, and single other visible characters
# (emoji, punctuation), lower-cased.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def text_pipeline(num_features: int = 1 << 14, reg: float = 0.01, weighted: bool = False) -> Pipeline:
    tokens = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True
    )
    with_rules = SQLTransformer(
        statement="SELECT *, concat(words, array(concat('rule_category=', rule_category), "
        "concat('rule_offer=', rule_offer))) AS tokens FROM __THIS__"
    )
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    index = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=60, regParam=reg)
    if weighted:
        model.setWeightCol("weight")
    return Pipeline(stages=[tokens, with_rules, tf, idf, index, model])


def balanced(labelled: DataFrame) -> DataFrame:
    """Weight each training post by the inverse frequency of its label.

    The window is per label over the labelled posts, which the annotation
    budget keeps small; each label's count is one row per label.
    """
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0]
    return labelled.join(F.broadcast(counts), "label").withColumn(
        "weight", (F.lit(float(total)) / F.col("n")).cast("double")
    )


def train(labelled: DataFrame, weighted: bool = False) -> PipelineModel:
    """Fit the pipeline on the labelled posts that are not held out."""
    rows = labelled.where(~F.col("held_out"))
    return text_pipeline(weighted=weighted).fit(balanced(rows) if weighted else rows)


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Predicted label and class probabilities for each row of :func:`model_input`."""
    labels = model.stages[-2].labels
    scored = model.transform(texts.withColumn("label", F.lit(None).cast("string")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(scored).withColumn("p", vector_to_array("probability"))


def _accuracy(df: DataFrame, truth: str, guess: str) -> float:
    row = df.agg(F.avg((F.col(truth) == F.col(guess)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def _store(spark: SparkSession, model: PipelineModel, metrics: dict, folder: str) -> None:
    model.write().overwrite().save(os.path.join(folder, "model"))
    spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], "metric string, value double").coalesce(
        1
    ).write.mode("overwrite").parquet(os.path.join(folder, "metrics"))


def load_metrics(spark: SparkSession, folder: str) -> dict:
    return {r["metric"]: r["value"] for r in spark.read.parquet(os.path.join(folder, "metrics")).collect()}


# Category -------------------------------------------------------------------


def learned_category_classifier(
    spark: SparkSession, raw: DataFrame, annotations: DataFrame, book: RuleBook, folder: str
) -> tuple[DataFrame, dict]:
    """Train on consensus categories, label every current post, and score the
    held-out posts against the keyword rule (no match counted as OTHER)."""
    texts = model_input(current_texts(raw), book)
    labelled = labelled_texts(texts, annotations, "category")
    model = train(labelled)
    held = predict(model, labelled.where("held_out").withColumnRenamed("label", "truth"))
    held = held.withColumn("rule", F.coalesce(first_match(F.col("text"), book.category), F.lit("OTHER")))
    metrics = {
        "held_out_posts": held.count(),
        "held_out_accuracy": _accuracy(held, "truth", "predicted"),
        "rule_accuracy": _accuracy(held, "truth", "rule"),
    }
    _store(spark, model, metrics, folder)
    out = predict(model, texts).select(
        "tweet_id",
        F.col("predicted").alias("category"),
        F.array_max("p").cast("double").alias("confidence"),
    )
    return out, metrics


# Promotional flag -----------------------------------------------------------


def learned_promo_classifier(
    spark: SparkSession, raw: DataFrame, annotations: DataFrame, book: RuleBook, folder: str
) -> tuple[DataFrame, dict]:
    """Train on the consensus promotional flag and score every current post;
    held-out area under the ROC curve and accuracy, against the offer rule."""
    texts = model_input(current_texts(raw), book)
    labelled = labelled_texts(texts, annotations, "is_promotional")
    model = train(labelled)
    labels = model.stages[-2].labels
    positive = labels.index("true") if "true" in labels else 0

    def scored(df: DataFrame) -> DataFrame:
        return predict(model, df).withColumn("score", F.col("p")[positive].cast("double"))

    held = scored(labelled.where("held_out").withColumnRenamed("label", "truth"))
    held = held.withColumn("y", (F.col("truth") == "true").cast("double")).withColumn(
        "guess", (F.col("score") >= 0.5).cast("double")
    ).withColumn("rule", contains_any(F.col("text"), [kw for kw, _ in book.offer]).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(held)
    metrics = {
        "held_out_posts": held.count(),
        "held_out_auc": auc,
        "held_out_accuracy": _accuracy(held, "y", "guess"),
        "rule_accuracy": _accuracy(held, "y", "rule"),
    }
    _store(spark, model, metrics, folder)
    out = scored(texts).select("tweet_id", "score", (F.col("score") >= 0.5).alias("is_promotional"))
    return out, metrics


# Sentiment by retailer ------------------------------------------------------


def learned_sentiment_by_retailer(
    spark: SparkSession, raw: DataFrame, annotations: DataFrame, book: RuleBook, folder: str
) -> tuple[DataFrame, dict]:
    """Train on consensus sentiment, apply it to current retail posts, and report
    each retailer's predicted sentiment mix (all three sentiments listed)."""
    texts = model_input(current_texts(raw), book)
    labelled = labelled_texts(texts, annotations, "sentiment")
    model = train(labelled, weighted=True)
    held = predict(model, labelled.where("held_out").withColumnRenamed("label", "truth"))
    metrics = {"held_out_posts": held.count(), "held_out_macro_f1": _macro_f1(held)}
    _store(spark, model, metrics, folder)
    retail = texts.withColumn("ecomsite", first_match(F.col("text"), book.retailer)).where(
        F.col("ecomsite").isNotNull()
    )
    counts = predict(model, retail).groupBy("ecomsite", F.col("predicted").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    grid = retail.select("ecomsite").distinct().select(
        "ecomsite", F.explode(F.array(*[F.lit(s) for s in SENTIMENTS])).alias("sentiment")
    )
    mix = grid.join(counts, ["ecomsite", "sentiment"], "left").select(
        "ecomsite", "sentiment", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")
    )
    # One row per retailer and sentiment: a bounded window per retailer.
    total = F.sum("posts").over(Window.partitionBy("ecomsite"))
    return mix.withColumn("share", (F.col("posts") / total).cast("double")), metrics


def _macro_f1(held: DataFrame) -> float:
    """Mean per-label F1 over the labels that occur as truth or prediction."""
    per = held.select("truth", "predicted")
    labels = sorted(
        {r[0] for r in per.select("truth").distinct().collect()}
        | {r[0] for r in per.select("predicted").distinct().collect()}
    )
    scores = []
    stats = per.agg(
        *[F.count_if((F.col("truth") == l) & (F.col("predicted") == l)).alias(f"tp{i}") for i, l in enumerate(labels)],
        *[F.count_if(F.col("predicted") == l).alias(f"pp{i}") for i, l in enumerate(labels)],
        *[F.count_if(F.col("truth") == l).alias(f"ap{i}") for i, l in enumerate(labels)],
    ).first()
    for i in range(len(labels)):
        tp, pp, ap = stats[f"tp{i}"], stats[f"pp{i}"], stats[f"ap{i}"]
        scores.append(0.0 if tp == 0 else 2 * tp / (pp + ap))
    return sum(scores) / len(scores) if scores else float("nan")


# Jobs over a data set folder ---------------------------------------------------


def _run(fn, spark, folder: str, out: str | None, name: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    result, _ = fn(spark, tweets, read_annotations(spark, folder), book, out or scratch_path(spark, name))
    return result


def learned_category_classifier_job(spark, folder: str, out: str | None = None) -> DataFrame:
    return _run(learned_category_classifier, spark, folder, out, "category_model")


def learned_promo_classifier_job(spark, folder: str, out: str | None = None) -> DataFrame:
    return _run(learned_promo_classifier, spark, folder, out, "promo_model")


def learned_sentiment_by_retailer_job(spark, folder: str, out: str | None = None) -> DataFrame:
    return _run(learned_sentiment_by_retailer, spark, folder, out, "sentiment_model")
