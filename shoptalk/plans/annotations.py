"""Human annotations: consensus labels, annotator agreement, and how the keyword
rules compare with the annotators.

A post has one to three annotators, and an annotator may answer again later;
only each annotator's latest answer counts.  Groups here are per post and
per annotator, both small; the joins with posts are on post id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, contains_any, first_match
from shoptalk.operators.dedup import current_copies
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.sources.tables import read_annotations

LABEL_FIELDS = ("category", "is_promotional", "sentiment")


def latest_answers(annotations: DataFrame) -> DataFrame:
    """Each annotator's latest submission per post (ties: larger annotation_id)."""
    w = Window.partitionBy("tweet_id", "annotator").orderBy(
        F.desc("annotated_at"), F.desc("annotation_id")
    )
    return (
        annotations.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select("tweet_id", "annotator", *LABEL_FIELDS)
    )


def _majority(values) -> F.Column:
    """The value given most often in an array of (value, votes) structs sorted by
    votes descending; null on a tie for most or when there are none."""
    first = F.element_at(values, 1)
    second = F.element_at(values, 2)
    unique = (F.size(values) == 1) | (first["votes"] > second["votes"])
    return F.when((F.size(values) >= 1) & unique, first["value"])


def annotation_consensus(annotations: DataFrame) -> DataFrame:
    """One agreed label set per annotated post from the latest answers.

    For each field the consensus is the value most annotators gave (nulls
    ignored), null on a tie.  ``agreement`` is the share of annotators with a
    category who gave the consensus category.
    """
    latest = latest_answers(annotations)
    long = latest.select(
        "tweet_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                    for f in LABEL_FIELDS
                ]
            )
        ),
    ).where(F.col("value").isNotNull())
    votes = long.groupBy("tweet_id", "field", "value").agg(F.count(F.lit(1)).alias("votes"))
    per_field = votes.groupBy("tweet_id", "field").agg(
        _majority(
            F.sort_array(F.collect_list(F.struct("votes", "value")), asc=False)
        ).alias("consensus")
    )
    wide = per_field.groupBy("tweet_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("consensus"))).alias(f) for f in LABEL_FIELDS]
    )
    per_post = latest.groupBy("tweet_id").agg(F.count_distinct("annotator").alias("annotators"))
    cats = latest.select("tweet_id", F.col("category").alias("given")).where(F.col("given").isNotNull())
    out = per_post.join(wide, "tweet_id", "left")
    agreement = (
        cats.join(out.select("tweet_id", "category"), "tweet_id")
        .groupBy("tweet_id")
        .agg((F.count_if(F.col("given") == F.col("category")) / F.count(F.lit(1))).alias("agreement"))
    )
    return out.join(agreement, "tweet_id", "left").select(
        "tweet_id",
        "annotators",
        "category",
        F.col("is_promotional").cast("boolean").alias("is_promotional"),
        "sentiment",
        F.when(F.col("category").isNotNull(), F.col("agreement")).cast("double").alias("agreement"),
    )


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Per annotator: how often their latest category matches the consensus on
    posts with at least two annotators and a consensus category."""
    consensus = annotation_consensus(annotations).where(
        (F.col("annotators") >= 2) & F.col("category").isNotNull()
    )
    latest = latest_answers(annotations).where(F.col("category").isNotNull())
    items = latest.join(
        consensus.select("tweet_id", F.col("category").alias("consensus")), "tweet_id"
    )
    out = items.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("category") == F.col("consensus")).alias("agreed"),
    )
    return out.withColumn("rate", (F.col("agreed") / F.col("items")).cast("double"))


def annotated_posts(raw: DataFrame, annotations: DataFrame, field: str) -> DataFrame:
    """``(tweet_id, <field>, text)`` of current posts with text whose annotators agree on ``field``."""
    consensus = annotation_consensus(annotations).where(F.col(field).isNotNull())
    # Only annotated posts are deduplicated: the rest never cross the shuffle.
    annotated = raw.join(consensus.select(F.col("tweet_id").alias("id")), "id", "left_semi")
    current = (
        current_copies(annotated, keep=[F.col("text")])
        .where(F.col("text").isNotNull())
        .withColumnRenamed("id", "tweet_id")
    )
    return consensus.select("tweet_id", field).join(current, "tweet_id")


def offer_rule_vs_annotation(
    raw: DataFrame, annotations: DataFrame, book: RuleBook = RuleBook()
) -> DataFrame:
    """Confusion counts, precision and recall of the offer keyword rule against
    the annotators' promotional flag, per retailer."""
    posts = annotated_posts(raw, annotations, "is_promotional").select(
        "is_promotional",
        first_match(F.col("text"), book.retailer).alias("ecomsite"),
        contains_any(F.col("text"), [kw for kw, _ in book.offer]).alias("rule"),
    ).where(F.col("ecomsite").isNotNull())
    truth, rule = F.col("is_promotional"), F.col("rule")
    out = posts.groupBy("ecomsite").agg(
        F.count_if(rule & truth).alias("tp"),
        F.count_if(rule & ~truth).alias("fp"),
        F.count_if(~rule & truth).alias("fn"),
        F.count_if(~rule & ~truth).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return out.select(
        "ecomsite",
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).cast("double").alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).cast("double").alias("recall"),
    )


def category_rule_vs_annotation(
    raw: DataFrame, annotations: DataFrame, book: RuleBook = RuleBook(), other: str = "OTHER"
) -> DataFrame:
    """Confusion table between the category keyword rule and the consensus category."""
    posts = annotated_posts(raw, annotations, "category").select(
        "tweet_id",
        F.coalesce(first_match(F.col("text"), book.category), F.lit(other)).alias("rule_category"),
        F.col("category").alias("consensus_category"),
    )
    return posts.groupBy("rule_category", "consensus_category").agg(
        F.count_distinct("tweet_id").alias("posts")
    )


def annotation_consensus_job(spark, folder: str) -> DataFrame:
    return annotation_consensus(read_annotations(spark, folder))


def annotator_agreement_job(spark, folder: str) -> DataFrame:
    return annotator_agreement(read_annotations(spark, folder))


def offer_rule_vs_annotation_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return offer_rule_vs_annotation(tweets, read_annotations(spark, folder), book)


def category_rule_vs_annotation_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return category_rule_vs_annotation(tweets, read_annotations(spark, folder), book)
