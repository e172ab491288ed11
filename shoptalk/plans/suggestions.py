"""Propose keywords for the category rules from annotated posts.

Posts that no category rule matches are *open*.  Each round adds the keyword and
category that put most of them right, less those they put wrong, as the last
rule, until no rule gains enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, first_match
from shoptalk.plans.annotations import annotated_posts
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.session import scratch_path
from shoptalk.sources.tables import read_annotations

RUN = r"[\p{L}\p{Nd}]+"
SHORTEST = 3
SUGGESTED = "position int, keyword string, category string, gained bigint, lost bigint, accuracy double"


def keyword_hits(posts: DataFrame) -> DataFrame:
    """``(tweet_id, keyword, whole)``: the posts whose text contains each keyword.

    Keywords are the runs of letters and digits in any of the texts; ``whole`` tells
    whether the keyword is such a run in this post.  A keyword lies within a run, so
    the pieces of each distinct run are looked up among the keywords, not every
    keyword in every text.
    """
    runs = posts.select("tweet_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(RUN), F.lit(0)))).alias("run"))
    runs = runs.where(F.length("run") >= SHORTEST)
    words = runs.select("run").distinct()
    # All pieces of a run of n characters that have at least the shortest length.
    starts = words.select("run", F.explode(F.sequence(F.lit(1), F.length("run") - (SHORTEST - 1))).alias("start"))
    pieces = starts.select(
        "run",
        F.explode(
            F.transform(
                F.sequence(F.lit(SHORTEST), F.length("run") - F.col("start") + 1),
                lambda n: F.substr("run", F.col("start"), n),
            )
        ).alias("keyword"),
    ).distinct()
    inside = pieces.join(words.select(F.col("run").alias("keyword")), "keyword")
    return runs.join(inside, "run").groupBy("tweet_id", "keyword").agg(F.max(F.col("run") == F.col("keyword")).alias("whole"))


def suggest_category_keywords(
    raw: DataFrame, annotations: DataFrame, book: RuleBook = RuleBook(), least: int = 5, other: str = "OTHER"
) -> DataFrame:
    """The rules to add, in order, with the accuracy over all annotated posts after each.

    ``gained`` posts get their consensus category by the rule; ``lost`` ones belong to none.
    The driver holds one row for each added rule.
    """
    spark = raw.sparkSession
    posts = annotated_posts(raw, annotations, "category").select(
        "tweet_id", "text", "category", first_match(F.col("text"), book.category).alias("rule")
    )
    path = scratch_path(spark, "annotated_posts")
    posts.write.parquet(path)
    posts = spark.read.parquet(path)
    total, right = posts.agg(
        F.count("*"), F.count_if(F.coalesce("rule", F.lit(other)) == F.col("category"))
    ).first()
    unmatched = posts.where("rule IS NULL")
    path = scratch_path(spark, "keyword_hits")
    keyword_hits(unmatched).join(unmatched.select("tweet_id", "category"), "tweet_id").write.parquet(path)
    hits = spark.read.parquet(path)

    added: list[tuple] = []
    while True:
        taken = hits.where(F.col("keyword").isin([keyword for _, keyword, *_ in added])).select("tweet_id").distinct()
        still_open = hits.join(taken, "tweet_id", "left_anti") if added else hits
        per_category = still_open.groupBy("keyword", "category").agg(F.count("*").alias("n"), F.max("whole").alias("whole"))
        of_category = F.when(F.col("category") != other, F.struct((-F.col("n")).alias("minus"), "category"))
        best = (
            per_category.groupBy("keyword")
            .agg(
                F.min(of_category).alias("best"),
                F.coalesce(F.sum(F.when(F.col("category") == other, F.col("n"))), F.lit(0)).alias("lost"),
                F.max("whole").alias("whole"),
            )
            .where(F.col("whole") & (-F.col("best.minus") - F.col("lost") >= least))
            .select("keyword", "best.category", (-F.col("best.minus")).alias("gained"), "lost")
            .orderBy(F.desc(F.col("gained") - F.col("lost")), "keyword", "category")
            .first()
        )
        if best is None:
            return spark.createDataFrame(added, SUGGESTED)
        right += best.gained - best.lost
        added.append((len(added) + 1, *best, right / total))


def suggest_category_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    raw, book = tweets_and_rules(spark, folder)
    return suggest_category_keywords(raw, read_annotations(spark, folder), book)
