"""Analyses of the keyword labelling itself, and retailer breakdowns of retail posts.

All of these count every stored row with text, repeats included, as the
standard reports do.  Each row's labels are computed once in a projection and
every breakdown is a partial-then-final hash aggregation on small keys
(labels, country codes), so one dominant retailer costs one row per
partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptalk.functions.rules import RULE_SETS, RuleBook, first_match, matching_labels
from shoptalk.functions.text import fold_case_width, strip_zero_width
from shoptalk.operators.labelling import label_posts, register_views, relations
from shoptalk.operators.pairs import unordered_pairs
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.sources.tables import read_keyword_rules, read_tweets

# Relations of the labelling chain in the order they are reported.
RELATION_ORDER = (
    "raw",
    "posts",
    "retail",
    "with_category",
    "categorized",
    "with_language",
    "with_offer",
    "tags",
)


def relation_sizes(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Row counts of the named relations, from a single pass over the posts.

    Every count is a conditional sum over one projection of the labels, so the
    input is read once rather than once per relation.
    """
    retailer = first_match(F.col("text"), book.retailer)
    category = first_match(F.col("text"), book.category)
    language = first_match(F.col("lang"), book.language)
    offers = first_match(F.col("text"), book.offer)
    tags = F.when(
        F.col("text").isNotNull() & (F.col("lang") == "en"),
        F.size(F.filter(F.coalesce(F.col("entities.hashtags.text"), F.array()), lambda t: t.isNotNull())),
    )
    labelled = raw.select(
        F.col("text").isNotNull().alias("is_post"),
        F.when(F.col("text").isNotNull(), retailer).isNotNull().alias("is_retail"),
        category.isNotNull().alias("has_category"),
        language.isNotNull().alias("has_language"),
        offers.isNotNull().alias("has_offer"),
        F.coalesce(tags, F.lit(0)).alias("tags"),
    )
    retail = F.col("is_retail")
    sizes = labelled.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if("is_post").alias("posts"),
        F.count_if(retail).alias("retail"),
        F.count_if(retail).alias("with_category"),
        F.count_if(retail & F.col("has_category")).alias("categorized"),
        F.count_if(retail & F.col("has_language")).alias("with_language"),
        F.count_if(retail & F.col("has_offer")).alias("with_offer"),
        F.sum("tags").cast("long").alias("tags"),
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in RELATION_ORDER)
    out = sizes.selectExpr(f"stack({len(RELATION_ORDER)}, {stack}) as (relation, rows)")
    return out.select("relation", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def rule_set_label_counts(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Posts per label under each rule set's first-match rules, unlabelled included.

    Every post is labelled by every set, with or without a retailer; the four
    labels are unpivoted and counted in one aggregation.
    """
    posts = raw.where(F.col("text").isNotNull())
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule_set"),
                first_match(F.col("lang" if name == "language" else "text"), book.rules(name)).alias(
                    "label"
                ),
            )
            for name in RULE_SETS
            if book.rules(name)
        ]
    )
    long = posts.select(F.inline(pairs))
    return long.groupBy("rule_set", "label").agg(F.count(F.lit(1)).alias("posts"))


def keyword_hit_counts(raw: DataFrame, rules_df: DataFrame, book: RuleBook) -> DataFrame:
    """For every rule: posts containing its keyword (hits) and posts it labels (wins).

    One pass: each post emits the ids of the rules it hits and of the rule that
    wins in each set; the ids are counted and joined to the rule table, which
    is configuration of a checked, fixed size.
    """
    rules = [r for r in book.rows if r[3] is not None]
    posts = raw.where(F.col("text").isNotNull())

    def source(rule_set: str):
        return F.col("lang") if rule_set == "language" else F.col("text")

    hit_ids = F.array_compact(
        F.array(*[F.when(source(rs).contains(kw), F.lit(rid)) for rid, rs, _, kw, _ in rules])
    )
    win_ids = []
    for rs in sorted({r[1] for r in rules}):
        ordered = sorted((r for r in rules if r[1] == rs), key=lambda r: (r[2], r[0]))
        expr = None
        for rid, _, _, kw, _ in ordered:
            cond = source(rs).contains(kw)
            expr = F.when(cond, F.lit(rid)) if expr is None else expr.when(cond, F.lit(rid))
        win_ids.append(expr)
    events = posts.select(
        F.explode(
            F.concat(
                F.transform(hit_ids, lambda i: F.struct(i.alias("rule_id"), F.lit(False).alias("win"))),
                F.transform(
                    F.array_compact(F.array(*win_ids)),
                    lambda i: F.struct(i.alias("rule_id"), F.lit(True).alias("win")),
                ),
            )
        ).alias("e")
    ).select("e.*")
    counts = events.groupBy("rule_id").agg(
        F.count_if(~F.col("win")).alias("hits"), F.count_if(F.col("win")).alias("wins")
    )
    table = rules_df.select("rule_id", "rule_set", "keyword", "label")
    return (
        F.broadcast(table)
        .join(counts, "rule_id", "left")
        .select(
            "rule_id",
            "rule_set",
            "keyword",
            "label",
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
            F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        )
    )


def retailer_all_matches(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Posts per retailer counting every retailer a post mentions, plus first-match wins."""
    posts = raw.where(F.col("text").isNotNull()).select(
        matching_labels(F.col("text"), book.retailer).alias("labels"),
        first_match(F.col("text"), book.retailer).alias("first"),
    )
    mentions = posts.select(F.explode("labels").alias("ecomsite"), "first")
    return mentions.groupBy("ecomsite").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("first") == F.col("ecomsite")).alias("first_match"),
    )


def retailer_cooccurrence(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Posts mentioning both retailers of each unordered pair of retailer labels."""
    posts = raw.where(F.col("text").isNotNull()).select(
        matching_labels(F.col("text"), book.retailer).alias("labels")
    )
    pairs = posts.where(F.size("labels") >= 2).select(F.explode(unordered_pairs(F.col("labels"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("label_a"), F.col("p.b").alias("label_b")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def missed_retailer_mentions(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Posts the case-sensitive retailer rules miss but a folded reading finds.

    The folded reading applies NFKC, removes zero-width characters and lower
    cases the text.  Only posts without an exact label are normalised, and
    normalisation runs as an Arrow-batched pandas function.
    """
    unlabelled = raw.where(F.col("text").isNotNull()).where(
        first_match(F.col("text"), book.retailer).isNull()
    )
    folded = unlabelled.select(
        first_match(F.lower(strip_zero_width(fold_case_width(F.col("text")))), book.retailer).alias(
            "ecomsite"
        )
    )
    return (
        folded.where(F.col("ecomsite").isNotNull())
        .groupBy("ecomsite")
        .agg(F.count(F.lit(1)).alias("missed"))
    )


def retailer_category_matrix(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Retail posts per (retailer, category), the unlabelled category as its own row."""
    labelled = label_posts(raw, book).where(F.col("ecomsite").isNotNull())
    return labelled.groupBy("ecomsite", "category").agg(F.count(F.lit(1)).alias("posts"))


def retailer_country_matrix(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Retail posts per (retailer, place country code) and the share of the retailer's rows."""
    retail = relations(raw, book)["retail"].where(F.col("country").isNotNull())
    counts = retail.groupBy("ecomsite", "country").agg(F.count(F.lit(1)).alias("posts"))
    # One row per retailer and country: a bounded window per retailer.
    total = F.sum("posts").over(Window.partitionBy("ecomsite"))
    return counts.withColumn("share", (F.col("posts") / total).cast("double"))


def language_by_country(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Retail posts per (language label, place country code)."""
    retail = relations(raw, book)["retail"]
    labelled = retail.select(
        first_match(F.col("lang"), book.language).alias("language"), "country"
    ).where(F.col("language").isNotNull() & F.col("country").isNotNull())
    return labelled.groupBy("language", "country").agg(F.count(F.lit(1)).alias("posts"))


def verified_share_by_retailer(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Share of each retailer's retail posts written by verified accounts."""
    retail = relations(raw, book)["retail"]
    out = retail.groupBy("ecomsite").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("verified")).alias("verified_posts"),
        F.count_if(F.col("verified").isNull()).alias("unknown"),
    )
    known = F.col("posts") - F.col("unknown")
    return out.withColumn(
        "share", F.when(known > 0, F.col("verified_posts") / known).cast("double")
    )


def _author_counts(raw: DataFrame, book: RuleBook) -> DataFrame:
    """Rows per (retailer, author); the hot account collapses map-side."""
    retail = relations(raw, book)["retail"]
    return retail.groupBy("ecomsite", "user_id").agg(F.count(F.lit(1)).alias("n"))


def distinct_authors_by_retailer(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Exact distinct authors per retailer, its rows, and its busiest author's share.

    Two aggregations: per (retailer, author), then per retailer.
    """
    per_author = _author_counts(raw, book)
    out = per_author.groupBy("ecomsite").agg(
        F.count("user_id").alias("authors"),
        F.sum("n").cast("long").alias("posts"),
        F.max(F.when(F.col("user_id").isNotNull(), F.col("n"))).alias("top"),
    )
    return out.select(
        "ecomsite", "authors", "posts", (F.col("top") / F.col("posts")).cast("double").alias("top_author_share")
    )


def approx_distinct_authors_by_retailer(
    raw: DataFrame, book: RuleBook = RuleBook(), rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct authors per retailer (HyperLogLog++, 1% standard error)."""
    retail = relations(raw, book)["retail"]
    return retail.groupBy("ecomsite").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_estimate")
    )


def approx_retweet_quantiles(
    raw: DataFrame, book: RuleBook = RuleBook(), accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of retweet counts per retailer.

    ``percentile_approx`` keeps a mergeable summary per retailer, so a
    retailer's values are never gathered in one place; its rank error is at
    most ``1 / accuracy`` of the retailer's rows.
    """
    retail = relations(raw, book)["retail"].where(F.col("retweets").isNotNull())
    q = F.percentile_approx("retweets", [0.5, 0.9, 0.99], accuracy)
    out = retail.groupBy("ecomsite").agg(q.alias("q"))
    return out.select(
        "ecomsite",
        *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


# Jobs over a data set folder.


def label_posts_job(spark, folder: str) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return label_posts(tweets, book)


def _job(fn):
    def run(spark, folder: str) -> DataFrame:
        tweets, book = tweets_and_rules(spark, folder)
        return fn(tweets, book)

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


rule_set_label_counts_job = _job(rule_set_label_counts)
retailer_all_matches_job = _job(retailer_all_matches)
retailer_cooccurrence_job = _job(retailer_cooccurrence)
missed_retailer_mentions_job = _job(missed_retailer_mentions)
retailer_category_matrix_job = _job(retailer_category_matrix)
retailer_country_matrix_job = _job(retailer_country_matrix)
language_by_country_job = _job(language_by_country)
verified_share_by_retailer_job = _job(verified_share_by_retailer)
distinct_authors_by_retailer_job = _job(distinct_authors_by_retailer)
approx_distinct_authors_by_retailer_job = _job(approx_distinct_authors_by_retailer)
approx_retweet_quantiles_job = _job(approx_retweet_quantiles)


def keyword_hit_counts_job(spark, folder: str) -> DataFrame:
    rules_df = read_keyword_rules(spark, folder)
    return keyword_hit_counts(read_tweets(spark, folder), rules_df, RuleBook.from_table(rules_df))


def relation_sizes_job(spark, folder: str) -> DataFrame:
    """Register the relations for SQL users, then count them in one pass."""
    tweets, book = tweets_and_rules(spark, folder)
    register_views(tweets, book)
    return relation_sizes(tweets, book)
