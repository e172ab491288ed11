"""The ten standard reports over stored posts.

Each report takes the raw post rows and a :class:`RuleBook` and returns a
small ranked DataFrame: a rank or position, a string key and a ``count``.
Repeated rows and later captures of one post each count, as in the original
reports; see :mod:`shoptalk.plans.current` for counts over one copy per post.

Plan shapes:

* label, filter, partial count, shuffle, final count, top-k (1, 2, 4, 5, 7, 8)
* cut a time text, partial count, shuffle, final count, sort of a small result (3, 10)
* explode hashtags, partial count, shuffle, final count, top-k (6)
* project two nested fields, per-partition top-k, merge (9)
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook, first_match
from shoptalk.functions.text import minute_of_day, year_of
from shoptalk.operators.labelling import (
    explode_hashtags,
    in_language,
    posts_of,
    retail_posts,
    tag_retailer,
)
from shoptalk.operators.ranking import (
    count_by,
    sort_by_key,
    top_groups,
    top_rows,
)


def _by_retailer(raw: DataFrame, book: RuleBook, of=None) -> DataFrame:
    """Counts per retailer label over posts, the unlabelled group dropped after
    the aggregation; each post's keywords are tested once."""
    labelled = tag_retailer(posts_of(raw), book)
    counts = count_by(labelled, "ecomsite", of=of).where(F.col("ecomsite").isNotNull())
    return counts if of is None else counts.where(F.col("count") > 0)


def retailer_mentions(raw: DataFrame, book: RuleBook = RuleBook(), k: int = 10) -> DataFrame:
    """Report 1: the retailers mentioned in the most posts."""
    return top_groups(_by_retailer(raw, book), "ecomsite", k)


def posts_by_country(raw: DataFrame, book: RuleBook = RuleBook(), k: int | None = 10) -> DataFrame:
    """Report 2: retail posts per place country code (``NA`` is Namibia, ``''`` a key)."""
    retail = retail_posts(raw, book).where(F.col("country").isNotNull())
    counts = count_by(retail, "country")
    if k is None:
        return counts
    return top_groups(counts, "country", k)


def posts_by_minute(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Report 3: retail posts per minute of the day, all days folded together.

    The key is cut from the time text, so malformed times form keys of their
    own and a null time is one key.
    """
    counts = count_by(retail_posts(raw, book), minute_of_day(F.col("created_at")).alias("time_in_hour"))
    return sort_by_key(counts, "time_in_hour", ascending=True)


def posts_by_language(raw: DataFrame, book: RuleBook = RuleBook(), k: int = 10) -> DataFrame:
    """Report 4: retail posts per language label, unlabelled codes dropped."""
    language = first_match(F.col("lang"), book.language).alias("language")
    counts = count_by(retail_posts(raw, book), language).where(F.col("language").isNotNull())
    return top_groups(counts, "language", k)


def posts_by_category(raw: DataFrame, book: RuleBook = RuleBook(), k: int = 10) -> DataFrame:
    """Report 5: retail posts per product category."""
    category = first_match(F.col("text"), book.category).alias("category")
    counts = count_by(retail_posts(raw, book), category).where(F.col("category").isNotNull())
    return top_groups(counts, "category", k)


def top_hashtags(raw: DataFrame, book: RuleBook = RuleBook(), lang: str = "en", k: int = 12) -> DataFrame:
    """Report 6: the most frequent hashtags in posts whose code is exactly ``lang``.

    With or without a retailer; tags keep their case and repeats in one post
    count each time.
    """
    tags = explode_hashtags(in_language(posts_of(raw), lang))
    return top_groups(count_by(tags, "hashtagText"), "hashtagText", k)


def retweets_by_retailer(raw: DataFrame, book: RuleBook = RuleBook(), k: int = 10) -> DataFrame:
    """Report 7: retail posts that carry a retweet count, per retailer (a count, not a sum)."""
    return top_groups(_by_retailer(raw, book, of="retweets"), "ecomsite", k)


def offers_by_retailer(raw: DataFrame, book: RuleBook = RuleBook(), k: int = 10) -> DataFrame:
    """Report 8: retail posts using offer wording, per retailer; retailers with none are absent."""
    offers = first_match(F.col("text"), book.offer)
    return top_groups(_by_retailer(raw, book, of=offers), "ecomsite", k)


def top_followed(raw: DataFrame, book: RuleBook = RuleBook(), k: int = 10) -> DataFrame:
    """Report 9: the rows whose authors had the most followers.

    Rows, not accounts: one account appears once per qualifying row, with the
    follower count of that row.
    """
    rows = raw.select(
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.followers_count").alias("count"),
    )
    return top_rows(rows, "count", "screen_name", k)


def posts_by_account_year(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """Report 10: rows with an author id per account-creation year, newest first.

    Counts rows, not accounts; a year whose rows all lack an id shows 0.
    """
    rows = raw.where(F.col("user.created_at").isNotNull())
    counts = count_by(rows, year_of(F.col("user.created_at")).alias("year"), of=F.col("user.id"))
    return sort_by_key(counts, "year", ascending=False)


@dataclass(frozen=True)
class Report:
    report_id: int
    name: str
    key: str
    order: str
    build: Callable[[DataFrame, RuleBook], DataFrame]


# The report catalogue: id, name, key column, ordering column and builder.
REPORTS: dict[int, Report] = {
    r.report_id: r
    for r in (
        Report(1, "retailer_mentions", "ecomsite", "rank", retailer_mentions),
        Report(2, "posts_by_country", "country", "rank", posts_by_country),
        Report(3, "posts_by_minute", "time_in_hour", "position", posts_by_minute),
        Report(4, "posts_by_language", "language", "rank", posts_by_language),
        Report(5, "posts_by_category", "category", "rank", posts_by_category),
        Report(6, "top_hashtags", "hashtagText", "rank", top_hashtags),
        Report(7, "retweets_by_retailer", "ecomsite", "rank", retweets_by_retailer),
        Report(8, "offers_by_retailer", "ecomsite", "rank", offers_by_retailer),
        Report(9, "top_followed", "screen_name", "rank", top_followed),
        Report(10, "posts_by_account_year", "year", "position", posts_by_account_year),
    )
}


def report(report_id: int) -> Report:
    if report_id not in REPORTS:
        raise ValueError(f"unknown report id {report_id!r}; expected one of 1 to {len(REPORTS)}")
    return REPORTS[report_id]


# Jobs over a data set folder: read the stored tables, return the report.


def _run(build, spark, folder: str) -> DataFrame:
    from shoptalk.plans.inputs import tweets_and_rules

    tweets, book = tweets_and_rules(spark, folder)
    return build(tweets, book)


def retailer_mentions_job(spark, folder: str) -> DataFrame:
    return _run(retailer_mentions, spark, folder)


def posts_by_country_job(spark, folder: str) -> DataFrame:
    return _run(posts_by_country, spark, folder)


def posts_by_minute_job(spark, folder: str) -> DataFrame:
    return _run(posts_by_minute, spark, folder)


def posts_by_language_job(spark, folder: str) -> DataFrame:
    return _run(posts_by_language, spark, folder)


def posts_by_category_job(spark, folder: str) -> DataFrame:
    return _run(posts_by_category, spark, folder)


def top_hashtags_job(spark, folder: str) -> DataFrame:
    from shoptalk.sources.tables import read_tweets

    return top_hashtags(read_tweets(spark, folder))


def retweets_by_retailer_job(spark, folder: str) -> DataFrame:
    return _run(retweets_by_retailer, spark, folder)


def offers_by_retailer_job(spark, folder: str) -> DataFrame:
    return _run(offers_by_retailer, spark, folder)


def top_followed_job(spark, folder: str) -> DataFrame:
    from shoptalk.sources.tables import read_tweets

    return top_followed(read_tweets(spark, folder))


def posts_by_account_year_job(spark, folder: str) -> DataFrame:
    from shoptalk.sources.tables import read_tweets

    return posts_by_account_year(read_tweets(spark, folder))
