"""Countries filled from the author's other posts or the profile location."""

import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from shoptalk import schema
from shoptalk.operators.dedup import current_copies
from shoptalk.plans.countries import fill_post_countries
from shoptalk.sources.tables import read_tweets


def brute_force(rows):
    def fold(text):
        return " ".join(unicodedata.normalize("NFKC", text or "").lower().split())

    tagged = [r for r in rows if r["code"]]
    authors, places = {}, {}
    for r in tagged:
        if r["user_id"] is not None:
            authors.setdefault(r["user_id"], Counter())[r["code"]] += 1
        if fold(r["location"]):
            places.setdefault(fold(r["location"]), Counter())[r["code"]] += 1
    out = {}
    for r in rows:
        found = (None, None, None)
        by = (("author", authors.get(r["user_id"])), ("location", places.get(fold(r["location"]))))
        if r["code"]:
            found = (r["code"], "place", 1.0)
        else:
            for source, counts in by:
                if counts:
                    code = min(counts, key=lambda c: (-counts[c], c))
                    found = (code, source, counts[code] / counts.total())
                    break
        out[r["id"]] = found
    return out


def check(raw):
    rows = current_copies(raw).selectExpr(
        "id", "place.country_code AS code", "user.id AS user_id", "user.location AS location"
    )
    expected = brute_force([r.asDict() for r in rows.collect()])
    got = fill_post_countries(raw).collect()
    assert {r.tweet_id: (r.country, r.source, r.share) for r in got} == expected
    assert len(got) == len(expected)
    return expected


def test_countries_follow_their_definition(spark):
    rows = [
        (1, 7, "NA", "Windhoek"),
        (2, 7, None, None),
        (3, 7, "ZA", "Windhoek "),
        (4, 8, None, " ＷＩＮＤＨＯＥＫ\n"),
        (5, 8, "", None),
        (6, None, None, "windhoek"),
        (7, None, "DE", "   "),
        (8, 9, None, "   "),
        (9, None, None, None),
    ]
    posts = spark.createDataFrame(rows, "id long, user_id long, code string, location string").selectExpr(
        "id",
        "timestamp_seconds(id) AS captured_at",
        "named_struct('country_code', code) AS place",
        "named_struct('id', user_id, 'location', location) AS user",
    )
    empty = spark.createDataFrame([], schema.TWEETS)
    found = check(empty.unionByName(posts.select(
        *[posts[c] if c in ("id", "captured_at") else empty_or(posts, c) for c in schema.TWEETS.fieldNames()]
    )))
    assert found[2] == ("NA", "author", 0.5)
    assert found[4] == found[6] == ("NA", "location", 0.5)
    assert found[8] == found[9] == (None, None, None)


def empty_or(posts, name):
    """Column ``name`` of the made-up posts in the stored type; fields that they lack are null."""
    kind = schema.TWEETS[name].dataType
    if name not in posts.columns:
        return F.lit(None).cast(kind).alias(name)
    have = posts.schema[name].dataType.fieldNames()
    fields = [
        (F.col(f"{name}.{f.name}") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in kind
    ]
    return F.struct(*fields).alias(name)


def test_countries_on_stored_posts(spark, sf0001):
    check(read_tweets(spark, sf0001))
