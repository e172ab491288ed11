"""Report laws on generated posts (made up by Hypothesis for the test)."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from shoptalk import schema as S
from shoptalk.functions.rules import CATEGORY_RULES, LANGUAGE_RULES, OFFER_RULES, RETAILER_RULES, RuleBook
from shoptalk.operators.labelling import label_posts
from shoptalk.plans import reports as R

WORDS = sorted(
    {kw for rules in (RETAILER_RULES, CATEGORY_RULES, OFFER_RULES) for kw, _ in rules}
    | {"Amazon", "AMAZON", "lowest", "bestbuy", "iPhone", "Deal", "hello", "the", " ", "  "}
)
LANGS = [code for code, _ in LANGUAGE_RULES] + ["und", "hi", "en-gb", "EN", None]

post = st.fixed_dictionaries(
    {
        "text": st.one_of(st.none(), st.lists(st.sampled_from(WORDS), max_size=5).map(" ".join)),
        "lang": st.sampled_from(LANGS),
        "retweet_count": st.one_of(st.none(), st.integers(0, 50)),
        "country": st.one_of(st.none(), st.sampled_from(["US", "NA", "", "IN"])),
        "minute": st.integers(0, 3),
    }
)


def first_label(value, rules):
    if value is None:
        return None
    for keyword, label in rules:
        if keyword in value:
            return label
    return None


def frame(spark, posts):
    t = dt.datetime(2020, 4, 1)
    rows = [
        {
            "id": i,
            "captured_at": t,
            "created_at": f"Wed Apr 01 09:3{p['minute']}:00 +0000 2020",
            "text": p["text"],
            "lang": p["lang"],
            "retweet_count": p["retweet_count"],
            "place": None if p["country"] is None else {"country_code": p["country"]},
            "user": {"id": i % 3},
        }
        for i, p in enumerate(posts)
    ]
    return spark.createDataFrame(rows, S.TWEETS)


def counts(df, key="ecomsite"):
    return {r[key]: r["count"] for r in df.collect()}


@settings(max_examples=12, deadline=None)
@given(st.lists(post, max_size=25))
def test_report_laws(spark, posts):
    raw = frame(spark, posts)
    book = RuleBook()
    retail = sum(1 for p in posts if first_label(p["text"], RETAILER_RULES) is not None)
    r1 = counts(R.retailer_mentions(raw, book, k=100))
    r3 = {r["time_in_hour"]: r["count"] for r in R.posts_by_minute(raw, book).collect()}
    r7 = counts(R.retweets_by_retailer(raw, book, k=100))
    r8 = counts(R.offers_by_retailer(raw, book, k=100))
    assert sum(r1.values()) == retail == sum(r3.values())
    assert all(n <= r1[k] for k, n in r7.items())
    assert all(n <= r1[k] for k, n in r8.items())
    assert r8.get("SNAPDEAL") == r1.get("SNAPDEAL")
    shuffled = raw.repartition(3)
    assert counts(R.retailer_mentions(shuffled, book, k=100)) == r1
    assert counts(R.posts_by_country(shuffled, book, k=100), "country") == counts(
        R.posts_by_country(raw, book, k=100), "country"
    )


@settings(max_examples=12, deadline=None)
@given(st.lists(post, min_size=1, max_size=25))
def test_labels_match_plain_first_match(spark, posts):
    raw = frame(spark, posts)
    got = {r["tweet_id"]: r for r in label_posts(raw, RuleBook()).collect()}
    for i, p in enumerate(posts):
        if p["text"] is None:
            assert i not in got
            continue
        retailer = first_label(p["text"], RETAILER_RULES)
        expected = (
            retailer,
            retailer and first_label(p["text"], CATEGORY_RULES),
            retailer and first_label(p["lang"], LANGUAGE_RULES),
            retailer and first_label(p["text"], OFFER_RULES),
        )
        row = got[i]
        assert (row["ecomsite"], row["category"], row["language"], row["offers"]) == expected
