"""Switches, retention, negative keywords and capture gaps on posts and lines made up for the test."""

import datetime as dt

import pytest

from shoptalk import schema as S
from shoptalk.plans import audience, collectors

START = dt.datetime(2020, 4, 1, 10, 0)


def _posts(spark, said):
    """``said``: (id, account, minutes after the start, text)."""
    return spark.createDataFrame(
        [
            {
                "id": i,
                "captured_at": dt.datetime(2020, 5, 1),
                "created_at": (START + dt.timedelta(minutes=m)).strftime("%a %b %d %H:%M:%S +0000 %Y"),
                "text": text,
                "user": {"id": account},
            }
            for i, account, m, text in said
        ],
        S.TWEETS,
    )


def test_switches(spark):
    posts = _posts(
        spark,
        [
            (1, 7, 0, "amazon"),
            (3, 7, 0, "ebay"),
            (2, 7, 0, "amazon"),
            (4, 7, 3000, "amazon"),
            (5, 7, 3001, "no shop"),
            (6, 7, 3002, "etsy"),
            (7, 8, 1, "amazon"),
            (8, 8, 2, "ebay"),
            (9, None, 3, "etsy"),
        ],
    )
    got = {tuple(r) for r in audience.retailer_switches(posts).collect()}
    assert got == {
        ("AMAZON", "EBAY", 2, 2, 2 / 3),
        ("AMAZON", "ETSY", 1, 1, 1 / 3),
        ("EBAY", "AMAZON", 1, 1, 1.0),
    }


def test_retention(spark):
    day = 24 * 60
    posts = _posts(
        spark,
        [(1, 7, 0, "ebay"), (2, 7, 1, "ebay"), (3, 7, 2 * day, "ebay"), (4, 8, 5, "ebay"), (5, 9, day, "ebay")],
    )
    got = {tuple(r) for r in audience.retailer_audience_retention(posts).collect()}
    first, second = START.date(), START.date() + dt.timedelta(days=1)
    assert got == {
        ("EBAY", first, 0, 2, 2, 1.0),
        ("EBAY", first, 2, 1, 2, 0.5),
        ("EBAY", second, 0, 1, 1, 1.0),
    }


def test_negative_keywords(spark):
    posts = _posts(
        spark, [(1, 7, 0, "ebay Late late parcel"), (2, 7, 1, "ebay parcel"), (3, 7, 2, "ebay"), (4, 7, 3, "etsy late")]
    )
    answers = [
        {"annotation_id": 1, "tweet_id": 1, "annotator": "a", "annotated_at": START, "sentiment": "negative"},
        {"annotation_id": 2, "tweet_id": 2, "annotator": "a", "annotated_at": START, "sentiment": "positive"},
    ]
    found = audience.retailer_sentiment_keywords(posts, spark.createDataFrame(answers, S.POST_ANNOTATIONS))
    got = [tuple(r) for r in found.orderBy("ecomsite", "rank").collect()]
    assert [r[:5] for r in got] == [("EBAY", 1, "late", 1, 1), ("EBAY", 2, "parcel", 1, 2)]
    assert [r[5] for r in got] == pytest.approx([2 / 3, 1 / 3])


def _lines(spark, received):
    """``received``: (folder, collector, seconds after the start, line)."""
    return spark.createDataFrame(
        [
            {
                "line_id": i,
                "source_file": f"{folder}/{name}",
                "line_no": i,
                "received_at": START + dt.timedelta(seconds=s),
                "line": line,
            }
            for i, (folder, name, s, line) in enumerate(received)
        ],
        S.TWEET_LINES,
    )


def test_capture_gaps(spark):
    lines = _lines(
        spark,
        [("d1", "a", 0, ""), ("d1", "a", 600, "x"), ("d2", "a", 600, "x"), ("d2", "a", 1200.5, "{}"), ("d1", "b", 900, "")],
    )
    got = [tuple(r) for r in collectors.capture_gap_report(lines).collect()]
    at = dt.timedelta
    assert got == [("a", START + at(seconds=600), START + at(seconds=1200.5), 600.5, "d1/a")]


def test_posts_withheld(spark):
    def limit(n):
        return '{"limit":{"track":%s}}' % n

    lines = _lines(
        spark,
        [
            ("d1", "a", 0, limit(5)),
            ("d1", "a", 4000, limit(8)),
            ("d1", "a", 4001, limit(2)),
            ("d1", "a", 4002, limit('"9"')),
            ("d1", "a", 5, '{"id":1}'),
            ("d2", "a", 86400, limit(2)),
            ("d1", "b", 0, '{"id":1}'),
            ("d1", "b", 1, '{"id":1}'),
            ("d1", "c", 1, "broken"),
        ],
    )
    got = {tuple(r) for r in collectors.posts_withheld_by_rate_limit(lines).collect()}
    first, second = START.date(), START.date() + dt.timedelta(days=1)
    assert got == {("a", first, 10, 1, 1 / 11), ("a", second, 0, 0, None), ("b", first, 0, 2, 1.0)}
