"""Capture-line parsing.  The lines are made up for the test, including a
corrupted one, an error page and notices."""

from shoptalk.sources import capture

BOM = "﻿"
LINES = [
    (1, BOM + '{"id":5,"text":"hello","retweet_count":"12","favorite_count":3,"lang":7,"user":{"id":9,"followers_count":"x1"},"entities":{"hashtags":[{"text":"a"},null,{"text":3}]},"extra":1}  '),
    (2, "   "),
    (3, "<html>Service Unavailable</html>"),
    (4, '{"id":6,"text":"cut sho'),
    (5, '{"delete":{"status":{"id":5,"user_id":9}}}'),
    (6, '{"limit":{"track":42}}'),
    (7, '{"id":"7","text":"id as text"}'),
    (8, '{"id":8} trailing'),
    (10, '{"id":11,"text":"a"}{"id":12,"text":"b"}'),
    (11, '{"id":13} junk}'),
    (12, '{"id":14}}] [{"line":{"id":15}'),
    (13, '{"id":16,"text":"}] fine"}'),
    (9, '{"id":10,"text":null,"entities":{"hashtags":null}}'),
]


def parsed(spark):
    df = spark.createDataFrame(
        [(i, "f", i, None, line) for i, line in LINES],
        "line_id bigint, source_file string, line_no bigint, received_at timestamp, line string",
    )
    return {r["line_id"]: r for r in capture.parse_capture_lines(df).collect()}


def test_kinds_and_reasons(spark):
    rows = parsed(spark)
    kinds = {i: (r["kind"], r["reason"]) for i, r in rows.items()}
    assert kinds == {
        1: ("post", None),
        2: ("quarantine", "blank"),
        3: ("quarantine", "not_json"),
        4: ("quarantine", "not_json"),
        5: ("delete", None),
        6: ("limit", None),
        7: ("quarantine", "no_integer_id"),
        8: ("quarantine", "not_json"),
        9: ("post", None),
        10: ("quarantine", "not_json"),
        11: ("quarantine", "not_json"),
        12: ("quarantine", "not_json"),
        13: ("post", None),
    }


def test_fields_are_type_checked(spark):
    r = parsed(spark)[1]
    assert r["tweet_id"] == 5
    assert r["retweet_count"] == 12
    assert r["favorite_count"] == 3
    assert r["lang"] is None
    assert r["followers_count"] is None
    assert r["user_id"] == 9
    assert r["hashtags"] == ["a", None, None]
    assert r["text"] == "hello"


def test_absent_hashtags_are_null(spark):
    r = parsed(spark)[9]
    assert r["hashtags"] is None and r["text"] is None


def test_delete_notice_fields(spark):
    r = parsed(spark)[5]
    assert (r["tweet_id"], r["user_id"]) == (5, 9)


def test_filters_on_parsed_lines_do_not_parse_them_again(spark):
    schema = "line_id bigint, source_file string, line_no bigint, received_at timestamp, line string"
    lines = spark.createDataFrame([(i, "f", i, None, line) for i, line in LINES], schema)
    every = capture.parse_capture_lines(lines)
    for rows in (capture.delete_notices(every), capture.capture_posts(every), capture.limit_notices(lines)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        # Once as a list, and once more for lines that close the list.
        assert plan.count("parseJson(") == 2
