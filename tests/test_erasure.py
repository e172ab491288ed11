"""Erasing deleted posts with their reposts, over tables made up for the test."""

import datetime as dt
import json

from shoptalk import schema as S
from shoptalk.plans.erasure import erase_deleted_posts
from shoptalk.sources.versions import latest_version

T0 = dt.datetime(2020, 4, 1)


def tables(spark, posts, lines, annotated):
    tweets = [{"id": i, "captured_at": T0, "text": "x", "retweeted_status": {"id": r} if r else None} for i, r in posts]
    raw = [(n, "f", n, T0, json.dumps(line)) for n, line in enumerate(lines)]
    return (
        spark.createDataFrame(tweets, S.TWEETS),
        spark.createDataFrame(raw, "line_id bigint, source_file string, line_no bigint, received_at timestamp, line string"),
        spark.createDataFrame([(i,) for i in annotated], "tweet_id bigint"),
    )


def notice(post):
    return {"delete": {"status": {"id": post, "user_id": 1}}}


def test_chains_go_and_stay_away(spark, scratch):
    base = f"{scratch}/erased"
    posts = [(1, None), (1, None), (2, 1), (3, 2), (4, None), (5, 99), (6, 5), (7, 7)]
    lines = [notice(1), notice(99), notice(50), {"id": 3}, {"id": 8, "retweeted_status": {"id": 6}}, {"id": 9}]
    given = tables(spark, posts, lines, [3, 3, 4])
    expected = {
        (1, "deleted", 2, 0, 0),
        (2, "repost", 1, 0, 0),
        (3, "repost", 1, 1, 2),
        (5, "repost", 1, 0, 0),
        (6, "repost", 1, 0, 0),
        (8, "repost", 0, 1, 0),
    }
    assert {tuple(r) for r in erase_deleted_posts(spark, *given, base).collect()} == expected
    assert {tuple(r) for r in erase_deleted_posts(spark, *given, base).collect()} == expected

    def cleaned():
        return [spark.read.parquet(f"{latest_version(spark, base)}/{n}.parquet") for n in ("tweets", "tweet_lines", "post_annotations")]

    left = cleaned()
    assert sorted(r.id for r in left[0].collect()) == [4, 7]
    assert sorted(r.line_id for r in left[1].collect()) == [0, 1, 2, 5]
    assert [r.tweet_id for r in left[2].collect()] == [4]
    assert erase_deleted_posts(spark, *left, base).isEmpty()
    # A late repost of a repost whose own rows are gone.
    late = tables(spark, [(10, 3), (11, 4)], [], [])
    assert [tuple(r) for r in erase_deleted_posts(spark, *late, base).collect()] == [(10, "repost", 1, 0, 0)]
