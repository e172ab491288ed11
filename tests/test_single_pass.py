"""Jobs that need captured lines for several results read and parse each line once."""

import datetime as dt
import json
import os

from shoptalk import schema as S
from shoptalk.plans.collectors import posts_withheld_by_rate_limit

NOON = dt.datetime(2020, 4, 1, 12, 0)
CREATED = "Wed Apr 01 11:00:00 +0000 2020"


def counted(df):
    """The same rows, and a counter of how many were read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), read


def stored_posts(spark):
    # Made-up posts.
    rows = [{"id": i, "captured_at": NOON, "created_at": CREATED, "text": "shoes on amazon", "user": {"id": i}} for i in range(3)]
    return spark.createDataFrame(rows, S.TWEETS)


def captured_lines(spark):
    # Made-up captured posts: the first replaces a stored one, the others are new.
    later = NOON + dt.timedelta(hours=1)
    rows = [(10 + i, 2 + i, later, "lamp at walmart", CREATED, 1, 1, 7) for i in range(4)]
    return spark.createDataFrame(
        rows,
        "line_id bigint, tweet_id bigint, received_at timestamp, text string, created_at string, "
        "retweet_count bigint, favorite_count bigint, user_id bigint",
    )


def test_withheld_posts_read_lines_once(spark):
    # Made-up lines: a post, two rate-limit notices, a notice with a post's id, and no JSON.
    texts = [json.dumps(d) for d in ({"id": 1}, {"limit": {"track": 3}}, {"limit": {"track": 5}, "id": 2})] + ["oops"]
    rows = [(i, "d/a.json", i, NOON + dt.timedelta(minutes=i), text) for i, text in enumerate(texts)]
    lines, read = counted(spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, received_at timestamp, line string"))
    assert [(r["withheld"], r["posts"]) for r in posts_withheld_by_rate_limit(lines).collect()] == [(5, 1)]
    assert read.value == 4
