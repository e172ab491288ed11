"""Declared schemas for post data.

Declaring the schema avoids an inference scan over the whole input and keeps
nested access working when a sample happens to hold only nulls (for example a
batch in which no post carries a place).
"""

from __future__ import annotations

from pyspark.sql import types as T

HASHTAG = T.StructType([T.StructField("text", T.StringType())])
MENTION = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())]
)
URL = T.StructType([T.StructField("expanded_url", T.StringType())])

ENTITIES = T.StructType(
    [
        T.StructField("hashtags", T.ArrayType(HASHTAG)),
        T.StructField("user_mentions", T.ArrayType(MENTION)),
        T.StructField("urls", T.ArrayType(URL)),
    ]
)

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("created_at", T.StringType()),
    ]
)

PLACE = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("place_type", T.StringType()),
    ]
)

RETWEETED_STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    ]
)

# Fields shared by stored posts and raw post JSON.
_POST_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
    T.StructField("retweeted_status", RETWEETED_STATUS),
    T.StructField("place", PLACE),
    T.StructField("entities", ENTITIES),
    T.StructField("user", USER),
]

# The stored post table: one row per captured copy of a post.
TWEETS = T.StructType(
    _POST_FIELDS[:2] + [T.StructField("captured_at", T.TimestampType())] + _POST_FIELDS[2:]
)

# One post as the platform sends it, one JSON object per line.
POST_JSON = T.StructType(_POST_FIELDS)

KEYWORD_RULES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

POST_ANNOTATIONS = T.StructType(
    [
        T.StructField("annotation_id", T.LongType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("annotated_at", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_promotional", T.BooleanType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

TWEET_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# A two-column report: a string key and a row count.
def report_schema(key: str) -> T.StructType:
    return T.StructType(
        [T.StructField(key, T.StringType()), T.StructField("count", T.LongType())]
    )
