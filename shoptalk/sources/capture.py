"""Raw capture lines: one JSON document per line, as the collector received them.

Most lines are posts in the platform's JSON shape.  Others are delete and
rate-limit notices, truncated JSON, blank lines and error pages.  Each line is
parsed once into Spark's ``VARIANT`` type and every field is read with a type
check, so a wrongly typed field becomes null on its own instead of failing
the line or the job:

* counters (``retweet_count``, ``favorite_count``, ``followers_count``) accept
  integers and strings of digits;
* text fields accept JSON strings only, kept exactly as sent;
* ids accept JSON integers only.

Every line gets a ``kind``: ``post``, ``delete``, ``limit`` or ``quarantine``
(with a ``reason``: ``blank``, ``not_json`` or ``no_integer_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

LINE_COLUMNS = ("line_id", "source_file", "line_no", "received_at")

POST_COLUMNS = LINE_COLUMNS + (
    "tweet_id",
    "created_at",
    "text",
    "lang",
    "retweet_count",
    "favorite_count",
    "country_code",
    "user_id",
    "screen_name",
    "followers_count",
    "user_created_at",
    "hashtags",
)

NOTICE_COLUMNS = ("line_id", "tweet_id", "user_id", "received_at")


def _node(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _type(node: Column) -> Column:
    return F.schema_of_variant(node)


def _string(v: Column, path: str) -> Column:
    node = _node(v, path)
    return F.when(_type(node) == "STRING", F.try_variant_get(node, "$", "string"))


def _integer(v: Column, path: str) -> Column:
    node = _node(v, path)
    return F.when(_type(node).isin(*_INTEGER_TYPES), F.try_variant_get(node, "$", "bigint"))


def _counter(v: Column, path: str) -> Column:
    node = _node(v, path)
    text = F.try_variant_get(node, "$", "string")
    return F.when(_type(node).isin(*_INTEGER_TYPES), F.try_variant_get(node, "$", "bigint")).when(
        (_type(node) == "STRING") & text.rlike(r"^[0-9]+$"), text.try_cast("bigint")
    )


def _hashtags(v: Column) -> Column:
    tags = F.try_variant_get(v, "$.entities.hashtags", "array<variant>")
    return F.transform(tags, lambda t: _string(t, "$.text"))


def clean_line(line: Column) -> Column:
    """The line without one leading byte-order mark and surrounding white space."""
    no_bom = F.regexp_replace(line, r"^\x{FEFF}", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def _single_document(text: Column) -> Column:
    """A list with the parsed line if it is one whole JSON document, else with null.

    The parser stops at the end of the first document and ignores what follows.
    As the only element of a list, a line with anything after its first document
    is either no JSON or has more elements.  The one way around that is to close
    the list, so lines that do are parsed again inside an object as well.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('[{"line":'), text, F.lit("}]"))).isNotNull()

    def alone(found: Column) -> Column:
        return F.try_variant_get(found, "$[1]", "variant").isNull() & (~text.rlike(r"\}\s*\]") | inside)

    return F.transform(F.array(listed), lambda found: F.when(alone(found), F.try_variant_get(found, "$[0]", "variant")))


def _documents(lines: DataFrame, text: Column) -> DataFrame:
    """The lines with ``_v``, the document in ``text``.

    An object may repeat a key, whose last value counts.  Spark has this as a
    setting of the session.  The document is the one row of an exploded list: as a plain
    column, a filter on any of its fields would parse the line again for every mention of the field.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lines.select("*", F.explode_outer(_single_document(text)).alias("_v"))


def _kind(text: Column, v: Column) -> Column:
    """The kind of a line from its clean text and parsed document."""
    is_json = v.isNotNull()
    # The type of a whole document would be put together from all its fields.
    is_object = is_json & text.startswith("{")
    notice = is_object & (_node(v, "$.delete").isNotNull() | _node(v, "$.limit").isNotNull())
    post_id = _integer(v, "$.id")
    return (
        F.when(text == "", "quarantine")
        .when(~is_json, "quarantine")
        .when(notice & _node(v, "$.delete").isNotNull(), "delete")
        .when(notice, "limit")
        .when(is_object & post_id.isNotNull(), "post")
        .otherwise("quarantine")
    )


def parse_capture_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every capture line; one output row per input line."""
    stripped = clean_line(F.col("line"))
    staged = _documents(lines.select(*LINE_COLUMNS, stripped.alias("_s")), F.col("_s"))
    reason = (
        F.when(F.col("_s") == "", "blank")
        .when(F.col("_v").isNull(), "not_json")
        .when(F.col("kind") == "quarantine", "no_integer_id")
    )
    staged = staged.withColumn("kind", _kind(F.col("_s"), F.col("_v"))).select(*LINE_COLUMNS, "kind", reason.alias("reason"), "_v")
    # Read inside a list, as code generated for so many fields at once is too long to be compiled.
    fields = F.transform(F.array(F.struct("kind", "_v")), lambda d: _line_fields(d["kind"], d["_v"]))
    return staged.select(*LINE_COLUMNS, "kind", "reason", F.inline_outer(fields))


def _line_fields(kind: Column, v: Column) -> Column:
    """The fields of a post or delete notice; those of other lines are null."""
    is_post = kind == "post"
    is_delete = kind == "delete"

    def post_field(col: Column) -> Column:
        return F.when(is_post, col)

    return F.struct(
        F.when(is_post, _integer(v, "$.id")).when(is_delete, _integer(v, "$.delete.status.id")).alias("tweet_id"),
        post_field(_string(v, "$.created_at")).alias("created_at"),
        post_field(_string(v, "$.text")).alias("text"),
        post_field(_string(v, "$.lang")).alias("lang"),
        post_field(_counter(v, "$.retweet_count")).alias("retweet_count"),
        post_field(_counter(v, "$.favorite_count")).alias("favorite_count"),
        post_field(_string(v, "$.place.country_code")).alias("country_code"),
        F.when(is_post, _integer(v, "$.user.id"))
        .when(is_delete, _integer(v, "$.delete.status.user_id"))
        .alias("user_id"),
        post_field(_string(v, "$.user.screen_name")).alias("screen_name"),
        post_field(_counter(v, "$.user.followers_count")).alias("followers_count"),
        post_field(_string(v, "$.user.created_at")).alias("user_created_at"),
        post_field(_hashtags(v)).alias("hashtags"),
        post_field(_integer(v, "$.retweeted_status.id")).alias("reposted_id"),
    )


def post_records(lines: DataFrame) -> DataFrame:
    """Every capture line that is not blank as a post record in the stored posts' nested shape.

    Fields are read with the type checks above, whatever else the line holds.
    Notices and broken lines are records too, with nulls where a field is absent.
    """
    text = lines.select(clean_line(F.col("line")).alias("_s")).where("_s != ''")
    v = F.col("_v")
    return _documents(text, F.col("_s")).select(
        _integer(v, "$.id").alias("id"),
        _string(v, "$.created_at").alias("created_at"),
        _string(v, "$.text").alias("text"),
        _string(v, "$.lang").alias("lang"),
        _counter(v, "$.retweet_count").alias("retweet_count"),
        F.struct(_string(v, "$.place.country_code").alias("country_code")).alias("place"),
        F.struct(F.transform(_hashtags(v), lambda t: F.struct(t.alias("text"))).alias("hashtags")).alias("entities"),
        F.struct(
            _integer(v, "$.user.id").alias("id"),
            _string(v, "$.user.screen_name").alias("screen_name"),
            _counter(v, "$.user.followers_count").alias("followers_count"),
            _string(v, "$.user.created_at").alias("created_at"),
        ).alias("user"),
    )


def capture_posts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "post").select(*POST_COLUMNS)


def delete_notices(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "delete").select(*NOTICE_COLUMNS)


def limit_notices(lines: DataFrame) -> DataFrame:
    """Rate-limit notices among capture lines, with ``track``: posts withheld since the collector connected."""
    parsed = _documents(lines, clean_line(F.col("line")))
    return parsed.select(*LINE_COLUMNS, _integer(F.col("_v"), "$.limit.track").alias("track")).where("track >= 0")


def kinds_and_tracks(lines: DataFrame) -> DataFrame:
    """Every capture line's ``kind``, with the ``track`` of :func:`limit_notices`, from one parse."""
    parsed = _documents(lines.select(*LINE_COLUMNS, clean_line(F.col("line")).alias("_s")), F.col("_s"))
    v = F.col("_v")
    return parsed.select(*LINE_COLUMNS, _kind(F.col("_s"), v).alias("kind"), _integer(v, "$.limit.track").alias("track"))


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "quarantine").select("line_id", "reason")


def write_parsed(parsed: DataFrame, path: str) -> None:
    """Store parsed lines as one Parquet table partitioned by ``kind``: posts,
    delete notices, rate-limit notices and quarantined lines in one pass."""
    parsed.write.mode("overwrite").partitionBy("kind").parquet(path)
