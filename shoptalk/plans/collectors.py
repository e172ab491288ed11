"""How complete the capture is: collector outages and posts withheld by rate limits.

A collector writes one file a day, all with the same name in different folders.
Its files continue each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptalk.functions.text import utc_date
from shoptalk.operators.sequence import with_previous
from shoptalk.session import stored_once
from shoptalk.sources.capture import kinds_and_tracks
from shoptalk.sources.tables import read_capture_lines


def _collector() -> F.Column:
    return F.substring_index("source_file", "/", -1).alias("collector")


def capture_gap_report(lines: DataFrame, longest_seconds: int = 600) -> DataFrame:
    """Stretches of more than ``longest_seconds`` in which a collector received no line.

    Lines are first reduced to the first and last one of each minute.  A gap of
    over a minute always lies between two of these.
    """
    if longest_seconds < 60:
        raise ValueError("gaps are looked for between minutes: longest_seconds must be 60 or more")
    micros = F.unix_micros("received_at")
    minutes = lines.groupBy(_collector(), F.floor(micros / 60_000_000).alias("minute")).agg(
        F.min("received_at").alias("gap_end"),
        F.min(F.struct((-micros).alias("latest"), "received_at", "source_file")).alias("last"),
    )
    before = F.lag("last").over(Window.partitionBy("collector").orderBy("minute"))
    gaps = minutes.withColumn("before", before).select(
        "collector",
        F.col("before.received_at").alias("gap_start"),
        "gap_end",
        ((F.unix_micros("gap_end") + F.col("before.latest")) / F.lit(1e6)).alias("gap_seconds"),
        "before.source_file",
    )
    return gaps.where(F.col("gap_seconds") > longest_seconds)


def posts_withheld_by_rate_limit(lines: DataFrame) -> DataFrame:
    """Per collector and UTC day: posts withheld, posts received, and the share received.

    A notice gives the posts withheld since the collector last connected, so each
    adds what it has over the one before.  A smaller number than before means a
    new connection and counts whole.

    Lines are parsed once; what is kept of them is stored without their text.
    """
    day = utc_date(F.col("received_at")).alias("day")
    parsed = stored_once(kinds_and_tracks(lines).where("kind = 'post' OR track >= 0"), "line_kinds")
    notices = parsed.where("track >= 0").select(
        _collector(), day, "received_at", "line_id", "track", F.floor(F.unix_seconds("received_at") / 3600).alias("hour")
    )
    notices = with_previous(notices, "collector", "hour", ["received_at", "line_id"], "track", "before")
    added = F.when(F.col("track") >= F.col("before"), F.col("track") - F.col("before")).otherwise(F.col("track"))
    posts = parsed.where("kind = 'post'").select(_collector(), day)
    both = notices.select("collector", "day", added.alias("withheld"), F.lit(0).alias("post")).unionByName(
        posts.select("collector", "day", F.lit(0).cast("long").alias("withheld"), F.lit(1).alias("post"))
    )
    total = both.groupBy("collector", "day").agg(F.sum("withheld").alias("withheld"), F.sum("post").alias("posts"))
    return total.withColumn("coverage", F.try_divide("posts", F.col("posts") + F.col("withheld")))


def capture_gap_report_job(spark, folder: str) -> DataFrame:
    return capture_gap_report(read_capture_lines(spark, folder))


def posts_withheld_by_rate_limit_job(spark, folder: str) -> DataFrame:
    return posts_withheld_by_rate_limit(read_capture_lines(spark, folder))
