"""Live retailer counts from raw capture lines, following later copies and deletions.

Every post id has its own keyed state: the latest copy's retailer and retweets, and
whether a notice deleted the post.  When a line changes what a post adds to the
counts, the old share is taken back and the new one added.  Each micro-batch
stores the totals it leads to under its own number, so a batch that runs
again after a stop writes the same totals again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shoptalk.functions.rules import RuleBook, first_match
from shoptalk.sources.capture import parse_capture_lines
from shoptalk.streaming.posts import over_all_cores
from shoptalk.streaming.state import start_stateful

CHANGES = "ecomsite string, posts long, retweets long"
_STATE = "received long, line_id long, ecomsite string, retweets long, deleted boolean"


def changed_shares(before: tuple | None, lines: list) -> tuple[tuple, list[tuple]]:
    """A post's state after some lines about it, and the changes to the counts.

    ``before`` is ``(received, line_id, ecomsite, retweets, deleted)`` or null.  A line has
    ``notice`` and the first four.  The copy received last counts, of several the one
    with the largest line id; a deleted post never counts again.
    """
    received, line_id, site, retweets, deleted = before or (None, None, None, 0, False)
    old = (site, retweets) if site is not None and not deleted else None
    for line in lines:
        if line.notice:
            deleted = True
        elif received is None or (line.received, line.line_id) > (received, line_id):
            received, line_id, site, retweets = line.received, line.line_id, line.ecomsite, line.retweets
    new = (site, retweets) if site is not None and not deleted else None
    changes = []
    if old != new:
        changes += [(old[0], -1, -old[1])] if old else []
        changes += [(new[0], 1, new[1])] if new else []
    return (received, line_id, site, retweets, deleted), changes


class _Posts(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._post = handle.getValueState("post", _STATE)

    def handleInputRows(self, key, rows, timer_values) -> Iterator[Row]:
        before = tuple(self._post.get()) if self._post.exists() else None
        after, changes = changed_shares(before, list(rows))
        if after != before:
            self._post.update(after)
        for site, posts, retweets in changes:
            yield Row(ecomsite=site, posts=posts, retweets=retweets)

    def close(self) -> None:
        pass


def post_events(lines: DataFrame, book: RuleBook) -> DataFrame:
    """What capture lines say about posts: copies with their retailer and retweets, and delete notices."""
    event = F.struct(
        "kind",
        "tweet_id",
        (F.col("kind") == "delete").alias("notice"),
        F.unix_micros("received_at").alias("received"),
        "line_id",
        first_match(F.col("text"), book.retailer).alias("ecomsite"),
        F.coalesce("retweet_count", F.lit(0)).cast("long").alias("retweets"),
    )
    # The filter stays behind the generator; moved before it, it would parse every line again.
    events = parse_capture_lines(lines).select(F.inline(F.array(event)))
    return events.where("kind IN ('post', 'delete') AND tweet_id IS NOT NULL").drop("kind")


def _totals(out: str, batch_id: int) -> str:
    return os.path.join(out, f"batch={batch_id}")


def start_live_counts(
    lines: DataFrame, book: RuleBook, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``(ecomsite, posts, retweets)`` up to date at ``out`` while capture lines arrive."""
    spark = lines.sparkSession

    def add(changes: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            changes = changes.unionByName(spark.read.schema(CHANGES).parquet(_totals(out, batch_id - 1)))
        totals = changes.groupBy("ecomsite").agg(F.sum("posts").alias("posts"), F.sum("retweets").alias("retweets"))
        totals.coalesce(1).write.mode("overwrite").parquet(_totals(out, batch_id))

    changes = post_events(over_all_cores(lines), book).groupBy("tweet_id").transformWithState(_Posts(), CHANGES, "Update", "None")
    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(add)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return start_stateful(spark, writer)


def read_live_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals: retailers with at least one post."""
    stored = spark.read.option("basePath", out).parquet(os.path.join(out, "batch=*"))
    latest = stored.agg(F.max("batch").alias("batch"))
    return stored.join(F.broadcast(latest), "batch").where("posts > 0").select("ecomsite", "posts", "retweets")
