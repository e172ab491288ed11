"""Delete passages that repeat earlier text, by winnowing over line hashes.

Lines are compared by a 64-bit hash.  A *gram* starts at a line and takes in
the following lines until it holds ``gram_words`` words.  Every window of that
many words selects the gram with the smallest hash, so two texts that share a
run of lines of about twice that length select the same gram in it: that is the
guarantee of winnowing.  A single line of ``gram_words`` words or more is
always selected.

A selected gram that occurred before (in a document with a smaller id, or
further up in the same one) is a repeat.  It is extended line by line in both
directions as long as any earlier text has the same lines, and all these lines
are deleted.  The first occurrence of every passage stays.

Lines without a word never match by themselves; they go when they stand between
deleted lines.  A null text stays null, and a text whose lines all repeat
becomes empty.  Rows with the same id and text count as one document and get
the same result.  Rows without an id come first in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptalk.llm.common import WORD, bind, read, stored

_KEY = ("_doc", "_hash")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its place, hash and number of words."""
    line = F.col("_line")
    exploded = docs.select(
        F.col("doc_id").alias("_doc"),
        F.xxhash64("text").alias("_hash"),
        F.posexplode(F.split("text", "\n")).alias("at", "_line"),
    )
    counted = exploded.select(
        *_KEY, "at", F.xxhash64(line).alias("h"), F.regexp_count(line, F.lit(WORD)).cast("long").alias("n")
    )
    return counted.where("n > 0").repartition(*_KEY).distinct()


def _selected(lines: DataFrame, gram_words: int) -> DataFrame:
    """The grams that winnowing selects, with the lines around them."""
    by_line = Window.partitionBy(*_KEY).orderBy("at")
    lines = lines.withColumn(
        "start", F.coalesce(F.sum("n").over(by_line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    by_word = Window.partitionBy(*_KEY).orderBy("start")
    ahead = by_word.rangeBetween(0, gram_words - 1)
    line = F.struct("h", "at")
    grams = lines.withColumn(
        "gram", F.when(F.sum("n").over(ahead) >= gram_words, F.xxhash64(F.collect_list("h").over(ahead)))
    )
    picked = grams.withColumn(
        "pick", F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "start"))).over(ahead)["start"]
    )
    around = picked.select(
        *_KEY,
        "at",
        "gram",
        F.count("*").over(ahead).cast("int").alias("n_lines"),
        F.array_contains(
            F.collect_set("pick").over(by_word.rangeBetween(1 - gram_words, 0)), F.col("start")
        ).alias("selected"),
        F.reverse(F.collect_list(line).over(by_word.rangeBetween(-2 * gram_words, -1))).alias("before"),
        F.collect_list(line).over(by_word.rangeBetween(0, 3 * gram_words)).alias("after"),
    )
    return around.where("selected").drop("selected")


def _runs(lines: Column, least: Column, side: str) -> Column:
    """The first ``least`` lines, one more, and so on: a key for each run with its gram, and its last line."""
    hashes = lines["h"]
    runs = F.transform(
        F.sequence(least, F.size(lines)),
        lambda i: F.struct(
            F.xxhash64("gram", F.lit(side), F.slice(hashes, 1, i)).alias("run"), F.get(lines, i - 1)["at"].alias("end")
        ),
    )
    return F.when(F.size(lines) >= least, runs).otherwise(F.array().cast("array<struct<run:bigint,end:int>>"))


def repeated_lines(docs: DataFrame, gram_words: int = 25) -> DataFrame:
    """``(_doc, _hash, ranges)``: for each document with repeats, the line ranges to delete.

    Ranges hold the first and last line number, are disjoint and in order.
    """
    grams = stored(_selected(_lines(docs), gram_words), "line-grams")
    shared = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    around = F.concat(_runs(F.col("after"), F.col("n_lines"), "after"), _runs(F.col("before"), F.lit(1), "before"))
    runs = grams.join(shared, "gram", "left_semi").select(*_KEY, "at", F.inline(around))
    place = F.struct(*_KEY, "at")
    first = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    later = runs.join(first, "run").where(~place.eqNullSafe(F.col("first")))
    ranges = later.groupBy(*_KEY, "at").agg(
        F.min(F.least("at", "end")).alias("from"), F.max(F.greatest("at", "end")).alias("to")
    )
    order = Window.partitionBy(*_KEY).orderBy("from", "to")
    reached = F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = ranges.withColumn("fresh", F.coalesce(F.col("from") > reached + 1, F.lit(True)).cast("int"))
    islands = islands.withColumn("island", F.sum("fresh").over(order))
    merged = islands.groupBy(*_KEY, "island").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    return merged.groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("ranges"))


def _without(lines: Column, ranges: Column) -> Column:
    """``lines`` joined again, without the given ranges."""

    def piece(i: Column) -> Column:
        begin = F.coalesce(F.get(ranges, i - 1)["to"] + 1, F.lit(0))
        end = F.coalesce(F.get(ranges, i)["from"], F.size(lines))
        return F.slice(lines, begin + 1, end - begin)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(ranges)), piece)), "\n")


def dedup_lines(docs: DataFrame, gram_words: int = 25) -> DataFrame:
    """``docs`` with later repeats deleted from ``text``; all rows and other columns stay."""
    return _applied(docs, gram_words).select(
        *[F.col("_text").alias(c) if c.lower() == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns]
    )


def _applied(docs: DataFrame, gram_words: int) -> DataFrame:
    found = repeated_lines(docs, gram_words)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col("doc_id").alias("_id"),
        F.xxhash64("text").alias("_text_hash"),
    )
    joined = rows.join(
        found, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_text_hash") == F.col("_hash")), "left"
    )
    text = F.col("_row.text")
    left = F.when(F.col("ranges").isNull(), text).otherwise(
        bind(F.split(text, "\n"), lambda lines: _without(lines, F.col("ranges")))
    )
    return joined.select("_row", "ranges", left.alias("_text"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that repeat earlier ones, and how many lines went."""
    found = _applied(read(spark, folder, "documents").select("doc_id", "text"), 25)
    removed = F.aggregate("ranges", F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1)
    return found.select(
        "_row.doc_id", F.col("_text").alias("text"), F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed_lines")
    )
