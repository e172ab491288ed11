"""Draw the documents that look most like a target text collection.

A text's *features* are its words and its pairs of consecutive words, hashed
into buckets.  A bucket's gain tells how much more frequent it is in the target
than in the corpus.  A document's weight is the mean gain of its features; with
one random number for each document, the highest scores are a draw without
replacement in proportion to the exponentials of the weights (Gumbel top-k).

Segments are deduplicated: texts are cut at line feeds, and each distinct line is
split into features once, however many documents repeat it.  Its counts are
multiplied by its occurrences.  Pairs of words that a line feed separates belong
to no line and are added for each document.

Null and empty texts have no features and weight zero.  Rows that share id and
text give one row in the result but count each time in the corpus.  A document
without an id gets the random number of an empty id, and comes first among ties.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.llm.common import bind, read, stored
from shoptalk.operators.ranking import global_rank

BUCKETS = 10_000
#: Words: ASCII letters and digits and all characters beyond ASCII.  Capitals are lowered before.
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A line that makes up one in so many lines is common; there are at most that many common lines.
COMMON = 1000

_KEY = ["_doc", "_text"]
_LINE = ["_h1", "_h2"]


def _lowered(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def _bucket(features: Column) -> Column:
    return F.transform(features, lambda x: (F.crc32(x) % BUCKETS).cast("short"))


def _pairs(before: Column, after: Column) -> Column:
    return F.zip_with(before, after, lambda a, b: F.concat_ws(" ", a, b))


def _line_key(line: Column) -> list[Column]:
    return [F.xxhash64(line).alias("_h1"), F.hash(line).alias("_h2")]


def _lines(docs: DataFrame) -> DataFrame:
    """Every distinct line with a word: its occurrences ``n``, words and feature buckets."""
    line = F.explode(F.split(_lowered(F.col("text")), "\n")).alias("line")
    distinct = docs.select(line).where(F.col("line").rlike(LETTERS)).groupBy("line").agg(F.count("*").alias("n"))

    def buckets(w: Column) -> Column:
        rest = F.greatest(F.size(w) - 1, F.lit(0))
        return _bucket(F.concat(w, _pairs(F.slice(w, 1, rest), F.slice(w, 2, rest))))

    words = F.regexp_extract_all("line", F.lit(LETTERS), F.lit(0))
    split = bind(words, lambda w: F.struct(F.size(w).alias("n_words"), buckets(w).alias("buckets")))
    return distinct.select(*_line_key(F.col("line")), "n", split.alias("s")).select(*_LINE, "n", "s.*")


def _documents(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: the keys of its lines and the buckets of pairs across lines."""

    def last_word(line: Column) -> Column:
        return F.reverse(F.regexp_substr(F.reverse(line), F.lit(LETTERS)))

    ends = F.transform(
        F.filter(F.split(_lowered(F.col("text")), "\n"), lambda x: x.rlike(LETTERS)),
        lambda x: F.struct(
            *_line_key(x), F.regexp_substr(x, F.lit(LETTERS)).alias("first"), last_word(x).alias("last")
        ),
    )
    rest = F.greatest(F.size("ends") - 1, F.lit(0))
    across = _bucket(_pairs(F.slice(F.col("ends.last"), 1, rest), F.slice(F.col("ends.first"), 2, rest)))
    return docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), ends.alias("ends")).select(
        *_KEY,
        F.transform("ends", lambda e: F.struct(e["_h1"].alias("_h1"), e["_h2"].alias("_h2"))).alias("lines"),
        across.alias("across"),
    )


def _bucket_counts(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """``(bucket, n)``: how often the features of each bucket occur."""
    within = lines.select(F.explode("buckets").alias("bucket"), "n")
    across = documents.select(F.explode("across").alias("bucket"), F.lit(1).cast("long").alias("n"))
    return within.unionByName(across).groupBy("bucket").agg(F.sum("n").alias("n"))


def _gains(corpus: DataFrame, target: DataFrame) -> list[int]:
    """Each bucket's gain in thousandths; there are ``BUCKETS`` of them, whatever the input."""
    s, t = ({r.bucket: r.n for r in counts.collect()} for counts in (corpus, target))
    all_s, all_t = sum(s.values()), sum(t.values())
    return [
        math.floor(
            1000 * math.log((t.get(b, 0) + 1) * (all_s + BUCKETS) / ((s.get(b, 0) + 1) * (all_t + BUCKETS)))
        )
        for b in range(BUCKETS)
    ]


def weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(_doc, _text, n_words, n_features, weight)`` for each distinct id and text of ``docs``.

    ``target`` needs a column ``text``.  ``_text`` is a hash that tells rows with one id apart.
    """
    lines = stored(_lines(docs), "line-features")
    documents = stored(_documents(docs), "document-lines")
    gains = _gains(_bucket_counts(lines, documents), _bucket_counts(_lines(target), _documents_of_target(target)))
    # A constant that the optimizer folds: one array for the whole job, not one for each row.
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")

    def gain(buckets: str) -> Column:
        return F.aggregate(buckets, F.lit(0).cast("long"), lambda total, b: total + F.get(table, b.cast("int")))

    known = lines.select(
        *_LINE, "n", "n_words", F.size("buckets").alias("n_features"), gain("buckets").alias("gain")
    )
    known = stored(known, "line-gains")
    total = known.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * COMMON > total
    found = ["n_words", "n_features", "gain"]
    places = documents.select(*_KEY, F.inline("lines")).join(
        F.broadcast(known.where(common).select(*_LINE, *found)), _LINE, "left"
    )
    parts = (
        places.where("gain IS NOT NULL")
        .unionByName(places.where("gain IS NULL").select(*_KEY, *_LINE).join(known.where(~common).drop("n"), _LINE))
        .select(*_KEY, *found, F.lit(0).alias("copies"))
    )
    own = documents.select(
        *_KEY,
        F.lit(0).alias("n_words"),
        F.size("across").alias("n_features"),
        gain("across").alias("gain"),
        F.lit(1).alias("copies"),
    )
    sums = parts.unionByName(own).groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in (*found, "copies")])
    # Copies of a row add up to multiples of one row's counts.
    return sums.select(
        *_KEY,
        (F.col("n_words") / F.col("copies")).cast("long").alias("n_words"),
        (F.col("n_features") / F.col("copies")).cast("long").alias("n_features"),
        F.when(F.col("n_features") == 0, 0)
        .otherwise(F.expr("(gain - pmod(gain, n_features)) div n_features"))
        .cast("long")
        .alias("weight"),
    )


def _documents_of_target(target: DataFrame) -> DataFrame:
    return _documents(target.select(F.lit(None).cast("long").alias("doc_id"), "text"))


def draw(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """:func:`weights` with ``score`` and ``rank``; ``rank`` is null for documents that are not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_doc").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = stored(weights(docs, target).withColumn("score", F.col("weight") + noise), "importance")
    able = scored.where(F.col("n_words") >= min_words)
    chosen = able.count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_first("_doc"), F.asc("_text")]
    ranked = global_rank(able.select(*_KEY, "score"), order, kind="long").where(F.col("rank") <= chosen)
    ranked = ranked.select(F.col("_doc").alias("_id"), F.col("_text").alias("_hash"), "rank")
    same = F.col("_doc").eqNullSafe(F.col("_id")) & F.col("_text").eqNullSafe(F.col("_hash"))
    return scored.join(ranked, same, "left").drop("_id", "_hash")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that are drawn, columns unchanged; copies of a drawn row come along."""
    drawn = draw(docs, target, percent, min_words, seed).where("rank IS NOT NULL").select(*_KEY)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("_row.text") == F.col("_text"))
    return rows.join(drawn, same, "left_semi").select("_row.*")


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's features, weight and score against the benchmark texts, and its place in the draw."""
    drawn = draw(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return drawn.select(F.col("_doc").alias("doc_id"), "n_features", "weight", "score", "rank")
