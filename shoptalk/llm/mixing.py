"""Mix document sources to target weights with a low-discrepancy schedule.

Every source gets a target number of words.  The mix is a row of slots, each
one block of equally many words.  Slot ``i`` maps the golden-ratio point
``frac(i * 0.618...)`` through the cumulative targets to a source, so that any
stretch of the mix holds the sources in about their proportions.  A source's
documents are shuffled, laid end to end and cut into blocks, and its slots take
the blocks in turn, starting over when they run out.  A source whose target is
only a few blocks gets some slots all the same, and smaller blocks in them.  The slots
stay with the documents: read in their order, every stretch of the mix has about
the target shares.

Null texts have no words.  Documents without words are never taken.  A null
source is a source of its own and comes last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptalk.llm.common import WORD, read, stored, with_running_total

GOLDEN = 0.6180339887498949
#: Each source is shuffled into at least this many parts, which tasks sum up separately.
PARTS = 256
ROWS_PER_PART = 20_000
#: Every source gets about this many slots at least; any stretch of the schedule that long meets it.
LEAST_SLOTS = 4
#: With fewer slots than this, a source's blocks are sized so that its slots add up to its target.
MANY_SLOTS = 200


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words dealt out by weight.

    Sources in code point order, null last, take the weights in turn.  No target
    exceeds ``most`` times its source; what is above is dealt out again by weight.
    A source is full when its limit per weight lies below the common level, so
    one pass over the sources in that order finds the level.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight",
            F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights)),
        )
        .withColumn("limit", F.col("source_size") * F.lit(most))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn(
        "level", (F.sum("source_size").over(everything) * F.lit(share) - full_before) / weight_left
    )
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level"))))
    return levels.withColumn("level", open_level.over(everything)["level"]).select(
        "source",
        "source_size",
        F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``(slot, source, rank)``: the source of each slot, and which of its slots it is."""
    spark = targets.sparkSession
    # Sources are filed under the cells of the unit interval that they overlap,
    # so that a slot is compared with the few sources of its own cell.
    cells = 4096
    order = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("target").over(Window.partitionBy())
    spans = (
        targets.where("target > 0")
        .select("source", (F.sum("target").over(order) / total).alias("high"), (F.col("target") / total).alias("part"))
        .withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("high", F.when(F.lead("high").over(Window.orderBy(F.asc_nulls_last("source"))).isNull(), 1.0).otherwise(F.col("high")))
    )
    filed = spans.select(
        "source",
        "low",
        "high",
        F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))).alias("cell"),
    )
    points = spark.range(slots).select(
        F.col("id").alias("slot"), F.pmod(F.col("id") * F.lit(GOLDEN), F.lit(1.0)).alias("point")
    )
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * cells))
        .join(filed, "cell")
        .where("point >= low and point < high")
        .select("slot", "source", F.floor(F.col("slot") / max(slots // PARTS, 1)).alias("_part"))
    )
    return with_running_total(placed, "source", "_part", ["slot"], F.lit(1).cast("long"), "rank").drop("_part")


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, block_words: int = 2048
) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id, text_hash, source, size, source_size, target, taken,
    slots``: ``taken`` words, and the slot at which each pass over the source that
    takes some of them begins.  Blocks hold
    ``block_words`` words, fewer where sources are small, so that each source
    gets some hundred blocks where the number of documents allows it.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = stored(source_targets(sized, weights, share), "mix-targets")
    rows = sized.count()
    nowhere = F.array().cast("array<long>")
    total, least = targets.agg(F.sum("target"), F.min(F.when(F.col("target") > 0, F.col("target")))).first()
    if not total:
        return _with_targets(sized, targets).withColumns({"taken": F.lit(0).cast("long"), "slots": nowhere})
    block = int(max(total / (4 * rows), min(block_words, least / 200), 1))

    parts = max(PARTS, rows // ROWS_PER_PART)
    mixed = F.xxhash64("doc_id", "text_hash", F.lit(7))
    shuffled = sized.withColumns({"_mixed": mixed, "_part": F.pmod(mixed, F.lit(parts))})
    laid = with_running_total(
        shuffled, "source", "_part", ["_mixed", "doc_id", "text_hash", "size"], F.col("size"), "offset"
    ).drop("_part", "_mixed")
    laid = stored(_with_targets(laid, targets), "mix-laid")

    widths = targets.where("target > 0").select("source", F.greatest("target", F.lit(float(LEAST_SLOTS * block))).alias("target"))
    width = widths.agg(F.sum("target")).first()[0]
    slots = stored(schedule(widths, round(width / block)), "mix-slots")
    own = F.when(F.col("target") < MANY_SLOTS * block, F.col("target") / F.col("n")).otherwise(F.lit(float(block)))
    blocks = _with_targets(slots.groupBy("source").agg(F.count("*").alias("n")), targets).select("source", own.alias("block"))

    # Block ``r`` goes from word ``r * block`` to the next block, in whole words; the small amount absorbs rounding errors.
    tiny = 1e-6
    begin = F.col("offset") + F.col("pass") * F.col("source_size")
    block_start = F.floor(F.col("rank") * F.col("block") + tiny)
    block_end = F.floor((F.col("rank") + 1) * F.col("block") + tiny)
    first_rank, last_rank = (F.ceil((F.col(c) - tiny) / F.col("block")) - 1 for c in ("first_end", "end"))
    pieces = (
        _with_targets(laid.where("size > 0").select("source", "offset", "size", "source_size"), blocks)
        .withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumns({"begin": begin, "first_end": begin + 1, "end": begin + F.col("size")})
        .withColumn("rank", F.explode(F.sequence(first_rank, last_rank)))
        .withColumn("words", F.least("end", block_end) - F.greatest("begin", block_start))
        .where("words > 0")
    )
    taken = (
        pieces.alias("p")
        .join(slots.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.rank") == F.col("s.rank")))
        .groupBy(F.col("p.source").alias("_source"), F.col("p.offset").alias("_offset"))
        .agg(
            F.sum("words").alias("taken"),
            F.array_compact(F.array(*[F.min(F.when(F.col("pass") == n, F.col("slot"))) for n in (0, 1)])).alias("slots"),
        )
    )
    match = F.col("source").eqNullSafe(F.col("_source")) & (F.col("offset") == F.col("_offset")) & (F.col("size") > 0)
    return laid.join(taken, match, "left").select(
        "doc_id",
        "text_hash",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("slots", nowhere).alias("slots"),
    )


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    named = targets.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, slot: str | None = None
) -> DataFrame:
    """``docs`` as the mix takes them: one row for each pass that takes words of a document.

    Columns are unchanged; ``slot`` names one to add, whose order is that of the mix.
    The document at which a source's share ends is kept whole.
    """
    plan = mix(docs, weights, share).select(
        F.col("doc_id").alias("_doc"),
        F.col("text_hash").alias("_hash"),
        F.col("source").alias("_from"),
        F.explode("slots").alias("_slot"),
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col("doc_id").alias("_id"),
        F.xxhash64("text").alias("_text_hash"),
        F.col("source").alias("_source"),
    )
    # One of several identical rows stands for all of them.
    first = F.row_number().over(Window.partitionBy("_id", "_text_hash", "_source").orderBy(F.lit(0))) == 1
    same = (
        F.col("_id").eqNullSafe(F.col("_doc"))
        & (F.col("_text_hash") == F.col("_hash"))
        & F.col("_source").eqNullSafe(F.col("_from"))
    )
    taken = rows.withColumn("_first", first).where("_first").join(plan, same)
    return taken.select("_row.*", *([F.col("_slot").alias(slot)] if slot else []))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, target and words taken for every document."""
    return mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
