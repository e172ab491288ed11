"""Pack documents into training sequences of several permitted lengths.

Documents are dealt to tasks at random and packed there, longest first.  Each
piece goes into the open sequence that it fills best.  Where none has room, a
new sequence opens at the length that costs least for the words it can still
get.  At the end every sequence shrinks to the shortest permitted length that
holds its contents.  Each task packs its pieces once for every range of lengths
that sequences may open at, so that short pieces also get to share long
sequences, and keeps the cheapest outcome.

Texts longer than the longest length are cut into full pieces and a rest.  Null
texts and texts without words need no room and get no row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.llm.common import SPACE, WORD, filled_id, id_again, read, stored

#: Permitted sequence lengths in words, and what a sequence of each costs.
LENGTHS: Mapping[int, float] = {512: 512, 1024: 1024, 2048: 2048, 4096: 4096, 8192: 8192}
PIECES_PER_TASK = 250_000


def best_fit(sizes: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of each size, its place in the bin, and the length of each bin.

    ``sizes`` are in descending order and at most the longest length.
    """
    lengths = sorted(costs)
    best = None
    for least, most in combinations(range(len(lengths) + 1), 2):
        if len(sizes) and lengths[most - 1] < sizes[0]:
            continue
        packed = _pack(sizes.tolist(), {n: costs[n] for n in lengths[least:most]})
        used = np.bincount(packed[0], packed[1][1], len(packed[2])).astype(np.int64) if len(sizes) else np.zeros(0, np.int64)
        final = np.array(lengths)[np.searchsorted(lengths, used)]
        total = sum(costs[int(n)] for n in final)
        if best is None or total < best[0]:
            best = (total, packed[0], packed[1][0], final)
    return best[1:]


def _pack(sizes: list[int], costs: Mapping[int, float]):
    """Best fit with open bins filed by their room; bit ``r`` of ``rooms`` is set if a bin has room ``r``."""
    lengths = sorted(costs)
    by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms, left = 0, sum(sizes)
    bins, places, opened = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    for i, size in enumerate(sizes):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: (costs[n] / min(n, left), n))
            own = len(opened)
            opened.append(room)
        bins[i], places[i] = own, opened[own] - room
        left -= size
        room -= size
        if room:
            by_room[room].append(own)
            rooms |= 1 << room
    return bins, (places, np.array(sizes, np.float64)), opened


def pack(sized: DataFrame, costs: Mapping[int, float] = LENGTHS) -> DataFrame:
    """Place documents of ``(doc_id, size)`` in sequences.

    Returns one row per piece: ``doc_id``, ``start`` (its first word in the
    document), ``size``, ``sequence`` (unique id), ``place`` (its first word in the
    sequence) and ``length`` of the sequence.
    """
    longest = max(costs)
    starts = F.sequence(F.lit(0).cast("long"), F.col("size").cast("long") - 1, F.lit(longest).cast("long"))
    pieces = sized.where("size > 0").select("doc_id", "size", F.explode(starts).alias("start"))
    pieces = stored(
        pieces.select(filled_id("doc_id").alias("doc_id"), "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).cast("long").alias("size")),
        "pack-pieces",
    )
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        own = list(batches)
        if not own:
            return
        rows = pd.concat(own, ignore_index=True)
        bins, places, lengths = best_fit(rows["size"].to_numpy(), costs)
        # Task number and bin number make an id that no other task gives.
        rows["sequence"] = (np.int64(TaskContext.get().partitionId()) << 32) + bins
        rows["place"], rows["length"] = places, lengths[bins]
        yield rows

    dealt = pieces.repartition(tasks).sortWithinPartitions(F.desc("size"), "doc_id", "start")
    packed = dealt.mapInPandas(run, "doc_id long, start long, size long, sequence long, place long, length int")
    return packed.withColumn("doc_id", id_again("doc_id"))


def pack_documents(docs: DataFrame, costs: Mapping[int, float] = LENGTHS) -> DataFrame:
    """:func:`pack` with sizes in words of ``text``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size")
    return pack(docs.select("doc_id", size), costs)


def packed_sequences(docs: DataFrame, costs: Mapping[int, float] = LENGTHS) -> DataFrame:
    """The training sequences themselves: one row each, with its documents' texts in order.

    Returns ``sequence``, ``length``, ``n_words`` and ``pieces``: an array of ``doc_id``, ``copy``, ``start``,
    ``size`` and ``text``.  Every row of ``docs`` gets its own ``copy`` number, so that rows of one
    document stay apart.  The texts of a row's pieces, joined in order of ``start``, are its text.
    """
    longest = max(costs)
    # A word takes the white space before it along, and the last one also that at the end.
    words = F.regexp_extract_all("text", F.lit(rf"{SPACE}*{WORD}(?:{SPACE}+\z)?"), F.lit(0))
    size = F.regexp_count("text", F.lit(WORD))
    rows = docs.select("doc_id", "text", size.alias("words")).where("words > 0")
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    starts = F.sequence(F.lit(0), F.col("words") - 1, F.lit(longest))
    cut = F.transform(
        starts, lambda i: F.struct(i.cast("long").alias("start"), F.array_join(F.slice(words, i + 1, longest), "").alias("text"))
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), "text"))
    pieces = rows.select("doc_id", "copy", "words", F.inline(F.when(F.col("words") > longest, cut).otherwise(whole)))
    pieces = pieces.withColumn("size", F.least(F.col("words") - F.col("start"), F.lit(longest)).cast("long"))
    pieces = stored(pieces.drop("words").withColumn("piece", F.monotonically_increasing_id()), "text-pieces")
    placed = pack(pieces.select(F.col("piece").alias("doc_id"), "size"), costs)
    placed = placed.select(F.col("doc_id").alias("piece"), "sequence", "place", "length")
    piece = F.struct("place", "doc_id", "copy", "start", "size", "text")
    return (
        pieces.join(placed, "piece")
        .groupBy("sequence", "length")
        .agg(F.sum("size").alias("n_words"), F.array_sort(F.collect_list(piece)).alias("pieces"))
        .withColumn("pieces", F.transform("pieces", lambda p: p.dropFields("place")))
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the packed sequences."""
    return pack_documents(read(spark, folder, "documents"))
