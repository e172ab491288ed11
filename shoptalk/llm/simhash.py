"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` differing bits are linked, and linked
fingerprints form components.  Candidates come from the pigeonring principle:
cut the 64 bits into ``segments`` segments on a ring.  If two fingerprints
differ in at most ``t`` bits, then from some segment on, every chain of ``l``
consecutive segments differs in at most ``l * t / segments`` bits.  Chains
whose budget is below one bit must be equal, so they serve as join keys; the
longer chains prune candidates before the full comparison.

A join key shared by many different fingerprints is not expanded into pairs.
Two fingerprints differ in at most two bits exactly when some value differs
from both in at most one, so each such fingerprint is filed under itself and
its 64 one-bit neighbours, and all that share a file are linked through it.  A
file holds at most 65 fingerprints.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptalk.llm.common import read, stored
from shoptalk.operators.graph import connected_components

SEED = 42
#: Rows of hashes that are unpacked into bits at a time; a byte can count 255.
_ROWS = 255


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of the hashes."""
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _ROWS * 256):
        part = hashes[start : start + _ROWS * 256]
        full = np.zeros(-(-len(part) // _ROWS) * _ROWS, dtype=np.uint64)
        full[: len(part)] = part
        bits = np.unpackbits(full.view(np.uint8), bitorder="little").reshape(-1, _ROWS, 64)
        counts += np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    chosen = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(chosen.view(np.int64)[0])


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash over word shingles, repeats included, as a signed 64-bit integer."""
    # bytes.lower and bytes.split touch ASCII letters and ASCII white space only.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    last = max(len(found) - shingle + 1, 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter(
        (digest(join(found[i : i + shingle]), SEED) for i in range(last)), dtype=np.uint64, count=last
    )
    return _majority(hashes)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _chain_masks(segments: int, length: int) -> list[int]:
    """For each start on the ring, the bits of ``length`` consecutive segments."""
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(segments)]
    return [
        _signed(reduce(int.__or__, (masks[(i + j) % segments] for j in range(length))))
        for i in range(segments)
    ]


def link_fingerprints(
    prints: DataFrame, max_bits: int = 2, segments: int = 5, pair_limit: int = 32
) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct ``fp`` within ``max_bits`` bits.

    Join keys with up to ``pair_limit`` fingerprints are compared pair by pair.
    Larger ones are linked through one-bit neighbours, which is exact for
    ``max_bits`` of 2.
    """
    if max_bits != 2:
        raise ValueError("links through one-bit neighbours hold for max_bits = 2")
    equal = max(n for n in range(1, segments) if n * max_bits < segments)
    chains = F.array(
        *[
            F.struct(F.lit(i).alias("chain"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key"))
            for i, mask in enumerate(_chain_masks(segments, equal))
        ]
    )
    keys = prints.select("fp", F.inline(chains))
    shared = keys.groupBy("chain", "key").agg(F.count("*").alias("n")).where("n > 1")
    keys = stored(keys.join(shared, ["chain", "key"]), "simhash-keys")

    few = keys.where(F.col("n") <= pair_limit)
    pairs = few.alias("a").join(few.alias("b"), ["chain", "key"]).where("a.fp < b.fp")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    for length in range(equal + 1, segments):
        masks = F.array(*[F.lit(m) for m in _chain_masks(segments, length)])
        within = F.bit_count(differing.bitwiseAND(F.get(masks, F.col("chain"))))
        pairs = pairs.where(within <= length * max_bits // segments)
    pairs = pairs.where(F.bit_count(differing) <= max_bits)
    links = pairs.select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))

    many = keys.where(F.col("n") > pair_limit).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    filed = many.select("fp", F.explode(F.transform(flips, lambda x: F.col("fp").bitwiseXOR(x))).alias("file"))
    through = filed.withColumn("dst", F.min("fp").over(Window.partitionBy("file")))
    return links.unionByName(
        through.where("fp != dst").select(F.col("fp").alias("src"), "dst")
    ).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, text_hash, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document's own included.  ``text_hash`` tells rows with one id apart.
    """
    rows = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("fp")),
        "simhash",
    )
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(prints, max_bits)).select(
        F.col("node").alias("fp"), "component"
    )
    placed = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(placed.select("fp", "component").join(smallest, "component").drop("component"), "fp")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each component: the one with the smallest id; columns unchanged.

    Of several rows with that id, the one with the smallest text hash stays, and
    of identical rows one.  Components without any id keep a row in the same way.
    """
    found = near_duplicates(docs, shingle, max_bits)
    winner = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("_fp")).agg(
        F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("text_hash"))).alias("_hash")
    )
    winner = winner.select(F.col("component_id").alias("_id"), "_hash")
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col("doc_id").alias("_doc"),
        F.xxhash64("text").alias("_text_hash"),
    )
    kept = row.join(winner, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    copies = Window.partitionBy("_doc", "_text_hash").orderBy(F.lit(0))
    return kept.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").select("_row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
