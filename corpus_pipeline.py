"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the one
before it kept and returns those that it keeps, with the columns of
``documents``; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptalk.llm import line_dedup, mixing, packing, quality, simhash
from shoptalk.llm.common import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that repeat earlier ones; ``n_chars`` follows the text."""
    cut = line_dedup.dedup_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target shares; documents taken twice appear twice."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mixed documents into sequences; each holds its texts in order."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", dedup_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data set folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    name, last = STAGES[-1]
    return stored(last(spark, docs, folder), name.replace(" ", "-"))
