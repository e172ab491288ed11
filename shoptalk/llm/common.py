"""Expressions and small helpers that the corpus operators share.

A *word* is a run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptalk.session import scratch_path

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def words(text: Column) -> Column:
    """The words of a text; null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


#: Stands for a missing id where a column must not hold nulls: pandas would turn its other ids into floating point.
NO_ID = -(1 << 63)


def filled_id(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def id_again(name: str) -> Column:
    """The id that :func:`filled_id` was given, null included."""
    return F.nullif(F.col(name), F.lit(NO_ID))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's shared folder and read it back.

    Cuts the lineage: what follows survives a lost executor without computing
    the table again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_running_total(
    df: DataFrame, group: str, bucket: str, order: list[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``bucket``, then by ``order``.  A group is summed bucket
    by bucket and the totals of earlier buckets are added, so that a group of
    any size spreads over as many tasks as it has buckets.  ``group`` may be null.
    """
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col(group).alias("_group"),
        F.col(bucket).alias("_bucket"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_group", "_bucket", "_start")
    )
