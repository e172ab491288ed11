"""Looking back along ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row just before in the same group, null for the first.

    Rows are ordered by ``bucket``, then by ``order``.  Each bucket is ordered on
    its own and takes over the last value of the one before, so a dominant group
    spreads over as many tasks as it has buckets.  ``group`` and ``value`` hold no nulls.
    """
    last = df.groupBy(group, bucket).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.select(
        group, bucket, F.lag("_last").over(Window.partitionBy(group).orderBy(bucket)).alias("_carried")
    )
    within = Window.partitionBy(group, bucket).orderBy(*order)
    return (
        df.join(carried, [group, bucket])
        .withColumn(name, F.coalesce(F.lag(value).over(within), "_carried"))
        .drop("_carried")
    )
