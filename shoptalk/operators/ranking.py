"""Counting, ranking and top-k operators.

Top-k reports sort with ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by one merge of at most ``k`` rows per partition
(``TakeOrderedAndProject``), never a full sort.  Ranks are numbered after the
cut, over at most ``k`` rows.  Per-group top-k uses ``row_number`` with a
``rank <= k`` filter, which Spark pre-filters on the map side before the
shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key, of: str | Column | None = None, name: str = "count") -> DataFrame:
    """Rows per group, or the non-null values of ``of`` per group.

    ``key`` may be a column name or an aliased expression.  A null key is a
    group of its own.  Aggregation is partial on the map side, so a dominant
    key costs one row per partition in the shuffle.
    """
    agg = F.count(F.lit(1)) if of is None else F.count(of)
    return df.groupBy(key).agg(agg.alias(name))


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def numbered(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Number the rows 1, 2, ... in ``order``; meant for small results."""
    order = _order(order)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_groups(counts: DataFrame, key: str, k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` largest groups: count descending, then key ascending, nulls first."""
    order = [F.desc(count_col), F.asc_nulls_first(key)]
    top = counts.orderBy(*order).limit(k)
    return numbered(top, order).select("rank", key, count_col)


def top_rows(df: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """The ``k`` largest rows by ``by`` with nulls last, unaggregated: repeats stay."""
    order = [F.desc_nulls_last(by), F.asc_nulls_first(key)]
    top = df.orderBy(*order).limit(k)
    return numbered(top, order).select("rank", key, by)


def sort_by_key(df: DataFrame, key: str, ascending: bool = True, name: str = "position") -> DataFrame:
    """Full sort on ``key`` with a 1-based position; ascending puts null first.

    Used on reports whose key space is small and bounded (minutes of the day,
    years), so the numbering runs over an already aggregated result.
    """
    order = [F.asc_nulls_first(key)] if ascending else [F.desc_nulls_last(key)]
    cols = [name] + [c for c in df.columns]
    return numbered(df, order, name).select(*cols).orderBy(name)


def top_per_group(
    df: DataFrame, group, order, k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def share_of_total(
    report: DataFrame, count_col: str = "count", name: str = "pct", decimals: int = 1
) -> DataFrame:
    """Each row's percentage of the report total, rounded half to even.

    The total is a window over the whole report, so this is for finished,
    small reports (at most a few hundred rows).
    """
    total = F.sum(count_col).over(Window.partitionBy())
    pct = F.bround(F.try_divide(F.col(count_col) * F.lit(100.0), total), decimals)
    return report.withColumn(name, pct.cast("double"))


def last_per_key(report: DataFrame, key: str, order: str, value: str = "count") -> DataFrame:
    """One row per key: the value of its last row in ``order`` and its first position.

    A null key is one key.  This is how a report collapses into a key-to-value
    view when keys repeat.
    """
    out = report.groupBy(key).agg(
        F.min(order).alias(f"first_{order}"), F.max_by(value, order).alias(value)
    )
    return out.select(f"first_{order}", key, value).orderBy(f"first_{order}")


def rank_band(report: DataFrame, first: int, last: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``first`` to ``last`` inclusive, in rank order."""
    return report.where(F.col(rank_col).between(first, last)).orderBy(rank_col)


def global_rank(df: DataFrame, order, name: str = "rank", kind: str = "int") -> DataFrame:
    """Number every row 1, 2, ... in ``order`` without gathering the rows in one task.

    The rows are range-partitioned and sorted, checkpointed so the partition
    boundaries stay fixed, then each row's number is its position within its
    partition plus the row count of the partitions before it.  Only the
    per-partition counts (one row per partition) are combined in one place.
    ``kind`` is the number's type; take ``long`` for over two billion rows.
    """
    order = _order(order)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"),
    )
    position = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + position + 1).cast(kind))
        .drop("_part", "_seq", "_before")
    )
