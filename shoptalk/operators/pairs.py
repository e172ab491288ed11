"""Unordered pairs of the distinct values in one row's array.

Pairs are formed within a single post's own labels or tags, which the
platform's post length bounds; no pairs are formed across rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_distinct(values: Column) -> Column:
    """Distinct non-null elements in code-point order."""
    return F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))


def unordered_pairs(values: Column) -> Column:
    """``array<struct<a, b>>`` of every pair ``a < b`` of the distinct non-null values."""
    vals = sorted_distinct(values)
    n = F.size(vals)
    idx = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(vals, i + 1, n), lambda b: F.struct(F.element_at(vals, i).alias("a"), b.alias("b"))
            ),
        )
    )
