"""Raw posts stored as JSON lines, one post object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptalk import schema as S


def read_posts(spark: SparkSession, path: str, declared=S.POST_JSON) -> DataFrame:
    """Read JSON-lines posts whatever the file extension.

    Permissive mode keeps a malformed line as a row of nulls, so counts over
    all rows still see it.  ``declared=None`` infers the schema, at the cost of
    an extra scan of the whole input.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if declared is not None:
        reader = reader.schema(declared)
    return reader.json(path)
