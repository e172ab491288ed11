"""Run a query's reference SQL in DuckDB over the same Parquet tables and compare."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("tweets", "keyword_rules", "post_annotations", "tweet_lines")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        # Engines hand a DATE back as a date or as a midnight timestamp.
        return pd.Timestamp(v)
    return v


def rows(df: pd.DataFrame, ordered: bool):
    out = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return out if ordered else sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.collect()
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    a = [tuple(_norm(v) for v in r) for r in got]
    a = a if ordered else sorted(a, key=repr)
    b = rows(expected, ordered)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
