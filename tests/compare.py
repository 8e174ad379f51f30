"""Helpers to compare a Spark result with DuckDB running a reference SQL text."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from featurelab.sources.tables import SOURCE_TABLES

EXTRA_TABLES = ("application", "school_zip", "zip_census")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*SOURCE_TABLES, *EXTRA_TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, con, sql: str, limit: int = 5):
    """Return (ok, message) comparing the Spark frame with the SQL result as multisets."""
    rel = con.sql(sql)
    dcols = [c.lower() for c in rel.columns]
    scols = [c.lower() for c in spark_df.columns]
    if dcols != scols:
        return False, f"columns differ: spark={scols} duckdb={dcols}"
    a = normalize(spark_rows(spark_df))
    b = normalize(rel.fetchall())
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return False, (
        f"spark rows={sum(a.values())} duckdb rows={sum(b.values())}; "
        f"only in spark: {only_a}; only in duckdb: {only_b}"
    )
