"""Freshness audits over a catalogue log of table operations.

Each audit returns one row per tracked table with ``stale`` and
``never_built`` and triggers nothing; a caller decides what to rebuild.
Unknown means fresh: a table never built, or a date in no term, is not stale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import age_in_days
from featurelab.operators.temporal import period_lookup


def tracked_frame(spark: SparkSession, names: Sequence[str], col: str = "table_name") -> DataFrame:
    """The distinct tracked names as a one-column frame."""
    uniq = sorted(set(names))
    return spark.createDataFrame([(n,) for n in uniq], f"{col} string")


def last_creates(log: DataFrame) -> DataFrame:
    """Latest ``CREATE TABLE`` time per table name, at any time."""
    return (
        log.where((F.col("action") == "CREATE") & (F.col("object_type") == "TABLE"))
        .groupBy("table_name")
        .agg(F.max("built_at").alias("last_built"))
    )


def stale_by_age(
    tracked: DataFrame, log: DataFrame, as_of: dt.date, max_days: int
) -> DataFrame:
    """Stale when the last build is more than ``max_days`` days before ``as_of``."""
    built = tracked.join(last_creates(log), "table_name", "left")
    age = age_in_days("last_built", as_of)
    return built.select(
        "table_name",
        "last_built",
        age.alias("age_days"),
        F.coalesce(age > F.lit(max_days), F.lit(False)).alias("stale"),
        F.col("last_built").isNull().alias("never_built"),
    )


def stale_by_period(
    tracked: DataFrame, log: DataFrame, calendar: DataFrame, as_of: dt.date
) -> DataFrame:
    """Stale when the term of the last build differs from the term of ``as_of``.

    Terms come from the calendar, both ends included, the earlier period on
    overlap; stale only when both terms are known.
    """
    built = tracked.join(last_creates(log), "table_name", "left")
    built = period_lookup(built, "last_built", calendar, out="build_term")
    built = built.withColumn("__as_of", F.lit(as_of).cast("date"))
    out = period_lookup(built, "__as_of", calendar, out="current_term")
    return out.select(
        "table_name",
        "last_built",
        "build_term",
        "current_term",
        F.coalesce(F.col("build_term") != F.col("current_term"), F.lit(False)).alias("stale"),
        F.col("last_built").isNull().alias("never_built"),
    )


def refresh_plan(
    spark: SparkSession,
    log: DataFrame,
    calendar: DataFrame,
    daily: Sequence[str],
    termly: Sequence[str],
    as_of: dt.date,
    max_days: int,
) -> DataFrame:
    """Which tables need rebuilding: ``daily`` ones by age, ``termly`` ones by term."""
    by_age = stale_by_age(tracked_frame(spark, daily), log, as_of, max_days).select(
        "table_name", F.lit("age").alias("refresh_rule"), "last_built", "stale", "never_built"
    )
    by_term = stale_by_period(tracked_frame(spark, termly), log, calendar, as_of).select(
        "table_name", F.lit("term").alias("refresh_rule"), "last_built", "stale", "never_built"
    )
    return by_age.unionByName(by_term)
