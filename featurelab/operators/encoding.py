"""Categorical indicators.

``indicator_counts`` computes every indicator of a pivot in one grouped
aggregation with conditional counts, instead of one pivot per column joined
back together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_columns(
    df: DataFrame,
    index: Sequence[str],
    col: str,
    value: Column | str,
    names: Mapping[str, str],
    how: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """One column per listed category of ``col``: ``how`` of ``value`` over the rows of that category.

    ``names`` maps each category, compared exactly, to its column's name.  As
    the categories are given, Spark does not scan for them, and all columns come
    from one grouped pass.  A category that a group lacks is NULL; groups with
    none of the categories are absent.
    """
    value = F.col(value) if isinstance(value, str) else value
    known = df.where(F.col(col).isin(*names)).select(*index, F.col(col).alias("__category"), value.alias("__value"))
    return known.groupBy(*index).agg(*[how(F.when(F.col("__category") == c, F.col("__value"))).alias(n) for c, n in names.items()])


def indicator_counts(
    df: DataFrame,
    index: str,
    spec: Mapping[str, tuple[str, str]],
    distinct_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Count, per ``index``, the distinct rows holding each exact value.

    ``spec`` maps an output name to ``(column, value)``.  Rows are first made
    distinct over ``index`` and ``distinct_cols`` (default: the spec's
    columns), so exact repeats count once and several distinct combinations
    count several times.  A listed value absent from the data is a column of
    zeros.

    Plan: the rows are hash-partitioned once on ``index``; the distinct and the
    grouped aggregation both reuse that partitioning, so there is one shuffle.
    """
    cols = list(distinct_cols) if distinct_cols is not None else sorted({c for c, _ in spec.values()})
    dedup = df.select(index, *cols).repartition(index).distinct()
    aggs = [
        F.count_if(F.coalesce(F.col(c) == F.lit(v), F.lit(False))).cast("bigint").alias(name)
        for name, (c, v) in spec.items()
    ]
    return dedup.groupBy(index).agg(*aggs)
