"""Top-1 per key and sequence numbers.

``row_number`` over a window followed by ``== 1`` is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards
at most one candidate per key and a hot key does not ship all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a list of sort columns).

    Callers state NULL placement in ``order`` (``desc_nulls_first`` and the
    like); the order must be total for the result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_undated_first(
    df: DataFrame, keys: Sequence[str], time: str, tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Top-1 by descending time where a NULL time ranks above every time."""
    return latest_per_key(df, keys, [F.col(time).desc_nulls_first(), *tie_break])


def latest_dated_per_key(
    df: DataFrame, keys: Sequence[str], time: str, tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Top-1 by descending time where a NULL time loses to any date."""
    return latest_per_key(df, keys, [F.col(time).desc_nulls_last(), *tie_break])


def rows_at_group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the group's maximum; all rows if every value is NULL."""
    w = Window.partitionBy(*keys)
    m = "__group_max"
    return (
        df.withColumn(m, F.max(col).over(w))
        .where(F.col(col).eqNullSafe(F.col(m)))
        .drop(m)
    )


def sequence_number(
    df: DataFrame, keys: Sequence[str], order: str, name: str = "term_number"
) -> DataFrame:
    """Number the rows of each key 1, 2, 3 ... in ascending ``order``, NULL last."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn(name, F.row_number().over(w))
