"""Point-in-time operators: prior-period statistics, as-of joins, period spines
and calendar lookups.

The definitions these implement are pairwise (every row against every earlier
row of its group, every spine cell against every earlier statistic).  Here the
same results come from aggregation followed by running sums or a
last-value-carried-forward window, so the work is linear in the input and each
window partition holds one group's periods, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.operators.latest import latest_per_key

_SIDE = "__side"
_TIME = "__time"
_LEFT = "__left"
_RIGHT = "__right"


def group_support_mean(
    df: DataFrame,
    keys: Sequence[str],
    entity: str,
    value: str,
    count_name: str = "number_of_students",
    mean_name: str = "mean_value",
) -> DataFrame:
    """Exact distinct count of ``entity`` and mean of ``value`` per group.

    The mean is ``sum`` cast to double over the number of known values, NULL
    when no value is known.
    """
    return df.groupBy(*keys).agg(
        F.count_distinct(entity).alias(count_name),
        _mean(F.sum(value), F.count(value)).alias(mean_name),
    )


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def min_support(df: DataFrame, count: str, above: int = 25) -> DataFrame:
    """Keep rows whose ``count`` is strictly above ``above`` (a HAVING filter)."""
    return df.where(F.col(count) > F.lit(above))


def prior_mean(
    df: DataFrame,
    group: str | Sequence[str],
    period: str,
    entity: str,
    value: str,
    count_name: str = "number_of_students",
    mean_name: str = "mean_value",
    above: int | None = None,
) -> DataFrame:
    """Time-ordered target encoding.

    For each (group, period) present in ``df`` (rows with a NULL group column
    dropped): the number of distinct ``entity`` among rows of the group with a
    strictly earlier period, and the mean of ``value`` over those rows (every
    row counts, NULL values skipped, NULL when none is known).  With
    ``above``, only groups whose count exceeds it are kept.  ``group`` may be
    several columns.

    Plan: two partial aggregations (sums per group and period; first period
    per group and entity), a join of the two small results, then running
    totals over ``rowsBetween(unboundedPreceding, -1)`` in a window holding
    one row per period of the group.  Nothing is quadratic and no window
    holds a group's rows, so a group with a third of all rows is one
    partial-aggregation key like any other.
    """
    groups = [group] if isinstance(group, str) else list(group)
    base = df
    for g in groups:
        base = base.where(F.col(g).isNotNull())
    base = base.select(*groups, period, entity, value)
    sums = base.groupBy(*groups, period).agg(
        F.sum(value).alias("__sum"), F.count(value).alias("__n")
    )
    firsts = (
        base.where(F.col(entity).isNotNull())
        .groupBy(*groups, entity)
        .agg(F.min(period).alias(period))
        .groupBy(*groups, period)
        .agg(F.count(F.lit(1)).alias("__new"))
    )
    per_period = sums.join(firsts, [*groups, period], "left")
    w = (
        Window.partitionBy(*groups)
        .orderBy(F.col(period).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = per_period.where(F.col(period).isNotNull()).select(
        period,
        *groups,
        F.coalesce(F.sum("__new").over(w), F.lit(0)).cast("bigint").alias(count_name),
        _mean(F.sum("__sum").over(w), F.sum("__n").over(w)).alias(mean_name),
    )
    if above is not None:
        out = min_support(out, count_name, above)
    return out


def prior_period_pairs(
    left: DataFrame, right: DataFrame, key: str, period: str
) -> DataFrame:
    """Left theta join: each left row with every right row of the same key and
    a strictly earlier period (unmatched left rows kept once).

    This is the pairwise definition behind ``prior_mean`` and grows with the
    square of the group size; use it only to check small inputs.
    """
    lft, rgt = left.alias("l"), right.alias("r")
    cond = (F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col(f"l.{period}") > F.col(f"r.{period}"))
    return lft.join(rgt, cond, "left")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    carry: Sequence[str],
    prefer_last: Sequence[Column] = (),
    matched_time: str | None = None,
) -> DataFrame:
    """Backward as-of join with no age limit.

    Every left row gets the ``carry`` columns of the right row with the same
    keys and the greatest ``right_time`` not after its ``left_time`` (equal
    times match).  The right row is taken as a whole, so a NULL value in the
    newest row is not replaced by an older value.  Left rows without a match
    get NULLs.  Right rows with NULL keys or time are ignored.

    ``prefer_last`` orders right rows that share a time: the row sorting last
    wins (for example ``[F.col("cluster").desc()]`` picks the smallest code).
    ``matched_time`` names an output column holding the matched right time.

    Plan: one union, one shuffle on ``keys``, and ``last(struct, ignorenulls)``
    over a running window; no spine and no inequality join.
    """
    left_cols = left.columns
    right_struct = F.struct(
        *[F.col(c) for c in carry], F.col(right_time).alias("__matched_time")
    )
    tie_cols = [f"__tie{i}" for i in range(len(prefer_last))]
    r = right.where(F.col(right_time).isNotNull())
    for k in keys:
        r = r.where(F.col(k).isNotNull())
    r = r.select(
        *[F.col(k) for k in keys],
        F.col(right_time).alias(_TIME),
        F.lit(0).alias(_SIDE),
        *[c.alias(n) for c, n in zip(prefer_last, tie_cols)],
        F.lit(None).cast(_struct_type(left)).alias(_LEFT),
        right_struct.alias(_RIGHT),
    )
    lrows = left.select(
        *[F.col(k) for k in keys],
        F.col(left_time).alias(_TIME),
        F.lit(1).alias(_SIDE),
        *[F.lit(None).cast(r.schema[n].dataType).alias(n) for n in tie_cols],
        F.struct(*[F.col(c) for c in left_cols]).alias(_LEFT),
        F.lit(None).cast(_struct_type(right.select(right_struct.alias("s")), "s")).alias(_RIGHT),
    )
    both = lrows.unionByName(r, allowMissingColumns=False)
    order = [F.col(_TIME).asc_nulls_first(), F.col(_SIDE).asc()] + [
        F.col(n).asc_nulls_first() for n in tie_cols
    ]
    w = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn("__hit", F.last(_RIGHT, ignorenulls=True).over(w))
    out_cols = [F.col(f"{_LEFT}.{c}").alias(c) for c in left_cols] + [
        F.col(f"__hit.{c}").alias(c) for c in carry
    ]
    if matched_time:
        out_cols.append(F.col("__hit.__matched_time").alias(matched_time))
    return carried.where(F.col(_SIDE) == 1).select(*out_cols)


def _struct_type(df: DataFrame, field: str | None = None):
    from pyspark.sql.types import StructType

    if field is None:
        return StructType(df.schema.fields)
    return df.schema[field].dataType


def mapped_asof_join(
    left: DataFrame,
    mapping: DataFrame,
    right: DataFrame,
    entity: str,
    group: str,
    left_time: str,
    right_time: str,
    carry: Sequence[str],
) -> DataFrame:
    """As-of join through an entity-to-group mapping.

    For each distinct (entity, time) of ``left``: among the right rows of every
    group the entity maps to (repeated mappings count once), the one with the
    greatest ``right_time`` not after the left time; ties between groups go to
    the smallest group code.  Left rows with no mapping or no match are absent;
    the result is keyed by (entity, left_time).

    The as-of step runs on distinct (group, time) points, so a group holding
    most entities contributes one row per period to its window, and the
    result is joined back to the entities by equality.
    """
    pairs = left.select(entity, left_time).distinct()
    m = mapping.select(entity, group).where(F.col(group).isNotNull()).distinct()
    mapped = pairs.join(m, entity, "inner")
    points = mapped.select(group, left_time).distinct()
    looked = asof_join(
        points, right, [group], left_time, right_time, carry, matched_time="__matched"
    ).where(F.col("__matched").isNotNull())
    joined = mapped.join(looked, [group, left_time], "inner")
    best = latest_per_key(
        joined,
        [entity, left_time],
        [F.col("__matched").desc(), F.col(group).asc()],
    )
    return best.select(entity, left_time, group, *carry)


def period_spine(periods: DataFrame, entities: DataFrame) -> DataFrame:
    """Every distinct period paired with every distinct entity.

    The periods side is a calendar (a few terms per year), counted and
    broadcast, so the product is one pass over the entities.
    """
    from featurelab.operators.sizing import broadcast_if_small

    p = broadcast_if_small(periods.distinct())
    return entities.distinct().crossJoin(p)


def period_lookup(
    df: DataFrame,
    date_col,
    calendar: DataFrame,
    out: str = "academic_period",
    period: str = "academic_period",
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Add the calendar period whose [start, end] range contains a date.

    When two periods contain the date the earlier one (in text order) wins;
    a date in no period gets NULL.  ``date_col`` is a column name or
    expression; timestamps are reduced to their calendar date.

    Plan: the distinct dates of ``df`` are matched to calendar rows by an
    equi-join on the year (each calendar row is listed under every year it
    spans) plus the range test, reduced to one period per date, and joined
    back to ``df`` on the date.
    """
    dcol = F.to_date(F.col(date_col) if isinstance(date_col, str) else date_col)
    keyed = df.withColumn("__date", dcol)
    dates = keyed.select("__date").where(F.col("__date").isNotNull()).distinct()
    cal = (
        calendar.where(F.col(start).isNotNull() & F.col(end).isNotNull())
        .select(
            F.col(period).alias("__period"),
            F.col(start).alias("__start"),
            F.col(end).alias("__end"),
            F.explode(F.sequence(F.year(start), F.greatest(F.year(start), F.year(end)))).alias("__year"),
        )
    )
    matches = (
        dates.withColumn("__year", F.year("__date"))
        .join(cal, "__year", "inner")
        .where(F.col("__date").between(F.col("__start"), F.col("__end")))
        .groupBy("__date")
        .agg(F.min("__period").alias(out))
    )
    return keyed.join(matches, "__date", "left").drop("__date")
