"""Scalar column expressions.

All of these return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal number: digits, optionally a point and more digits.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*cols: ColumnOrName) -> Column:
    """Concatenate columns with no separator; NULL if any part is NULL."""
    return F.concat(*[_col(c) for c in cols])


def nullable_label(value: ColumnOrName, cut: float) -> Column:
    """1 when ``value <= cut``, 0 when above, NULL when the value is unknown."""
    v = _col(value)
    return F.when(v <= F.lit(cut), F.lit(1)).when(v > F.lit(cut), F.lit(0)).cast("int")


def below_flag(value: ColumnOrName, cut: float) -> Column:
    """1 when ``value < cut``, else 0 (also for an unknown value)."""
    return F.when(_col(value) < F.lit(cut), F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_flags(value: ColumnOrName, cuts: dict[str, float]) -> list[Column]:
    """One ``below_flag`` per named cut, aliased to its name."""
    return [below_flag(value, cut).alias(name) for name, cut in cuts.items()]


def parse_decimal_text(text: ColumnOrName, precision: int = 9, scale: int = 4) -> Column:
    """Read a GPA stored as text.

    Surrounding spaces are trimmed; the rest must be digits optionally followed
    by a point and digits.  Such text becomes a decimal rounded half-up to
    ``scale`` places; anything else (``''``, ``N/A``, ``3,60``, ``A-``) is NULL.
    A number too large for the decimal type is NULL as well.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def is_plain_decimal(text: ColumnOrName) -> Column:
    """True when the trimmed text is a plain decimal number (see ``parse_decimal_text``)."""
    return F.trim(_col(text)).rlike(PLAIN_DECIMAL_PATTERN)


def to_numeric(col: ColumnOrName, precision: int = 9, scale: int = 4) -> Column:
    """Cast a numeric column to a fixed decimal; text goes through ``parse_decimal_text``."""
    return parse_decimal_text(col, precision, scale)


def period_suffix(period: ColumnOrName) -> Column:
    """Term code of a ``YYYYTT`` period: characters 5-6 (``10``, ``20``, ``30``)."""
    return F.substring(_col(period).cast("string"), 5, 2)


def period_year2(period: ColumnOrName) -> Column:
    """Characters 3-4 of a period or aid year, after a cast to text."""
    return F.substring(_col(period).cast("string"), 3, 2)


def fallback_value(*levels: ColumnOrName) -> Column:
    """First known value among the levels, in order."""
    return F.coalesce(*[_col(c) for c in levels])


def baseline_gap(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Difference between a value and its baseline as a double; NULL if either is NULL."""
    return _col(value).cast("double") - _col(baseline).cast("double")


def age_in_days(ts: ColumnOrName, as_of) -> Column:
    """Days from the calendar date of ``ts`` to ``as_of`` (a date or date column)."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.datediff(ref, F.to_date(_col(ts)))


def date_stamp(d: ColumnOrName) -> Column:
    """Format a date as ``07_Mar_2019``."""
    return F.date_format(_col(d), "dd_MMM_yyyy")


def split_qualified_name(name: ColumnOrName, part: int) -> Column:
    """Part ``part`` (1 = schema, 2 = table) of a ``schema.table`` name; '' if absent."""
    return F.split_part(_col(name), F.lit("."), F.lit(part))


def all_equal_values(cols: Sequence[ColumnOrName], value) -> Column:
    """AND of ``col == value`` over the columns."""
    out = F.lit(True)
    for c in cols:
        out = out & (_col(c) == F.lit(value))
    return out


def any_above(cols: Iterable[ColumnOrName], limit) -> Column:
    """True when any of the columns exceeds ``limit``."""
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(_col(c) > F.lit(limit), F.lit(False))
    return out
