"""Row filters: cohort rules, excluded codes and excluded terms."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import period_suffix


def rule_condition(rules: Mapping[str, object]) -> Column:
    """AND of exact tests: a scalar means ``==``, a list or tuple means ``IN``.

    Comparisons are exact, so case and spaces matter; a NULL test result
    drops the row in a filter.  Plain comparisons let Parquet scans skip row
    groups by their statistics.
    """
    cond = None
    for col, want in rules.items():
        if isinstance(want, (list, tuple, set, frozenset)):
            test = F.col(col).isin(list(want))
        else:
            test = F.col(col) == F.lit(want)
        cond = test if cond is None else cond & test
    return F.lit(True) if cond is None else cond


def cohort_filter(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    """Keep rows passing every rule (see ``rule_condition``)."""
    return df.where(rule_condition(rules))


def exclude_codes(df: DataFrame, col: str, codes: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` is one of ``codes``; NULL is dropped too."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(codes)))


def exclude_terms(df: DataFrame, period: str, suffixes: Sequence[str]) -> DataFrame:
    """Drop rows whose period suffix (characters 5-6) is in ``suffixes``."""
    return df.where(~period_suffix(period).isin(list(suffixes)))


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    """Keep rows that have a value in ``col``."""
    return df.where(F.col(col).isNotNull())
