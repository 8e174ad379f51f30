"""Column expressions shared by the operators and jobs."""

from featurelab.functions.columns import (
    age_in_days,
    baseline_gap,
    composite_key,
    date_stamp,
    fallback_value,
    nullable_label,
    parse_decimal_text,
    period_suffix,
    period_year2,
    split_qualified_name,
    threshold_flags,
    to_numeric,
)

__all__ = [
    "age_in_days",
    "baseline_gap",
    "composite_key",
    "date_stamp",
    "fallback_value",
    "nullable_label",
    "parse_decimal_text",
    "period_suffix",
    "period_year2",
    "split_qualified_name",
    "threshold_flags",
    "to_numeric",
]
