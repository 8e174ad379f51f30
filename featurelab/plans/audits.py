"""Audits: table freshness, calendar and schema checks, data-quality reports,
and the refresh run that rebuilds stale feature tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import is_plain_decimal, period_suffix
from featurelab.operators.freshness import refresh_plan, stale_by_age, stale_by_period, tracked_frame
from featurelab.operators.sizing import broadcast_if_small, group_rare_repeats
from featurelab.operators.temporal import period_lookup
from featurelab.plans.model_input import DAILY_TABLES, TERMLY_TABLES
from featurelab.sources.sinks import output_root, replace_table, write_keyed
from featurelab.sources.tables import EXPECTED_SCHEMAS, SOURCE_TABLES, SourceTables, scan_table

DEFAULT_AS_OF = dt.date(2027, 1, 6)
DEFAULT_MAX_DAYS = 7


# ---------------------------------------------------------------- calendar


def date_to_term(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """The calendar period containing the date of each logged operation."""
    return period_lookup(log, "built_at", calendar).select(
        "table_name", "action", "object_type", "built_at", "academic_period"
    )


def expected_next_period(period) -> F.Column:
    """The period that should follow: YYYY10 -> YYYY20 -> YYYY30 -> (YYYY+1)10."""
    year = F.substring(period, 1, 4)
    suffix = period_suffix(period)
    return (
        F.when(suffix == "10", F.concat(year, F.lit("20")))
        .when(suffix == "20", F.concat(year, F.lit("30")))
        .when(
            suffix == "30",
            F.concat(F.lpad((year.try_cast("int") + 1).cast("string"), 4, "0"), F.lit("10")),
        )
    )


def calendar_check(calendar: DataFrame) -> DataFrame:
    """Next period, days to it, overlaps and sequence gaps for each calendar row.

    The calendar holds a few rows per year, so one ordered window over it is
    a single small task.
    """
    w = Window.orderBy(F.col("academic_period").asc())
    nxt = calendar.select(
        "academic_period",
        "end_date",
        F.lead("academic_period").over(w).alias("next_period"),
        F.lead("start_date").over(w).alias("__next_start"),
    )
    days = F.datediff(F.col("__next_start"), F.col("end_date"))
    has_next = F.col("next_period").isNotNull()
    return nxt.select(
        "academic_period",
        "next_period",
        F.when(has_next, days).alias("days_to_next"),
        F.when(has_next, days <= 0).alias("overlaps"),
        F.when(
            has_next,
            F.coalesce(
                F.col("next_period") != expected_next_period(F.col("academic_period")), F.lit(True)
            ),
        ).alias("sequence_gap"),
    )


# ---------------------------------------------------------------- quality


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and extra copies of one table."""
    per_row = group_rare_repeats(df, *df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_counts(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_rows(name: str, df: DataFrame) -> list[tuple]:
    """(table, column, expected type, found type) rows from table metadata."""
    expected = dict(EXPECTED_SCHEMAS[name])
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(name, c, t, found.get(c)) for c, t in EXPECTED_SCHEMAS[name]]
    rows += [(name, c, None, t) for c, t in found.items() if c not in expected]
    return rows


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """For each expected column of the ten sources: present with the expected type?"""
    meta, counts = [], []
    for name in SOURCE_TABLES:
        df = scan_table(spark, root, name)
        meta += schema_rows(name, df)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    checks = spark.createDataFrame(
        meta, "table_name string, column_name string, expected_type string, found_type string"
    )
    n = counts[0]
    for c in counts[1:]:
        n = n.unionByName(c)
    return checks.join(n, "table_name", "left").select(
        "table_name",
        "column_name",
        "expected_type",
        "found_type",
        F.coalesce(F.col("expected_type") == F.col("found_type"), F.lit(False)).alias("ok"),
        "row_count",
    )


class SchemaMismatch(RuntimeError):
    """An expected source column is missing or has another type."""


def check_source_schemas(spark: SparkSession, root: str) -> None:
    """Stop when an expected column is missing or mistyped (metadata only, no scan)."""
    bad = [
        r
        for name in SOURCE_TABLES
        for r in schema_rows(name, scan_table(spark, root, name))
        if r[2] is not None and r[2] != r[3]
    ]
    if bad:
        raise SchemaMismatch(f"source columns missing or mistyped: {bad}")


def gpa_text_quarantine(education: DataFrame, subjects: DataFrame) -> DataFrame:
    """GPA texts that are not plain decimal numbers, exactly as stored."""
    e = education.where(F.col("school_gpa").isNotNull() & ~is_plain_decimal("school_gpa")).select(
        F.lit("previous_education").alias("source_table"),
        "person_uid",
        "institution",
        F.lit(None).cast("string").alias("subject"),
        F.col("school_gpa").alias("gpa_text"),
    )
    s = subjects.where(F.col("gpa").isNotNull() & ~is_plain_decimal("gpa")).select(
        F.lit("school_subject").alias("source_table"),
        "person_uid",
        "institution",
        "subject",
        F.col("gpa").alias("gpa_text"),
    )
    return e.unionByName(s)


def orphan_school_codes(
    education: DataFrame, subjects: DataFrame, institution: DataFrame
) -> DataFrame:
    """Codes used in education or transcript rows but absent from the school list."""
    known = broadcast_if_small(institution.select("institution").distinct())
    uses = (
        education.select("institution", "person_uid", F.lit(1).alias("__e"), F.lit(0).alias("__s"))
        .unionByName(
            subjects.select("institution", "person_uid", F.lit(0).alias("__e"), F.lit(1).alias("__s"))
        )
        .where(F.col("institution").isNotNull())
        .join(known, "institution", "left_anti")
    )
    return uses.groupBy("institution").agg(
        F.sum("__e").cast("bigint").alias("education_rows"),
        F.sum("__s").cast("bigint").alias("subject_rows"),
        F.count_distinct("person_uid").alias("persons"),
    )


def multi_cluster_schools(clusters: DataFrame) -> DataFrame:
    """Schools mapped to two or more distinct clusters."""
    agg = clusters.groupBy("institution").agg(
        F.count_distinct("cluster").alias("cluster_count"),
        F.array_sort(F.collect_set("cluster")).alias("clusters"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.where(F.col("cluster_count") >= 2)


# ---------------------------------------------------------------- refresh run


def _rebuilders() -> dict[str, Callable[[SourceTables], DataFrame]]:
    from featurelab.plans.core_gpa import core_gpa_feature
    from featurelab.plans.demographics import demographic_features
    from featurelab.plans.labels import outcome_labels
    from featurelab.plans.school_history import SchoolHistory, entering_cohort

    return {
        "feat_labels.first_term_labels": lambda t: outcome_labels(t.student_profile, t.term_gpa),
        "feat_demo.high_school": lambda t: SchoolHistory(t).latest,
        "feat_demo.hs_inst_gpa": lambda t: SchoolHistory(t).features(),
        "feat_demo.hs_core_gpa": lambda t: core_gpa_feature(t.previous_education, t.school_subject),
        "feat_demo.person_feats": lambda t: demographic_features(t.person_detail),
        "feat_demo.profile_feats": lambda t: entering_cohort(t.student_profile),
        "feat_aid.aid_year_level": lambda t: t.fin_aid_year,
    }


def feature_refresh_run(
    spark: SparkSession,
    root: str,
    out_root: str,
    daily: Sequence[str],
    termly: Sequence[str],
    as_of: dt.date,
    max_days: int,
) -> DataFrame:
    """Rebuild every tracked table that the refresh plan marks stale.

    The plan has one row per tracked name, so collecting it is bounded by the
    tracked list.  Tables built outside this library are reported, not rebuilt.
    """
    t = SourceTables(spark, root)
    plan = refresh_plan(spark, t.build_log, t.academic_calendar, daily, termly, as_of, max_days)
    rows = plan.collect()
    builders = _rebuilders()
    report = []
    for r in rows:
        name = r["table_name"]
        rebuilt, path = False, None
        if r["stale"] and name in builders:
            schema, _, table = name.partition(".")
            df = builders[name](t)
            if "person_uid" in df.columns:
                path = write_keyed(df, out_root, schema, table, "person_uid")
            else:
                path = replace_table(df, out_root, schema, table)
            rebuilt = True
        report.append(
            (name, r["refresh_rule"], r["last_built"], r["stale"], r["never_built"],
             name in builders, rebuilt, path)
        )
    return spark.createDataFrame(
        report,
        "table_name string, refresh_rule string, last_built timestamp_ntz, stale boolean, "
        "never_built boolean, buildable boolean, rebuilt boolean, output_path string",
    )


# ---------------------------------------------------------------- runners


def run_refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return refresh_plan(
        spark, t.build_log, t.academic_calendar, DAILY_TABLES, TERMLY_TABLES,
        DEFAULT_AS_OF, DEFAULT_MAX_DAYS,
    )


def run_stale_by_age(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return stale_by_age(tracked_frame(spark, DAILY_TABLES), t.build_log, DEFAULT_AS_OF, DEFAULT_MAX_DAYS)


def run_stale_by_period(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return stale_by_period(
        tracked_frame(spark, (*DAILY_TABLES, *TERMLY_TABLES)), t.build_log, t.academic_calendar, DEFAULT_AS_OF
    )


def run_feature_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    return feature_refresh_run(
        spark, root, output_root(spark), DAILY_TABLES, TERMLY_TABLES, DEFAULT_AS_OF, DEFAULT_MAX_DAYS
    )


def run_date_to_term(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return date_to_term(t.build_log, t.academic_calendar)


def run_calendar_check(spark: SparkSession, root: str) -> DataFrame:
    return calendar_check(SourceTables(spark, root).academic_calendar)


def run_duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return duplicate_row_report({n: t.get(n) for n in SOURCE_TABLES})


def run_source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    return source_schema_check(spark, root)


def run_gpa_text_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined GPA texts to their own table and return them."""
    t = SourceTables(spark, root)
    out = gpa_text_quarantine(t.previous_education, t.school_subject)
    return spark.read.parquet(replace_table(out, output_root(spark), "quality", "gpa_text_quarantine"))


def run_orphan_school_codes(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return orphan_school_codes(t.previous_education, t.school_subject, t.institution)


def run_multi_cluster_schools(spark: SparkSession, root: str) -> DataFrame:
    return multi_cluster_schools(SourceTables(spark, root).school_cluster)
