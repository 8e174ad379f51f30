"""First-term outcome labels and label reports.

The label table pairs each qualifying profile row with each final
institutional undergraduate grade row of the same person and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import composite_key, nullable_label, threshold_flags
from featurelab.operators.cohorts import cohort_filter
from featurelab.plans.grades import term_gpa_upsert
from featurelab.plans.rules import (
    LABEL_GRADE_RULES,
    LABEL_PROFILE_RULES,
    PROBATION_CUT,
    THRESHOLD_FLAGS,
)
from featurelab.sources.sinks import output_root, write_keyed
from featurelab.sources.tables import SourceTables

LABEL_SCHEMA = "labels"


def label_columns(pairs: DataFrame) -> DataFrame:
    """Label columns from (person_uid, profile_academic_period, puid, gpa) pairs."""
    gpa = F.col("first_term_term_gpa")
    return pairs.select(
        "person_uid",
        "puid",
        "profile_academic_period",
        composite_key("puid", "profile_academic_period").alias("pk1"),
        gpa,
        nullable_label(gpa, PROBATION_CUT).alias("probation_ind"),
        *threshold_flags(gpa, THRESHOLD_FLAGS),
    )


def label_profile_rows(profile: DataFrame) -> DataFrame:
    return cohort_filter(profile, LABEL_PROFILE_RULES)


def label_grade_rows(grades: DataFrame) -> DataFrame:
    return cohort_filter(grades, LABEL_GRADE_RULES).select(
        "person_uid",
        F.col("academic_period").alias("profile_academic_period"),
        F.col("id").alias("puid"),
        F.col("gpa").alias("first_term_term_gpa"),
    )


def outcome_labels(profile: DataFrame, grades: DataFrame) -> DataFrame:
    """Labels: qualifying profile rows joined to qualifying grade rows.

    One row per pair, so repeats on either side multiply; summer periods and
    every admissions population are kept.
    """
    p = label_profile_rows(profile).select("person_uid", "profile_academic_period")
    pairs = p.join(label_grade_rows(grades), ["person_uid", "profile_academic_period"], "inner")
    return label_columns(pairs)


def outcome_labels_current(profile: DataFrame, grades: DataFrame) -> DataFrame:
    """Labels from the current version of each grade row (see ``term_gpa_upsert``)."""
    return outcome_labels(profile, term_gpa_upsert(grades))


def ungraded_cohort_rows(profile: DataFrame, grades: DataFrame) -> DataFrame:
    """Qualifying profile rows that no qualifying grade row matches (a NULL gpa matches)."""
    p = label_profile_rows(profile)
    g = label_grade_rows(grades).select("person_uid", "profile_academic_period")
    return p.join(g, ["person_uid", "profile_academic_period"], "left_anti").select(
        "person_uid", "profile_academic_period", "profile_admissions_population"
    )


def label_summary_by_period(labels: DataFrame) -> DataFrame:
    """Rows, students, graded rows, mean GPA, probation and below-3 rates per period."""
    gpa = F.col("first_term_term_gpa")
    return labels.groupBy("profile_academic_period").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_distinct("person_uid").alias("students"),
        F.count(gpa).alias("graded_rows"),
        F.when(F.count(gpa) > 0, F.sum(gpa).cast("double") / F.count(gpa)).alias("mean_gpa"),
        F.when(
            F.count("probation_ind") > 0,
            F.sum("probation_ind").cast("double") / F.count("probation_ind"),
        ).alias("probation_rate"),
        (F.sum("gpa_3_ind").cast("double") / F.count(F.lit(1))).alias("below_3_rate"),
    )


def approx_gpa_quartiles(labels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate GPA quartiles per entry period (Greenwald-Khanna sketches).

    ``percentile_approx`` returns a value of the group with rank error at most
    ``1 / accuracy`` of the group size; the sketches merge map-side.
    """
    g = labels.where(F.col("first_term_term_gpa").isNotNull())
    q = F.percentile_approx(
        F.col("first_term_term_gpa").cast("double"), [0.25, 0.5, 0.75], accuracy
    )
    return (
        g.groupBy("profile_academic_period")
        .agg(F.count(F.lit(1)).alias("graded_rows"), q.alias("__q"))
        .select(
            "profile_academic_period",
            "graded_rows",
            F.col("__q")[0].alias("q25"),
            F.col("__q")[1].alias("q50"),
            F.col("__q")[2].alias("q75"),
        )
    )


# ---------------------------------------------------------------- runners


def run_outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    """Replace the label table, stored grouped by person, and return it."""
    t = SourceTables(spark, root)
    labels = outcome_labels(t.student_profile, t.term_gpa)
    path = write_keyed(labels, output_root(spark), LABEL_SCHEMA, "outcome_labels", "person_uid")
    return spark.read.parquet(path)


def run_outcome_labels_current(spark: SparkSession, root: str) -> DataFrame:
    """Replace the current-version label table and return it."""
    t = SourceTables(spark, root)
    labels = outcome_labels_current(t.student_profile, t.term_gpa)
    path = write_keyed(
        labels, output_root(spark), LABEL_SCHEMA, "outcome_labels_current", "person_uid"
    )
    return spark.read.parquet(path)


def run_ungraded_cohort_rows(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return ungraded_cohort_rows(t.student_profile, t.term_gpa)


def run_label_summary_by_period(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return label_summary_by_period(outcome_labels(t.student_profile, t.term_gpa))


def run_approx_gpa_quartiles(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return approx_gpa_quartiles(outcome_labels(t.student_profile, t.term_gpa))


__all__ = [
    "approx_gpa_quartiles",
    "label_summary_by_period",
    "outcome_labels",
    "outcome_labels_current",
    "ungraded_cohort_rows",
]
