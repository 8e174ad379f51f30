"""Demographic indicator features and demographic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import any_above
from featurelab.operators.encoding import indicator_counts
from featurelab.plans.labels import outcome_labels
from featurelab.plans.rules import DEMOGRAPHIC_INDICATORS
from featurelab.sources.sinks import output_root, write_keyed
from featurelab.sources.tables import SourceTables

DEMOGRAPHIC_COLUMNS = ("citizenship_ind", "gender", "reporting_ethnicity_code")


def demographic_features(person_detail: DataFrame) -> DataFrame:
    """Per person, how many distinct (citizenship, gender, ethnicity) combinations
    carry each listed code; matching is exact and counts can exceed 1."""
    return indicator_counts(
        person_detail, "person_uid", DEMOGRAPHIC_INDICATORS, distinct_cols=DEMOGRAPHIC_COLUMNS
    ).select("person_uid", *DEMOGRAPHIC_INDICATORS)


def demographic_changes(person_detail: DataFrame) -> DataFrame:
    """Persons with two or more distinct combinations (NULL counts as a value)."""
    per_combo = person_detail.groupBy("person_uid", *DEMOGRAPHIC_COLUMNS).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    return (
        per_combo.groupBy("person_uid")
        .agg(F.count(F.lit(1)).alias("combinations"), F.sum("__rows").alias("row_count"))
        .where(F.col("combinations") >= 2)
    )


def cohort_demographics(labels: DataFrame, demographics: DataFrame) -> DataFrame:
    """Demographic make-up of each entry period's labelled rows."""
    d = demographics.withColumn("__found", F.lit(1))
    j = labels.select("person_uid", "profile_academic_period").join(d, "person_uid", "left")
    return j.groupBy("profile_academic_period").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count("__found").alias("with_demographics"),
        F.count_if(F.coalesce(F.col("gender_f") > 0, F.lit(False))).alias("female"),
        F.count_if(F.coalesce(F.col("gender_m") > 0, F.lit(False))).alias("male"),
        F.count_if(F.coalesce(F.col("citizenship_ind_n") > 0, F.lit(False))).alias("non_citizen"),
        F.count_if(any_above(list(DEMOGRAPHIC_INDICATORS), 1)).alias("multi_valued"),
    )


def run_demographic_features(spark: SparkSession, root: str) -> DataFrame:
    """Replace the demographic feature table, grouped by person, and return it."""
    feats = demographic_features(SourceTables(spark, root).person_detail)
    path = write_keyed(feats, output_root(spark), "features", "demographic_features", "person_uid")
    return spark.read.parquet(path)


def run_demographic_changes(spark: SparkSession, root: str) -> DataFrame:
    return demographic_changes(SourceTables(spark, root).person_detail)


def run_cohort_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return cohort_demographics(
        outcome_labels(t.student_profile, t.term_gpa), demographic_features(t.person_detail)
    )
