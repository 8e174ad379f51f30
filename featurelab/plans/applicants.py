"""Features of applicants who never enrolled, in the columns of the model input.

A model trained on the model input can score them before they enter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import baseline_gap
from featurelab.plans.core_gpa import core_gpa_feature
from featurelab.plans.demographics import demographic_features
from featurelab.plans.school_history import PERIOD, SchoolHistory, baseline_values, known_high_schools, newest_school, person_pairs, with_fallback
from featurelab.sources.sinks import output_root, write_keyed
from featurelab.sources.tables import SourceTables

ENTRY_PERIOD = "202710"


def applicant_model_input(job: SchoolHistory, entry_period: str = ENTRY_PERIOD) -> DataFrame:
    """One row per person with education records but no student profile, as if entering in ``entry_period``.

    The school baseline is looked up for that period, once per school.  What an
    applicant has no record of is NULL.
    """
    t = job.t
    applicants = t.previous_education.select("person_uid").distinct().join(t.student_profile, "person_uid", "left_anti")
    schools = newest_school(known_high_schools(t.previous_education).join(applicants, "person_uid", "left_semi"))
    schools = schools.select("person_uid", "institution", "hs_gpa", F.lit(entry_period).alias(PERIOD))
    pairs = person_pairs(schools, t.academic_calendar, t.institution)
    baselines = with_fallback(baseline_values(pairs, job.history, t.school_cluster, t.institution)).drop("academic_period")
    demographics = demographic_features(t.person_detail)
    return (
        applicants.join(schools.drop(PERIOD), "person_uid", "left")
        .join(baselines, "institution", "left")
        .join(demographics, "person_uid", "left")
        .join(core_gpa_feature(t.previous_education, t.school_subject), "person_uid", "left")
        .select(
            "person_uid",
            F.lit(entry_period).alias(PERIOD),
            *[c for c in demographics.columns if c != "person_uid"],
            "institution",
            "hs_inst_gpa",
            "num_students_for_inst_gpa",
            baseline_gap("hs_gpa", "hs_inst_gpa").alias("hs_gpa_vs_hs_inst_gpa_diff"),
            "hs_core_gpa",
        )
    )


def run_applicant_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Replace the applicant feature table, grouped by person, and return it."""
    out = applicant_model_input(SchoolHistory(SourceTables(spark, root)))
    return spark.read.parquet(write_keyed(out, output_root(spark), "features", "applicant_model_input", "person_uid"))
