"""Core-subject GPA feature: the best CORE transcript GPA at the person's latest school."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import parse_decimal_text
from featurelab.operators.latest import latest_per_key
from featurelab.plans.rules import CORE_SUBJECT, HIGH_SCHOOL_TYPE
from featurelab.sources.sinks import output_root, write_keyed
from featurelab.sources.tables import SourceTables


def core_school_choice(education: DataFrame) -> DataFrame:
    """The school whose transcript supplies each person's core GPA.

    Among the person's high-school rows with the latest known graduation date
    (or all rows when no date is known), the greatest code, where a NULL code
    ranks above every code.  Unknown-school codes count like any other.
    """
    hs = education.where(F.col("institution_type") == F.lit(HIGH_SCHOOL_TYPE))
    top = latest_per_key(
        hs.select("person_uid", "institution", "secondary_school_grad_date"),
        ["person_uid"],
        [
            F.col("secondary_school_grad_date").desc_nulls_last(),
            F.col("institution").desc_nulls_first(),
        ],
    )
    return top.select("person_uid", "institution")


def core_gpa_feature(education: DataFrame, subjects: DataFrame) -> DataFrame:
    """Highest parsed CORE GPA at the chosen school; persons with no CORE row there are absent.

    Transcript rows are reduced to one row per (person, school) before the
    join, so the join moves one row per transcript instead of one per subject.
    """
    choice = core_school_choice(education).where(F.col("institution").isNotNull())
    core = (
        subjects.where(F.col("subject") == F.lit(CORE_SUBJECT))
        .where(F.col("institution").isNotNull())
        .groupBy("person_uid", "institution")
        .agg(F.max(parse_decimal_text("gpa")).alias("hs_core_gpa"))
    )
    return choice.join(core, ["person_uid", "institution"], "inner").select(
        "person_uid", "hs_core_gpa"
    )


def run_core_school_choice(spark: SparkSession, root: str) -> DataFrame:
    return core_school_choice(SourceTables(spark, root).previous_education)


def run_core_gpa_feature(spark: SparkSession, root: str) -> DataFrame:
    """Replace the core GPA feature table, grouped by person, and return it."""
    t = SourceTables(spark, root)
    feats = core_gpa_feature(t.previous_education, t.school_subject)
    path = write_keyed(feats, output_root(spark), "features", "core_gpa_feature", "person_uid")
    return spark.read.parquet(path)
