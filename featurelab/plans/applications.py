"""What is known of an applicant's high school on the day that the term applied for starts.

Two feature tables, each with one row per applicant: the share of earlier
applicants from the school who were admitted, and the income around the school.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.plans.school_history import FEATURE_SCHEMA, PERIOD, known_high_schools, newest_school
from featurelab.sources.sinks import output_root, write_keyed
from featurelab.sources.tables import SourceTables


def applicant_schools(t: SourceTables) -> DataFrame:
    """Each applicant with a known high school: the newest one, and the latest period applied for."""
    schools = newest_school(known_high_schools(t.previous_education)).select("person_uid", "institution")
    latest = t.get("application").groupBy("person_uid").agg(F.max("academic_period").alias(PERIOD))
    return latest.join(schools, "person_uid")


def hs_admit_rate(t: SourceTables) -> DataFrame:
    """Per applicant, how many earlier applications from their school were decided, and the share admitted.

    A person's rows for one period are one application: admitted if any row says
    so, else denied if any does, else undecided.  Earlier means for a period before
    the applicant's own; without decided ones the share is NULL.  The running
    sums go over one row per school and period, however many apply.
    """
    applicants = applicant_schools(t)
    decided = t.get("application").groupBy("person_uid", "academic_period").agg(
        F.max(F.when(F.col("decision") == "A", 1).when(F.col("decision") == "D", 0)).alias("admitted")
    )
    per_period = (
        decided.join(applicants.select("person_uid", "institution"), "person_uid")
        .groupBy("institution", F.col("academic_period").alias(PERIOD))
        .agg(F.count("admitted").alias("decided"), F.sum("admitted").alias("admitted"))
    )
    earlier = Window.partitionBy("institution").orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("decided").over(earlier), F.lit(0))
    rates = per_period.select(
        "institution",
        PERIOD,
        total.alias("hs_decided_applications"),
        F.when(total > 0, F.sum("admitted").over(earlier) / total).alias("hs_admit_rate"),
    )
    joined = applicants.join(rates, ["institution", PERIOD], "left")
    return joined.select("person_uid", PERIOD, "hs_decided_applications", "hs_admit_rate")


def five_digit_zip(text: str) -> Column:
    """A postal code without its extension and with its leading zeros; NULL for anything else."""
    code = F.substring_index(F.trim(text), "-", 1)
    return F.when(code.rlike(r"^[0-9]{1,5}\z"), F.lpad(code, 5, "0"))


def published_income(text: str) -> Column:
    """An income such as ``61,234`` or the open-ended ``250,000+`` as a number; NULL if it isn't known."""
    digits = F.regexp_replace(F.replace(F.col(text), F.lit(","), F.lit("")), r"[+-]\z", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


def zip_income(t: SourceTables) -> DataFrame:
    """Per applicant, the median income around their school by the newest survey released before the term starts.

    Of a school's several codes the smallest counts.  Incomes are looked up once
    for each school and period, and are NULL where any step finds nothing.
    """
    applicants = applicant_schools(t)
    codes = t.get("school_zip").groupBy("institution").agg(F.min(five_digit_zip("zip_code")).alias("zip_code"))
    starts = t.academic_calendar.select(F.col("academic_period").alias(PERIOD), "start_date")
    surveys = t.get("zip_census").select("zip_code", "survey_year", "released_on", published_income("median_income").alias("income"))
    places = applicants.select("institution", PERIOD).distinct().join(codes, "institution").join(starts, PERIOD)
    found = (
        places.join(surveys.where("income is not null"), "zip_code")
        .where("released_on < start_date")
        .groupBy("institution", PERIOD)
        .agg(F.max(F.struct("survey_year", "income")).alias("newest"))
    )
    return applicants.join(found, ["institution", PERIOD], "left").select(
        "person_uid", PERIOD, F.col("newest.income").alias("hs_zip_income"), F.col("newest.survey_year").alias("hs_zip_survey_year")
    )


def run_hs_admit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Replace the table of admission rates, grouped by person, and return it."""
    rates = hs_admit_rate(SourceTables(spark, root))
    return spark.read.parquet(write_keyed(rates, output_root(spark), FEATURE_SCHEMA, "hs_admit_rate", "person_uid"))


def run_zip_income(spark: SparkSession, root: str) -> DataFrame:
    """Replace the table of incomes, grouped by person, and return it."""
    incomes = zip_income(SourceTables(spark, root))
    return spark.read.parquet(write_keyed(incomes, output_root(spark), FEATURE_SCHEMA, "zip_income", "person_uid"))
