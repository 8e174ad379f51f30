"""A course-level model input: one row per person, entry period and course taken before entry.

Feature tables may be keyed by any of person, period and course.  Each is joined
by the keys that it has, after a check that it doesn't repeat them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import parse_decimal_text
from featurelab.operators.assembly import KEY_CANDIDATES, FeatureTable, assemble_features, join_keys
from featurelab.operators.sizing import group_rare_repeats
from featurelab.plans.labels import outcome_labels
from featurelab.plans.model_input import DEFAULT_AS_OF, DEFAULT_SCHEMA, BuildStopped
from featurelab.sources.sinks import output_root, replace_table, write_snapshot
from featurelab.sources.tables import SourceTables

MODEL = "course_gpa"
#: The base names its period after the profile it comes from.
KEY_ALIAS = {"academic_period": "profile_academic_period"}
SHORT_NAMES = {"person_uid": "person", "academic_period": "period", "course_identification": "course"}


def course_grades(labels: DataFrame, subjects: DataFrame) -> DataFrame:
    """Sum and number of known GPAs per labelled person, entry period and transcript subject."""
    entries = labels.select("person_uid", F.col("profile_academic_period").alias("academic_period")).distinct()
    subjects = subjects.withColumnRenamed("subject", "course_identification")
    courses = group_rare_repeats(subjects, "person_uid", "course_identification", within="person_uid").agg(
        F.sum(parse_decimal_text("gpa")).alias("total"), F.count(parse_decimal_text("gpa")).alias("known")
    )
    return entries.join(courses, "person_uid")


def mean_grades(grades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The mean known GPA per value of ``keys``, in a column named after them; NULL if none is known."""
    total, known = F.sum("total"), F.sum("known")
    name = "_".join(["mean", *[SHORT_NAMES[k] for k in keys]])
    grouped = group_rare_repeats(grades, *keys, within="person_uid") if "person_uid" in keys else grades.groupBy(*keys)
    return grouped.agg(F.when(known > 0, total.cast("double") / known).alias(name))


def own_key_check(tables: Sequence[FeatureTable]) -> DataFrame:
    """Per feature table: the keys it has, its rows, and how many of its key values are repeated.

    Raises if a table has none of the keys.
    """
    parts = []
    for t in tables:
        keys = join_keys(t.frame)
        if not keys:
            raise ValueError(f"feature table {t.name} has none of the keys {list(KEY_CANDIDATES)}")
        counts = t.frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count_if(F.col("n") > 1).alias("repeated_keys")).select(
                F.lit(t.name).alias("table_name"), F.lit(",".join(keys)).alias("keys"), "row_count", "repeated_keys"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def build_keyed_input(
    base: DataFrame, tables: Sequence[FeatureTable], out_root: str, model: str, group: str, as_of: dt.date, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Join feature tables of any key combination onto ``base`` and write the dated snapshot.

    Stops before anything is joined if a table repeats its own keys, as that would multiply rows.
    """
    bad = [r["table_name"] for r in own_key_check(tables).where("repeated_keys > 0").collect()]
    if bad:
        raise BuildStopped(f"feature tables that repeat their own keys: {bad}")
    joined = assemble_features(base, tables, key_alias=KEY_ALIAS)
    return base.sparkSession.read.parquet(write_snapshot(joined, out_root, schema, model, [group], as_of))


def course_model_input(spark: SparkSession, tables: SourceTables, out_root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean course GPAs over every combination of person, period and course, on one row per all three.

    The transcripts are summed up once; all coarser means add up those sums.
    """
    grades = course_grades(outcome_labels(tables.student_profile, tables.term_gpa), tables.school_subject)
    grades = spark.read.parquet(replace_table(grades, out_root, "features", "course_grades"))
    features = []
    for n in range(1, len(KEY_CANDIDATES) + 1):
        for keys in combinations(KEY_CANDIDATES, n):
            means = mean_grades(grades, keys)
            features.append(FeatureTable(means.columns[-1], means))
    base = grades.select("person_uid", F.col("academic_period").alias("profile_academic_period"), "course_identification")
    return build_keyed_input(base, features, out_root, MODEL, "COURSE", as_of)


def run_course_model_input(spark: SparkSession, root: str) -> DataFrame:
    return course_model_input(spark, SourceTables(spark, root), output_root(spark))
