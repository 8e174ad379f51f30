"""School baselines as they could be known on the first day of each row's own term.

The plain model input takes one baseline for each person, from every grade on
record today.  Grades load late and get corrected, and a person can have rows in
several terms.  Here each row gets the baseline that scoring would have seen: from
grades loaded before its own term started.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import baseline_gap
from featurelab.plans.labels import outcome_labels
from featurelab.plans.model_input import DEFAULT_AS_OF, DEFAULT_SCHEMA, SOURCE_GROUPS, assemble_model_input
from featurelab.plans.rules import MIN_PRIOR_STUDENTS
from featurelab.plans.school_history import (
    GROUP,
    LEVEL,
    PERIOD,
    SchoolHistory,
    first_term_history,
    level_columns,
    level_history,
    level_mapping,
    newest_of_groups,
    person_pairs,
    with_fallback,
)
from featurelab.sources.sinks import output_root, write_snapshot
from featurelab.sources.tables import SourceTables

MODEL = "first_term_gpa_point_in_time"


def sums_by_first_start(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum and number of GPAs, and new persons, per group, entry period and ``known_from``.

    ``known_from`` is the first term start after the grade was loaded.  Grades
    loaded after the last one are left out.  ``history`` has each person in one
    entry period.  The calendar has a few terms a year, so its dates are held in the plan.
    """
    starts = sorted({row.start_date for row in calendar.select("start_date").distinct().collect() if row.start_date})
    later = reduce(lambda found, day: found.when(F.col("activity_date") < F.lit(day), F.lit(day)), starts, F.when(F.lit(False), F.lit(None).cast("date")))
    rows = level_history(history.withColumn("known_from", later).where("known_from is not null"), carry=["known_from"])
    keys = [LEVEL, GROUP, PERIOD]
    # A person is new with the first of their rows; the others add grades only.
    number = F.row_number().over(Window.partitionBy(*keys, "person_uid").orderBy("known_from"))
    return rows.withColumn("number", number).groupBy(*keys, "known_from").agg(
        F.sum("first_term_gpa").alias("total"), F.count("first_term_gpa").alias("known"), F.count_if(F.col("number") == 1).alias("persons")
    )


def prior_means_at_start(points: DataFrame, sums: DataFrame, above: int = MIN_PRIOR_STUDENTS) -> DataFrame:
    """For each (level, group, academic_period, start_date) point, the group's newest prior mean on that day.

    Only sums known by then count.  All steps read sums per group and term, so a
    group's size in students doesn't matter.
    """
    point = [LEVEL, GROUP, "academic_period"]
    seen = (
        points.join(sums, [LEVEL, GROUP])
        .where((F.col("known_from") <= F.col("start_date")) & (F.col(PERIOD) <= F.col("academic_period")))
        .groupBy(*point, PERIOD)
        .agg(*[F.sum(c).alias(c) for c in ("total", "known", "persons")])
    )
    earlier = Window.partitionBy(*point).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    total, known, persons = [F.sum(c).over(earlier) for c in ("total", "known", "persons")]
    means = seen.select(
        *point,
        F.col(PERIOD).alias("__matched"),
        persons.alias("number_of_students"),
        F.when(known > 0, total.cast("double") / known.cast("double")).alias("mean_gpa"),
    ).where(F.col("number_of_students") > above)
    newest = F.max_by(F.struct("__matched", "number_of_students", "mean_gpa"), "__matched").alias("newest")
    return means.groupBy(*point).agg(newest).select(*point, "newest.*")


def school_features_at_start(rows: DataFrame, job: SchoolHistory) -> DataFrame:
    """For each distinct person and period of ``rows``, the school history features known when the period started.

    Persons without a known high school are absent.  A school missing from the
    school list or a period missing from the calendar gives no baseline.
    """
    t = job.t
    persons = rows.select("person_uid", PERIOD).distinct().join(job.latest.select("person_uid", "institution", "hs_gpa"), "person_uid")
    pairs = person_pairs(persons, t.academic_calendar, t.institution)
    mapped = level_mapping(pairs, t.school_cluster, t.institution)
    points = mapped.select(LEVEL, GROUP, "academic_period").distinct().join(t.academic_calendar.select("academic_period", "start_date"), "academic_period")
    history = first_term_history(job.latest, t.term_gpa, t.school_cluster, carry=["activity_date"])
    looked = prior_means_at_start(points, sums_by_first_start(history, t.academic_calendar))
    values = with_fallback(level_columns(pairs, newest_of_groups(mapped, looked))).withColumnRenamed("academic_period", PERIOD)
    return persons.join(values, ["institution", PERIOD], "left").select(
        "person_uid",
        PERIOD,
        "institution",
        "hs_inst_gpa",
        "num_students_for_inst_gpa",
        baseline_gap("hs_gpa", "hs_inst_gpa").alias("hs_gpa_vs_hs_inst_gpa_diff"),
    )


def with_features_at_start(base: DataFrame, job: SchoolHistory) -> DataFrame:
    """``base``, rows of persons and periods, with the model input's features as known when each period started."""
    built = {spec.name: spec.build(job.t) for spec in SOURCE_GROUPS["XYZ"] if spec.name not in ("outcome_labels", "school_history_features")}
    built["outcome_labels"] = base
    built["school_history_features"] = school_features_at_start(base, job).withColumnRenamed(PERIOD, "academic_period")
    return assemble_model_input(built, ["XYZ"])


def run_point_in_time_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Write the model input with baselines of each row's own term as a dated snapshot, and return it."""
    t = SourceTables(spark, root)
    rows = with_features_at_start(outcome_labels(t.student_profile, t.term_gpa), SchoolHistory(t))
    return spark.read.parquet(write_snapshot(rows, output_root(spark), DEFAULT_SCHEMA, MODEL, ["XYZ"], DEFAULT_AS_OF))
