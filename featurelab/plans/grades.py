"""Grade-row versions and grade audits over ``term_gpa``.

``term_gpa`` is an append-only load log: a grade key can appear several
times when a grade is changed or a load is repeated.  The current state keeps
the newest version of each key.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelab.operators.cohorts import cohort_filter, exclude_terms
from featurelab.operators.latest import latest_per_key
from featurelab.operators.sizing import broadcast_if_small
from featurelab.plans.rules import GRADE_KEY, INSTITUTIONAL_TERM_END, SUMMER_SUFFIXES
from featurelab.sources.sinks import output_root
from featurelab.sources.tables import SourceTables
from featurelab.streaming.changelog import BATCH, ChangeLog

#: Steps in which the grade rows are merged, of equal spans of load dates.
LOADS = 4

TERM_GPA_COLUMNS = (
    "person_uid",
    "id",
    "academic_period",
    "gpa",
    "gpa_type",
    "freeze_event",
    "academic_study_value",
    "activity_date",
)

def version_order() -> list:
    """Version order of a grade key: newest load, then the greatest gpa (NULL
    lowest), then the smallest student number (NULL last)."""
    return [
        F.col("activity_date").desc_nulls_last(),
        F.col("gpa").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]


def term_gpa_upsert(grades: DataFrame) -> DataFrame:
    """Current state: one row per grade key, its newest version."""
    return latest_per_key(grades.select(*TERM_GPA_COLUMNS), list(GRADE_KEY), version_order())


def merge_loads(spark: SparkSession, grades: DataFrame, path: str, loads: int = LOADS) -> DataFrame:
    """The current-state table under ``path`` after merging ``grades`` into it, in ``loads`` steps by load date.

    Each step adds its own newest version per key to the table's change log, so
    a step costs what it loads.  Newer versions replace a key's row, new keys
    are inserted, and an older row changes nothing; so merging a load again
    leaves the table as it is.  The last step writes the merged table.
    """
    table = ChangeLog(spark, path)
    day = F.to_date("activity_date")
    first, last = grades.agg(F.min(day), F.max(day)).first()
    begun = table.versions()
    step = begun[-1] + 1 if begun else 0
    bounds = [first + (last - first + dt.timedelta(days=1)) * k / loads for k in range(loads + 1)] if first else []
    for low, high in zip(bounds, bounds[1:], strict=False):
        within = (F.col("activity_date") >= F.lit(low)) & (F.col("activity_date") < F.lit(high))
        # Rows without a date rank below all others, so they come with the first load.
        load = grades.where(within | F.col("activity_date").isNull() if low == first else within)
        table.write(term_gpa_upsert(load), step, key="person_uid")
        step += 1
    if not step:
        return term_gpa_upsert(grades)
    table.compact_reduced(term_gpa_upsert, step - 1, key="person_uid")
    return table.read_changes().drop(BATCH)


def grade_change_log(grades: DataFrame) -> DataFrame:
    """Grade keys holding at least two distinct non-NULL gpas, with first and last versions."""
    first = F.min(F.struct("activity_date", F.col("gpa").isNull().alias("n"), "gpa"))
    last = F.max(F.struct("activity_date", F.col("gpa").isNotNull().alias("n"), "gpa"))
    agg = grades.groupBy(*GRADE_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("gpa").alias("distinct_gpas"),
        first.alias("__first"),
        last.alias("__last"),
        F.min("activity_date").alias("first_activity"),
        F.max("activity_date").alias("last_activity"),
    )
    return agg.where(F.col("distinct_gpas") >= 2).select(
        *GRADE_KEY,
        "row_count",
        "distinct_gpas",
        F.col("__first.gpa").alias("first_gpa"),
        F.col("__last.gpa").alias("last_gpa"),
        "first_activity",
        "last_activity",
    )


def late_grade_rows(grades: DataFrame, calendar: DataFrame, days: int = 30) -> DataFrame:
    """Term-end rows loaded more than ``days`` days after their period ended."""
    cal = broadcast_if_small(
        calendar.select("academic_period", "end_date").where(F.col("academic_period").isNotNull())
    )
    late = F.datediff(F.to_date("activity_date"), F.col("end_date"))
    return (
        grades.where(F.col("freeze_event") == "TERM_END")
        .join(cal, "academic_period", "inner")
        .select(
            "person_uid",
            "academic_period",
            "gpa_type",
            "gpa",
            "activity_date",
            late.alias("days_late"),
        )
        .where(F.col("days_late") > F.lit(days))
    )


def term_sequence(grades: DataFrame) -> DataFrame:
    """Number each person's institutional term-end periods 1, 2, 3 in time order.

    ``dense_rank`` over the raw rows equals 1 plus the number of distinct
    earlier periods; the distinct that follows reuses the window's
    partitioning, so the whole query shuffles once.
    """
    rows = exclude_terms(cohort_filter(grades, INSTITUTIONAL_TERM_END), "academic_period", SUMMER_SUFFIXES)
    w = Window.partitionBy("person_uid").orderBy(F.col("academic_period").asc_nulls_last())
    return (
        rows.select("person_uid", "academic_period")
        .withColumn("term_number", F.dense_rank().over(w))
        .distinct()
    )


def term_gpa_completeness(grades: DataFrame) -> DataFrame:
    """Per period: persons, census rows, term-end rows, graded term-end rows and share."""
    te = F.col("freeze_event") == "TERM_END"
    graded = F.count_if(te & F.col("gpa").isNotNull())
    return grades.groupBy("academic_period").agg(
        F.count_distinct("person_uid").alias("persons"),
        F.count_if(F.col("freeze_event") == "CENSUS").alias("census_rows"),
        F.count_if(te).alias("term_end_rows"),
        graded.alias("graded_term_end_rows"),
        F.when(F.count_if(te) > 0, graded.cast("double") / F.count_if(te)).alias("graded_share"),
    )


def person_id_conflicts(grades: DataFrame) -> DataFrame:
    """Persons whose grade rows carry two or more distinct student numbers."""
    agg = grades.groupBy("person_uid").agg(
        F.count_distinct("id").alias("id_count"),
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
    )
    return agg.where(F.col("id_count") >= 2)


# ---------------------------------------------------------------- runners


def run_term_gpa_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the grade rows, load by load, into the current-state table, and return it."""
    return merge_loads(spark, SourceTables(spark, root).term_gpa, f"{output_root(spark)}/grades/term_gpa_current-{uuid.uuid4().hex}")


def run_grade_change_log(spark: SparkSession, root: str) -> DataFrame:
    return grade_change_log(SourceTables(spark, root).term_gpa)


def run_late_grade_rows(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return late_grade_rows(t.term_gpa, t.academic_calendar)


def run_term_sequence(spark: SparkSession, root: str) -> DataFrame:
    return term_sequence(SourceTables(spark, root).term_gpa)


def run_term_gpa_completeness(spark: SparkSession, root: str) -> DataFrame:
    return term_gpa_completeness(SourceTables(spark, root).term_gpa)


def run_person_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return person_id_conflicts(SourceTables(spark, root).term_gpa)
