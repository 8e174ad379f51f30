"""Where each school baseline of the model input comes from, and whether it saw the future.

A baseline averages earlier entrants only, as of the person's own entry.  But
features join labels on person alone.  A person with a second, earlier label row
gets a baseline there that draws on students who had not yet entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.plans.labels import outcome_labels
from featurelab.plans.school_history import GROUP, LEVEL, LEVELS, PERIOD, SchoolHistory, level_asof, level_history, person_pairs
from featurelab.sources.tables import SourceTables


def baseline_sources(pairs: DataFrame, history: DataFrame, clusters: DataFrame, institution: DataFrame) -> DataFrame:
    """For each (institution, academic_period), the group and prior mean that supply its baseline.

    The first level with a known mean supplies it: school, cluster, nation.
    """
    order = F.array_position(F.array(*[F.lit(lv) for lv in LEVELS]), F.col(LEVEL))
    known = level_asof(pairs, history, clusters, institution).where(F.col("mean_gpa").isNotNull())
    first = known.groupBy("institution", "academic_period").agg(
        F.min_by(F.struct(LEVEL, GROUP, "baseline_period", F.col("number_of_students").alias("support")), order).alias("source")
    )
    return first.select("institution", "academic_period", "source.*")


def earlier_entrants(points: DataFrame, history: DataFrame) -> DataFrame:
    """For each (level, group_code, period) point, the persons whose history there starts before the period.

    Each person counts once, in their first period; a running sum over one row
    per period of a group then answers all points.
    """
    firsts = level_history(history).groupBy(LEVEL, GROUP, "person_uid").agg(F.min(PERIOD).alias(PERIOD))
    new = firsts.select(LEVEL, GROUP, PERIOD, F.lit(1).alias("new"))
    both = new.unionByName(points.select(LEVEL, GROUP, PERIOD, F.lit(0).alias("new")))
    before = Window.partitionBy(LEVEL, GROUP).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    per_period = both.groupBy(LEVEL, GROUP, PERIOD).agg(F.sum("new").alias("new"))
    return per_period.select(LEVEL, GROUP, PERIOD, F.coalesce(F.sum("new").over(before), F.lit(0)).alias("earlier_entrants"))


def feature_leakage_audit(labels: DataFrame, job: SchoolHistory) -> DataFrame:
    """One row per labelled person and period with a baseline: its source, and two warnings.

    ``dated_after`` is true when the baseline was taken as of a later period than
    the row's own; ``leaks`` when it also counts students who entered since.
    """
    t = job.t
    sources = baseline_sources(person_pairs(job.latest, t.academic_calendar, t.institution), job.history, t.school_cluster, t.institution)
    persons = job.latest.select("person_uid", "institution", F.col(PERIOD).alias("feature_period"))
    persons = persons.join(sources.withColumnRenamed("academic_period", "feature_period"), ["institution", "feature_period"])
    rows = labels.select("person_uid", PERIOD).distinct().join(persons, "person_uid")
    counts = earlier_entrants(rows.select(LEVEL, GROUP, PERIOD).distinct(), job.history)
    return rows.join(counts, [LEVEL, GROUP, PERIOD]).select(
        "person_uid",
        PERIOD,
        F.col(LEVEL).alias("source_level"),
        F.col(GROUP).alias("source_group"),
        "feature_period",
        "baseline_period",
        "support",
        "earlier_entrants",
        (F.col("feature_period") > F.col(PERIOD)).alias("dated_after"),
        (F.col("support") > F.col("earlier_entrants")).alias("leaks"),
    )


def run_feature_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return feature_leakage_audit(outcome_labels(t.student_profile, t.term_gpa), SchoolHistory(t))
