"""Probation risk of every entrant on the first day of their first term, and how accurate it is for each group.

Each entry period has a model of its own, which learns from grades loaded before
the term starts.  All features are those known at the start of a row's own term,
so a score is what advisers could have had on that day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from featurelab.functions.columns import nullable_label
from featurelab.operators.cohorts import cohort_filter
from featurelab.plans.demographics import demographic_features
from featurelab.plans.labels import label_profile_rows, outcome_labels
from featurelab.plans.models import MODEL_FEATURES, SPLIT_PERIOD, feature_frame, score_probation, train_probation_model
from featurelab.plans.point_in_time import with_features_at_start
from featurelab.plans.rules import DEMOGRAPHIC_INDICATORS, LABEL_GRADE_RULES, PROBATION_CUT
from featurelab.plans.school_history import PERIOD, SchoolHistory, entering_cohort
from featurelab.sources.sinks import new_version, output_root, replace_table
from featurelab.sources.tables import SourceTables

#: Ranges of scores that are ranked apart, so that no task ranks a whole group.
SCORE_RANGES = 1024
#: Each model in training keeps its rows in executor memory, or on disk.
MODELS_AT_ONCE = 3


def known_outcomes(t: SourceTables) -> DataFrame:
    """Label rows with a known outcome, and when their grade was loaded."""
    grades = cohort_filter(t.term_gpa, LABEL_GRADE_RULES).select(
        "person_uid", F.col("academic_period").alias(PERIOD), nullable_label("gpa", PROBATION_CUT).alias("probation_ind"), "activity_date"
    )
    profiles = label_profile_rows(t.student_profile).select("person_uid", PERIOD)
    return profiles.join(grades.where("probation_ind is not null"), ["person_uid", PERIOD])


def examples(t: SourceTables, first_period: str = SPLIT_PERIOD) -> DataFrame:
    """Rows to learn from and, with ``entrant`` true and no outcome, the persons to score, all with features."""
    outcomes = known_outcomes(t).withColumn("entrant", F.lit(False))
    entrants = entering_cohort(t.student_profile).where(F.col("entry_period") >= first_period)
    entrants = entrants.select("person_uid", F.col("entry_period").alias(PERIOD), F.lit(True).alias("entrant"))
    return with_features_at_start(outcomes.unionByName(entrants, allowMissingColumns=True), SchoolHistory(t))


def features_first_known(rows: DataFrame) -> list[Row]:
    """Per period of the rows to learn from, the first day on which a row with each feature was loaded."""
    seen = feature_frame(rows.where(~F.col("entrant")))
    day = F.to_date("activity_date")
    return seen.groupBy(PERIOD).agg(*[F.min(F.when(F.col(f"__x_{c}").isNotNull(), day)).alias(c) for c in MODEL_FEATURES]).where(F.col(PERIOD).isNotNull()).collect()


def model_at_start(rows: DataFrame, first_known: Sequence[Row], period: str, start: dt.date) -> PipelineModel | None:
    """The model for entrants of ``period``: learns from earlier terms, and from grades loaded before ``start``.

    Features that no such row has, by ``features_first_known``, are left out.  Without any row there is no model.
    """
    features = [c for c in MODEL_FEATURES if any(r[c] and r[c] < start for r in first_known if r[PERIOD] < period)]
    train = rows.where(~F.col("entrant") & (F.col(PERIOD) < period) & (F.col("activity_date") < F.lit(start)))
    return train_probation_model(train, features) if features else None


def start_of_term_risk_scores(rows: DataFrame, calendar: DataFrame, out_root: str) -> DataFrame:
    """Each entrant of ``rows`` (see ``examples``) with a score, by the saved model of their entry period.

    The score is NULL where the calendar has no start for the period, or where
    nothing was known by then.  There are a few entry periods a year, and a model
    for each.  Training is many short jobs, so a few models train at a time.
    """
    entrants = rows.where("entrant")
    starts = calendar.select(F.col("academic_period").alias(PERIOD), "start_date")
    first_known = features_first_known(rows)

    def scores(period: str, start: dt.date | None) -> DataFrame:
        own = entrants.where(F.col(PERIOD) == period)
        model = model_at_start(rows, first_known, period, start) if start else None
        if not model:
            return own.select("person_uid", PERIOD, F.lit(None).cast("double").alias("probation_score"))
        model.save(new_version(out_root, "models", f"start_of_term_risk_{period}"))
        return score_probation(model, own)

    periods = entrants.select(PERIOD).distinct().join(starts, PERIOD, "left").orderBy(PERIOD).collect()
    with ThreadPool(MODELS_AT_ONCE) as pool:
        parts = pool.starmap(inheritable_thread_target(rows.sparkSession)(scores), periods)
    none = entrants.limit(0).select("person_uid", PERIOD, F.lit(None).cast("double").alias("probation_score"))
    return reduce(DataFrame.unionByName, parts, none).withColumnRenamed(PERIOD, "entry_period")


def area_under_curve(scored: DataFrame, group: str, score: str, outcome: str) -> DataFrame:
    """Per ``group``, the exact area under the ROC curve of ``score`` (0 to 1) against ``outcome`` (0 or 1).

    It is the share of pairs of unlike outcomes in which the 1 scores higher; ties
    count half.  It is NULL if all outcomes are alike.  Rows are counted per score,
    then ranked within ranges of scores, which are ranked by their totals.
    """
    span = F.floor(F.col(score) * SCORE_RANGES)
    counts = scored.groupBy(group, span.alias("span"), score).agg(F.sum(outcome).alias("ones"), F.sum(1 - F.col(outcome)).alias("zeros"))
    totals = counts.groupBy(group, "span").agg(F.sum("zeros").alias("zeros"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    lower = totals.select(group, "span", F.coalesce(F.sum("zeros").over(before(group).orderBy("span")), F.lit(0)).alias("lower"))
    within = F.coalesce(F.sum("zeros").over(before(group, "span").orderBy(score)), F.lit(0))
    ranked = counts.withColumn("within", within).join(lower, [group, "span"])
    won = F.sum(F.col("ones") * (F.col("lower") + F.col("within") + F.col("zeros") / 2))
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return ranked.groupBy(group).agg(F.when(pairs > 0, won / pairs).alias("auc"))


def risk_by_demographic_group(scores: DataFrame, labels: DataFrame, person_detail: DataFrame) -> DataFrame:
    """Entrants, known outcomes and the scores' accuracy for everyone and for each demographic indicator.

    An outcome is known if all known labels of the person's entry period agree.
    Groups can overlap, and each has a row even if nobody belongs to it.
    """
    spark = scores.sparkSession
    names = ["all", *DEMOGRAPHIC_INDICATORS]
    outcomes = labels.groupBy("person_uid", F.col(PERIOD).alias("entry_period")).agg(
        F.min("probation_ind").alias("outcome"), F.max("probation_ind").alias("other")
    )
    outcomes = outcomes.where("outcome = other").drop("other")
    groups = F.array_compact(F.array(F.lit("all"), *[F.when(F.col(c) > 0, F.lit(c)) for c in DEMOGRAPHIC_INDICATORS]))
    members = (
        scores.join(outcomes, ["person_uid", "entry_period"], "left")
        .join(demographic_features(person_detail), "person_uid", "left")
        .select(F.explode(groups).alias("group_name"), "outcome", F.col("probation_score").alias("score"))
    )
    rated = F.col("outcome").isNotNull() & F.col("score").isNotNull()
    summary = members.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("entrants"),
        F.count("outcome").alias("known_outcomes"),
        F.count_if(F.col("outcome") == 1).alias("probations"),
        F.avg(F.when(rated, F.col("outcome"))).alias("probation_rate"),
        F.avg(F.when(rated, F.col("score"))).alias("mean_score"),
    )
    areas = area_under_curve(members.where(rated), "group_name", "score", "outcome")
    every = spark.createDataFrame([(name,) for name in names], "group_name string")
    return every.join(summary, "group_name", "left").join(areas, "group_name", "left").select(
        "group_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("entrants", "known_outcomes", "probations")],
        "probation_rate",
        "mean_score",
        "auc",
    )


def run_start_of_term_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Store the examples, save each entry period's model, and write and return the scores."""
    t, out = SourceTables(spark, root), output_root(spark)
    rows = spark.read.parquet(replace_table(examples(t), out, "features", "start_of_term_examples"))
    scores = start_of_term_risk_scores(rows, t.academic_calendar, out)
    return spark.read.parquet(replace_table(scores, out, "scores", "start_of_term_risk"))


def run_risk_by_demographic_group(spark: SparkSession, root: str) -> DataFrame:
    """The accuracy of newly written start-of-term scores for each demographic group."""
    t = SourceTables(spark, root)
    labels = outcome_labels(t.student_profile, t.term_gpa)
    return risk_by_demographic_group(run_start_of_term_risk_scores(spark, root), labels, t.person_detail)
