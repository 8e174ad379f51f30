"""Scores on the first day of a term: their accuracy, and that later grades don't matter.

Rows built here are made up.
"""

import datetime as dt
import itertools
import threading

import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from conftest import data_dir
from featurelab.plans import start_of_term_risk
from featurelab.plans.labels import outcome_labels
from featurelab.plans.point_in_time import school_features_at_start
from featurelab.plans.rules import DEMOGRAPHIC_INDICATORS
from featurelab.plans.school_history import SchoolHistory
from featurelab.plans.start_of_term_risk import area_under_curve, known_outcomes, risk_by_demographic_group, run_start_of_term_risk_scores
from featurelab.sources.tables import SourceTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scored(request, spark):
    d = data_dir(request.param)
    return d, run_start_of_term_risk_scores(spark, d)


def area(rows):
    pairs = [(a > b) + (a == b) / 2 for (a, x), (b, y) in itertools.product(rows, rows) if x == 1 and y == 0]
    return sum(pairs) / len(pairs) if pairs else None


def test_scores_are_accurate_for_everyone_and_match_a_plain_count(spark, scored):
    d, scores = scored
    con = duck_connection(d)
    expected = con.sql("""
        select person_uid, min(profile_academic_period) from student_profile
        where profile_level = 'UG' and profile_reporting_campus = 'PWL' and profile_admissions_population in ('B', 'SB')
          and profile_firstime_fulltime_ind = 'Y' and profile_academic_period not like '____30'
        group by 1 having min(profile_academic_period) >= '202210'""").fetchall()
    rows = scores.collect()
    assert sorted((r[0], r[1]) for r in rows) == sorted(expected)
    t = SourceTables(spark, d)
    labels = outcome_labels(t.student_profile, t.term_gpa)
    found = {r.group_name: r for r in risk_by_demographic_group(scores, labels, t.person_detail).collect()}
    assert set(found) == {"all", *DEMOGRAPHIC_INDICATORS}
    outcomes = {}
    for person, period, y in labels.where("probation_ind is not null").select("person_uid", "profile_academic_period", "probation_ind").collect():
        outcomes.setdefault((person, period), set()).add(y)
    women = {r[0] for r in con.sql("select person_uid from person_detail where gender = 'F'").fetchall()}
    for name, chosen in (("all", rows), ("gender_f", [r for r in rows if r[0] in women])):
        known = [(r[2], min(outcomes[r[0], r[1]])) for r in chosen if len(outcomes.get((r[0], r[1]), ())) == 1]
        rated = [k for k in known if k[0] is not None]
        got = found[name]
        assert (got.entrants, got.known_outcomes, got.probations) == (len(chosen), len(known), sum(y for _, y in known))
        assert got.auc == pytest.approx(area(rated))
        assert got.mean_score == (pytest.approx(sum(s for s, _ in rated) / len(rated)) if rated else None)
    got = found["all"]
    if got.probations >= 10:
        assert got.auc >= 0.72 - 0.7 / got.probations**0.5
    if got.known_outcomes:
        assert abs(got.mean_score - got.probations / got.known_outcomes) <= 0.03 + got.known_outcomes**-0.5


def test_ties_count_half_and_like_outcomes_give_no_area(spark):
    rows = [("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.50001, 1), ("a", 1.0, 0), ("a", 0.0, 0), ("b", 0.3, 1), ("b", 0.4, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r.g: r.auc for r in area_under_curve(df, "g", "s", "y").collect()}
    assert got == {"a": pytest.approx(area([(s, y) for g, s, y in rows if g == "a"])), "b": None}


def test_grades_loaded_after_the_start_change_no_baseline(spark):
    before, after = SourceTables(spark, data_dir("sf0.01")), SourceTables(spark, data_dir("sf0.01"))
    start = after.academic_calendar.where("academic_period = '201810'").first().start_date
    late = F.col("activity_date") >= F.lit(start)
    after.term_gpa = after.term_gpa.withColumn("gpa", F.when(late, F.lit(0)).otherwise(F.col("gpa")).cast("decimal(9,4)"))
    rows = known_outcomes(before).where("profile_academic_period <= '201810'")
    one, other = [school_features_at_start(rows, SchoolHistory(t)) for t in (before, after)]
    assert one.where("hs_inst_gpa is not null").count() > 0
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def learning_rows(spark, rows):
    """Rows of person, period, whether to score, load time and school baseline; all other features are unknown."""
    df = spark.createDataFrame(rows, "person_uid long, profile_academic_period string, entrant boolean, activity_date timestamp, hs_inst_gpa double")
    others = ("hs_gpa_vs_hs_inst_gpa_diff", "hs_core_gpa", "num_students_for_inst_gpa", *DEMOGRAPHIC_INDICATORS)
    return df.select("*", *[F.lit(None).cast("double").alias(c) for c in others])


def test_models_of_different_periods_train_at_the_same_time(spark, out_dir, monkeypatch):
    rows = learning_rows(spark, [(1, "202210", True, None, None), (2, "202310", True, None, None)])
    starts = [("202210", dt.date(2021, 8, 20)), ("202310", dt.date(2022, 8, 20))]
    together = threading.Barrier(2, timeout=60)
    # Ends without a model, and only when both periods have got here.
    monkeypatch.setattr(start_of_term_risk, "model_at_start", lambda *_: together.wait() and None)
    scores = start_of_term_risk.start_of_term_risk_scores(rows, spark.createDataFrame(starts, "academic_period string, start_date date"), out_dir)
    assert sorted(map(tuple, scores.collect())) == [(1, "202210", None), (2, "202310", None)]


def test_a_feature_is_known_from_its_first_load(spark):
    days = [dt.datetime(2020, 1, 5, 9), dt.datetime(2020, 1, 3, 9), dt.datetime(2020, 1, 1, 9)]
    rows = learning_rows(spark, [(1, "202010", False, days[0], 2.0), (2, "202010", False, days[1], 3.0), (3, "202010", False, days[2], None), (4, "202110", True, None, 2.5)])
    found = start_of_term_risk.features_first_known(rows)
    assert [(r.profile_academic_period, r.hs_inst_gpa, r.hs_core_gpa_4pt) for r in found] == [("202010", dt.date(2020, 1, 3), None)]
