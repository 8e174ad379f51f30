"""Hand-worked cases for the labels, school choice, school history, fallback,
indicator and freshness rules.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from featurelab.operators.freshness import stale_by_age, stale_by_period, tracked_frame
from featurelab.plans.core_gpa import core_gpa_feature, core_school_choice
from featurelab.plans.demographics import demographic_features
from featurelab.plans.labels import outcome_labels
from featurelab.plans.school_history import (
    first_term_history,
    latest_high_school,
    school_baseline_all_periods,
    school_baseline_drift,
    school_history_features,
    school_prior_mean,
    with_fallback,
)

PROFILE = (
    "person_uid bigint, profile_academic_period string, profile_level string, "
    "profile_reporting_campus string, profile_admissions_population string, "
    "profile_firstime_fulltime_ind string"
)
GRADES = (
    "person_uid bigint, id string, academic_period string, gpa decimal(9,4), gpa_type string, "
    "freeze_event string, academic_study_value string, activity_date timestamp_ntz"
)
EDUCATION = (
    "person_uid bigint, institution string, institution_type string, "
    "secondary_school_grad_date date, school_gpa string"
)
INSTITUTION = "institution string, institution_desc string, nation string, state_province string"
CLUSTERS = "institution string, cluster string"
CALENDAR = "academic_period string, academic_period_desc string, start_date date, end_date date"
LOADED = dt.datetime(2011, 1, 1)


def test_labels_thresholds(spark):
    gpas = [Decimal("2.00"), Decimal("2.25"), Decimal("3.00"), Decimal("4.00"), None]
    profile = spark.createDataFrame(
        [(i, "201010", "UG", "PWL", "B", "Y") for i in range(len(gpas))], PROFILE
    )
    grades = spark.createDataFrame(
        [(i, f"S{i}", "201010", g, "I", "TERM_END", "UG", LOADED) for i, g in enumerate(gpas)], GRADES
    )
    rows = {r["person_uid"]: r for r in outcome_labels(profile, grades).collect()}
    flags = ["gpa_225_ind", "gpa_25_ind", "gpa_275_ind", "gpa_3_ind",
             "gpa_325_ind", "gpa_35_ind", "gpa_375_ind", "gpa_4_ind"]
    expect = {
        0: (1, [1, 1, 1, 1, 1, 1, 1, 1]),
        1: (0, [0, 1, 1, 1, 1, 1, 1, 1]),
        2: (0, [0, 0, 0, 0, 1, 1, 1, 1]),
        3: (0, [0, 0, 0, 0, 0, 0, 0, 0]),
        4: (None, [0, 0, 0, 0, 0, 0, 0, 0]),
    }
    for pid, (prob, fl) in expect.items():
        assert rows[pid]["probation_ind"] == prob
        assert [rows[pid][f] for f in flags] == fl
    assert rows[0]["pk1"] == "S0201010"


def test_labels_null_student_number_gives_null_key(spark):
    profile = spark.createDataFrame([(1, "201010", "UG", "PWL", "B", "Y")], PROFILE)
    grades = spark.createDataFrame(
        [(1, None, "201010", Decimal("3.1"), "I", "TERM_END", "UG", LOADED)], GRADES
    )
    row = outcome_labels(profile, grades).first()
    assert row["puid"] is None and row["pk1"] is None


SCHOOL_CASES = [
    # (rows of (school, graduation year)), school-history pick, core-GPA pick
    ([("A", 2014), ("B", 2015)], "B", "B"),
    ([("A", 2015), ("B", None)], "B", "A"),
    ([("A", 2015), ("B", 2015)], "B", "B"),
    ([("A", None), ("B", None)], "B", "B"),
    ([("A", 2015), (None, 2015)], "A", None),
    ([("A", 2015), ("UNKHSC", 2016)], "A", "UNKHSC"),
]


def _education_rows():
    rows = []
    for pid, (schools, _, _) in enumerate(SCHOOL_CASES):
        for code, year in schools:
            grad = dt.date(year, 6, 1) if year else None
            rows.append((pid, code, "H", grad, "3.50"))
    return rows


def test_latest_school_rules(spark):
    education = spark.createDataFrame(_education_rows(), EDUCATION)
    profile = spark.createDataFrame(
        [(pid, "201610", "UG", "PWL", "B", "Y") for pid in range(len(SCHOOL_CASES))], PROFILE
    )
    institution = spark.createDataFrame([("A", "a", "US", "IN"), ("B", "b", "US", "IN")], INSTITUTION)
    history_pick = {
        r["person_uid"]: r["institution"]
        for r in latest_high_school(profile, education, institution).collect()
    }
    core_pick = {r["person_uid"]: r["institution"] for r in core_school_choice(education).collect()}
    for pid, (_, want_history, want_core) in enumerate(SCHOOL_CASES):
        assert history_pick[pid] == want_history, pid
        assert core_pick[pid] == want_core, pid


def test_core_gpa_skips_null_school_and_reads_text(spark):
    education = spark.createDataFrame(_education_rows(), EDUCATION)
    subjects = spark.createDataFrame(
        [
            (0, "B", "CORE", " 3.50 "),
            (0, "B", "CORE", "N/A"),
            (0, "B", "core", "4.00"),
            (1, "A", "CORE", "3,60"),
            (4, "A", "CORE", "3.9"),
            (5, "UNKHSC", "CORE", "92.40"),
        ],
        "person_uid bigint, institution string, subject string, gpa string",
    )
    got = {r["person_uid"]: r["hs_core_gpa"] for r in core_gpa_feature(education, subjects).collect()}
    assert got == {0: Decimal("3.5000"), 1: None, 5: Decimal("92.4000")}


def _one_school_history(spark):
    """25 students at 3.0 in 201010, 1 at 2.0 in 201020, 4 at 4.0 in 201110,
    1 without a grade in 201120 and 1 at 1.0 in 201210, all from school S."""
    arrivals = [("201010", 3.0)] * 25 + [("201020", 2.0)] + [("201110", 4.0)] * 4
    arrivals += [("201120", None), ("201210", 1.0)]
    profile, grades, education = [], [], []
    for pid, (period, gpa) in enumerate(arrivals):
        profile.append((pid, period, "UG", "PWL", "B", "Y"))
        education.append((pid, "S", "H", dt.date(2009, 6, 1), "3.50"))
        if gpa is not None:
            grades.append((pid, f"S{pid}", period, Decimal(str(gpa)), "I", "TERM_END", "UG", LOADED))
    periods = ["201010", "201020", "201110", "201120", "201210"]
    calendar = [(p, p, dt.date(2000, 1, 1), dt.date(2000, 1, 2)) for p in periods]
    return (
        spark.createDataFrame(profile, PROFILE),
        spark.createDataFrame(grades, GRADES),
        spark.createDataFrame(education, EDUCATION),
        spark.createDataFrame([("S", "school", "US", "IN")], INSTITUTION),
        spark.createDataFrame([], CLUSTERS),
        spark.createDataFrame(calendar, CALENDAR),
    )


def test_school_history_carries_values_forward(spark):
    profile, grades, education, institution, clusters, calendar = _one_school_history(spark)
    latest = latest_high_school(profile, education, institution)
    history = first_term_history(latest, grades, clusters)
    means = {r["profile_academic_period"]: r for r in school_prior_mean(history).collect()}
    assert set(means) == {"201110", "201210"}
    assert means["201110"]["number_of_students"] == 26
    assert means["201110"]["hs_inst_gpa"] == pytest.approx(77 / 26)

    baseline = {
        r["academic_period"]: r
        for r in school_baseline_all_periods(history, clusters, institution, calendar).collect()
    }
    assert set(baseline) == {"201110", "201120", "201210"}
    assert baseline["201120"]["hs_inst_gpa"] == pytest.approx(77 / 26)
    assert baseline["201120"]["num_students_for_inst_gpa"] == 26
    assert baseline["201210"]["hs_inst_gpa"] == pytest.approx(3.1)
    assert baseline["201210"]["num_students_for_inst_gpa"] == 30
    assert {r["source_level"] for r in baseline.values()} == {"school"}

    feats = school_history_features(latest, history, clusters, institution, calendar)
    late = feats.where(F.col("person_uid") == 30).first()
    assert late["hs_inst_gpa"] == pytest.approx(77 / 26)
    assert late["hs_gpa_vs_hs_inst_gpa_diff"] == pytest.approx(3.5 - 77 / 26)
    first = feats.where(F.col("person_uid") == 0).first()
    assert first["hs_inst_gpa"] is None and first["num_students_for_inst_gpa"] is None


def test_small_schools_still_count_for_their_cluster(spark):
    rows_p, rows_g, rows_e = [], [], []
    for pid in range(26):
        school = "S1" if pid < 13 else "S2"
        rows_p.append((pid, "201010", "UG", "PWL", "B", "Y"))
        rows_e.append((pid, school, "H", dt.date(2009, 6, 1), "3.00"))
        rows_g.append((pid, None, "201010", Decimal("3.0"), "I", "TERM_END", "UG", LOADED))
    # a graded arrival from S2 in 201020 makes (C1, 201020) a cluster candidate
    rows_p.append((98, "201020", "UG", "PWL", "B", "Y"))
    rows_e.append((98, "S2", "H", dt.date(2010, 6, 1), "3.00"))
    rows_g.append((98, None, "201020", Decimal("2.0"), "I", "TERM_END", "UG", LOADED))
    rows_p.append((99, "201020", "UG", "PWL", "B", "Y"))
    rows_e.append((99, "S1", "H", dt.date(2010, 6, 1), "3.50"))
    profile = spark.createDataFrame(rows_p, PROFILE)
    grades = spark.createDataFrame(rows_g, GRADES)
    education = spark.createDataFrame(rows_e, EDUCATION)
    institution = spark.createDataFrame(
        [("S1", "one", "US", "IN"), ("S2", "two", "US", "IN")], INSTITUTION
    )
    clusters = spark.createDataFrame([("S1", "C1"), ("S2", "C1")], CLUSTERS)
    calendar = spark.createDataFrame(
        [(p, p, dt.date(2000, 1, 1), dt.date(2000, 1, 2)) for p in ("201010", "201020")], CALENDAR
    )
    latest = latest_high_school(profile, education, institution)
    history = first_term_history(latest, grades, clusters)
    row = (
        school_history_features(latest, history, clusters, institution, calendar)
        .where(F.col("person_uid") == 99)
        .first()
    )
    assert row["hs_inst_gpa"] == pytest.approx(3.0)
    assert row["num_students_for_inst_gpa"] is None


@pytest.mark.parametrize(
    "school, cluster, nation, want, count, gap",
    [
        (3.0, 2.75, 2.5, 3.0, 30, 0.5),
        (None, 2.75, 2.5, 2.75, None, 0.75),
        (None, None, 2.5, 2.5, None, 1.0),
        (None, None, None, None, None, None),
    ],
)
def test_fallback(spark, school, cluster, nation, want, count, gap):
    vals = spark.createDataFrame(
        [("S", "201010", school, 30 if school is not None else None, cluster, nation)],
        "institution string, academic_period string, hs_inst_gpa double, number_of_students bigint, "
        "cluster_inst_gpa double, nation_inst_gpa double",
    )
    row = with_fallback(vals).withColumn(
        "gap", F.lit(3.5) - F.col("hs_inst_gpa")
    ).first()
    assert row["hs_inst_gpa"] == want
    assert row["num_students_for_inst_gpa"] == count
    assert (row["gap"] is None and gap is None) or row["gap"] == pytest.approx(gap)


def test_indicator_counts(spark):
    detail = spark.createDataFrame(
        [
            (1, "Y", "M", "B"), (1, "Y", "M", "B"),
            (2, "Y", "F", "B"), (2, "Y", "F", "D"),
            (3, "N", None, "Q"),
            (4, "Y", "m", " F"),
        ],
        "person_uid bigint, citizenship_ind string, gender string, reporting_ethnicity_code string",
    )
    rows = {r["person_uid"]: r.asDict() for r in demographic_features(detail).collect()}

    def nonzero(pid):
        return {k: v for k, v in rows[pid].items() if k != "person_uid" and v}

    assert nonzero(1) == {"citizenship_ind_y": 1, "gender_m": 1, "race_white": 1}
    assert nonzero(2) == {"citizenship_ind_y": 2, "gender_f": 2, "race_white": 1, "race_asian": 1}
    assert nonzero(3) == {"citizenship_ind_n": 1}
    assert nonzero(4) == {"citizenship_ind_y": 1}
    assert all(v == 0 for k, v in rows[3].items() if k.startswith("race_"))


def test_freshness_rules(spark):
    as_of = dt.date(2024, 3, 20)
    log = spark.createDataFrame(
        [
            ("s.seven", "CREATE", "TABLE", dt.datetime(2024, 3, 13, 23, 0)),
            ("s.eight", "CREATE", "TABLE", dt.datetime(2024, 3, 12, 1, 0)),
            ("s.eight", "ALTER", "TABLE", dt.datetime(2024, 3, 19, 1, 0)),
            ("s.prev_term", "CREATE", "TABLE", dt.datetime(2024, 1, 10, 8, 0)),
            ("s.gap_day", "CREATE", "TABLE", dt.datetime(2024, 1, 12, 8, 0)),
        ],
        "table_name string, action string, object_type string, built_at timestamp_ntz",
    )
    calendar = spark.createDataFrame(
        [
            ("202410", "Fall 2023", dt.date(2023, 8, 20), dt.date(2024, 1, 10)),
            ("202420", "Spring 2024", dt.date(2024, 1, 15), dt.date(2024, 5, 10)),
        ],
        CALENDAR,
    )
    names = ["s.seven", "s.eight", "s.prev_term", "s.gap_day", "s.never"]
    age = {r["table_name"]: r for r in stale_by_age(tracked_frame(spark, names), log, as_of, 7).collect()}
    assert age["s.seven"]["age_days"] == 7 and not age["s.seven"]["stale"]
    assert age["s.eight"]["age_days"] == 8 and age["s.eight"]["stale"]
    assert age["s.never"]["never_built"] and not age["s.never"]["stale"]
    assert age["s.never"]["age_days"] is None
    term = {
        r["table_name"]: r
        for r in stale_by_period(tracked_frame(spark, names), log, calendar, as_of).collect()
    }
    assert term["s.prev_term"]["stale"] and term["s.prev_term"]["build_term"] == "202410"
    assert term["s.gap_day"]["build_term"] is None and not term["s.gap_day"]["stale"]
    assert not term["s.seven"]["stale"] and term["s.seven"]["current_term"] == "202420"
    assert term["s.never"]["never_built"] and not term["s.never"]["stale"]


def test_baseline_drift_reports_changes_only(spark):
    baseline = spark.createDataFrame(
        [
            ("A", "201010", 3.0, 40, "school"),
            ("A", "201020", 3.0, 40, "school"),  # unchanged: not reported
            ("A", "201110", 3.5, 80, "school"),
            ("A", "201120", 3.5, None, "cluster"),  # same value, new level
            ("B", "201010", 2.0, None, "nation"),  # first period: no previous
        ],
        "institution string, academic_period string, hs_inst_gpa double, "
        "num_students_for_inst_gpa bigint, source_level string",
    )
    got = sorted(tuple(r) for r in school_baseline_drift(baseline).collect())
    assert got == [
        ("A", "201110", "201020", "school", "school", 3.5, 3.0, 0.5),
        ("A", "201120", "201110", "cluster", "school", 3.5, 3.5, 0.0),
    ]
