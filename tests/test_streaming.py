"""Streaming jobs on small hand-built loads (values made up for the tests).

Each load lands as its own Parquet folder, read one per micro-batch, so the
order of arrival is under the test's control.
"""

import datetime as dt
import decimal
import os
from collections import Counter

from featurelab.plans.demographics import demographic_features
from featurelab.plans.grades import term_gpa_upsert
from featurelab.sources.tables import ddl_schema
from featurelab.streaming.changelog import ChangeLog
from featurelab.streaming.jobs import (
    current_demographics,
    current_grades,
    run_to_end,
    start_demographic_stream,
    start_label_stream,
    start_term_gpa_upsert,
)


def land(spark, landing, k, table, rows):
    spark.createDataFrame(rows, ddl_schema(table)).coalesce(1).write.parquet(
        os.path.join(landing, f"part-{k:04d}")
    )


def as_rows(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def g(person, period, gpa, day, sid="S1", kind="I", event="EOT", level="UG"):
    value = None if gpa is None else decimal.Decimal(gpa)
    return (person, sid, period, value, kind, event, level, dt.datetime(2024, 1, day))


LOADS = [
    [g(1, "202110", "3.0000", 2), g(2, "202110", "2.5000", 2)],
    # an older version of person 1's grade arrives after a newer one
    [g(1, "202110", "1.0000", 1), g(3, "202120", None, 3)],
    [g(2, "202110", "2.7500", 5), g(3, "202120", None, 3), g(1, "202120", "3.2500", 4)],
]


def test_grade_upsert_stream_keeps_newest_version(spark, out_dir):
    landing, target, ck = (os.path.join(out_dir, p) for p in ("landing", "grades", "ck"))
    for k, rows in enumerate(LOADS):
        land(spark, landing, k, "term_gpa", rows)
    run_to_end(start_term_gpa_upsert(spark, f"{landing}/*", target, ck))
    got = current_grades(spark, target)
    everything = spark.createDataFrame([r for rows in LOADS for r in rows], ddl_schema("term_gpa"))
    assert as_rows(got) == as_rows(term_gpa_upsert(everything))
    person1 = {r["academic_period"]: r["gpa"] for r in got.where("person_uid = 1").collect()}
    assert person1 == {"202110": decimal.Decimal("3.0000"), "202120": decimal.Decimal("3.2500")}


def test_grade_upsert_stream_resumes_from_checkpoint(spark, out_dir):
    landing, target, ck = (os.path.join(out_dir, p) for p in ("landing", "grades", "ck"))
    land(spark, landing, 0, "term_gpa", LOADS[0])
    run_to_end(start_term_gpa_upsert(spark, f"{landing}/*", target, ck))
    for k in (1, 2):
        land(spark, landing, k, "term_gpa", LOADS[k])
    run_to_end(start_term_gpa_upsert(spark, f"{landing}/*", target, ck))
    run_to_end(start_term_gpa_upsert(spark, f"{landing}/*", target, ck))
    everything = spark.createDataFrame([r for rows in LOADS for r in rows], ddl_schema("term_gpa"))
    assert as_rows(current_grades(spark, target)) == as_rows(term_gpa_upsert(everything))
    assert len(ChangeLog(spark, target).versions()) == 3


def test_label_stream_gathers_no_profile_rows_on_the_driver(spark, out_dir, capsys):
    landing, sink, ck = (os.path.join(out_dir, p) for p in ("landing", "labels", "ck"))
    land(spark, landing, 0, "term_gpa", LOADS[0])
    profile = spark.createDataFrame([], ddl_schema("student_profile"))
    profile.write.parquet(os.path.join(out_dir, "profile"))
    profile = spark.read.schema(profile.schema).parquet(os.path.join(out_dir, "profile"))
    query = run_to_end(start_label_stream(spark, profile, f"{landing}/*", sink, ck))
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_replayed_batch_lands_once(spark, out_dir):
    log = ChangeLog(spark, os.path.join(out_dir, "log"))
    df = spark.createDataFrame([(1, 10), (2, 20)], "person_uid bigint, value int")
    log.write(df, 0)
    log.write(df, 0)
    log.write(spark.createDataFrame([(1, 11)], "person_uid bigint, value int"), 1)
    assert log.read_changes().count() == 3
    assert sorted(tuple(r) for r in log.read_latest(["person_uid"]).collect()) == [(1, 11), (2, 20)]


DETAIL_LOADS = [
    [(1, "Y", "F", "1"), (2, "N", "M", "2")],
    # a repeated combination changes nothing; a new one adds to the counts
    [(1, "Y", "F", "1"), (1, "Y", "F", "3"), (3, None, None, None)],
    [(2, "N", "M", "2"), (2, "Y", "M", "2")],
]


def test_demographic_stream_matches_batch(spark, out_dir):
    landing, target, ck = (os.path.join(out_dir, p) for p in ("landing", "counts", "ck"))
    for k, rows in enumerate(DETAIL_LOADS):
        land(spark, landing, k, "person_detail", rows)
    run_to_end(start_demographic_stream(spark, f"{landing}/*", target, ck))
    everything = spark.createDataFrame(
        [r for rows in DETAIL_LOADS for r in rows], ddl_schema("person_detail")
    )
    assert as_rows(current_demographics(spark, target)) == as_rows(demographic_features(everything))


def test_compaction_keeps_the_current_state(spark, out_dir):
    landing, target, ck = (os.path.join(out_dir, p) for p in ("landing", "grades", "ck"))
    for k, rows in enumerate(LOADS):
        land(spark, landing, k, "term_gpa", rows)
    run_to_end(start_term_gpa_upsert(spark, f"{landing}/*", target, ck, compact_every=2))
    log = ChangeLog(spark, target)
    assert log.bases() == [1]
    everything = spark.createDataFrame([r for rows in LOADS for r in rows], ddl_schema("term_gpa"))
    assert as_rows(current_grades(spark, target)) == as_rows(term_gpa_upsert(everything))
    # the reader starts from the base and adds only the batch after it
    assert log.read_changes().count() == term_gpa_upsert(
        spark.createDataFrame(LOADS[0] + LOADS[1], ddl_schema("term_gpa"))
    ).count() + term_gpa_upsert(spark.createDataFrame(LOADS[2], ddl_schema("term_gpa"))).count()
    # compacting the same batch again gives the same base
    log.compact_reduced(term_gpa_upsert, 1, key="person_uid")
    assert as_rows(current_grades(spark, target)) == as_rows(term_gpa_upsert(everything))


def test_demographic_compaction(spark, out_dir):
    landing, target, ck = (os.path.join(out_dir, p) for p in ("landing", "counts", "ck"))
    for k, rows in enumerate(DETAIL_LOADS):
        land(spark, landing, k, "person_detail", rows)
    run_to_end(start_demographic_stream(spark, f"{landing}/*", target, ck, compact_every=1))
    assert ChangeLog(spark, target).bases() == [0, 1, 2]
    everything = spark.createDataFrame(
        [r for rows in DETAIL_LOADS for r in rows], ddl_schema("person_detail")
    )
    assert as_rows(current_demographics(spark, target)) == as_rows(demographic_features(everything))


def test_school_history_stream_skips_batches_without_new_history(spark, out_dir):
    import datetime as _dt

    from featurelab.plans.school_history import first_term_history, school_history_features
    from featurelab.streaming.jobs import start_school_history_stream
    from featurelab.streaming.versioned import VersionedTable

    latest = spark.createDataFrame(
        [(1, "S", "US", decimal.Decimal("3.5"), "201010"), (2, "S", "US", decimal.Decimal("3.0"), "201020")],
        "person_uid bigint, institution string, hs_nation string, hs_gpa decimal(9,4), "
        "profile_academic_period string",
    )
    clusters = spark.createDataFrame([("S", "C1")], "institution string, cluster string")
    institution = spark.createDataFrame(
        [("S", "School S", "US", "IN")],
        "institution string, institution_desc string, nation string, state_province string",
    )
    calendar = spark.createDataFrame(
        [("201010", "Fall", _dt.date(2010, 8, 1), _dt.date(2010, 12, 31)),
         ("201020", "Spring", _dt.date(2011, 1, 1), _dt.date(2011, 5, 31))],
        "academic_period string, academic_period_desc string, start_date date, end_date date",
    )
    loads = [
        [g(1, "201010", "2.0000", 1, event="TERM_END")],
        # census rows and a person outside the cohort: no first-term history
        [g(1, "201010", "2.5000", 2, event="CENSUS"), g(9, "201010", "3.0000", 2, event="TERM_END")],
        [g(2, "201020", "3.5000", 3, event="TERM_END")],
    ]
    landing = os.path.join(out_dir, "landing")
    for k, rows in enumerate(loads):
        land(spark, landing, k, "term_gpa", rows)
    target = os.path.join(out_dir, "features")
    run_to_end(start_school_history_stream(
        spark, latest, clusters, institution, calendar, f"{landing}/*",
        os.path.join(out_dir, "history"), target, os.path.join(out_dir, "ck"),
    ))
    table = VersionedTable(spark, target)
    assert table.versions() == [0, 2]
    everything = spark.createDataFrame([r for rows in loads for r in rows], ddl_schema("term_gpa"))
    want = school_history_features(
        latest, first_term_history(latest, everything, clusters), clusters, institution, calendar
    )
    assert as_rows(table.read_current()) == as_rows(want)
