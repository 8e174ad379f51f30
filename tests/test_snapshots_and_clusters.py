"""Snapshot comparison, baseline sources, pivots and school clusters; rows built here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from conftest import data_dir
from featurelab.operators.encoding import pivot_columns
from featurelab.plans.clusters import MEANS, cluster_schools, run_high_school_clusters
from featurelab.plans.leakage import earlier_entrants
from featurelab.plans.snapshots import run_snapshot_diff, snapshot_diff

ROWS = "person_uid long, profile_academic_period string, a string, x double, b int"


def changes(spark, old, new):
    out = snapshot_diff(*[spark.createDataFrame([(p, "201610", *rest) for p, *rest in rows], ROWS) for rows in (old, new)])
    return {r[0]: tuple(r[2:]) for r in out.collect()}


def test_added_removed_changed_and_repeated_rows(spark):
    old = [(1, "k", 1.0, 1), (2, "k", 1.0, 1), (3, "k", 1.0, 1), (4, "k", 1.0, 1), (5, "k", 1.0, 1), (5, "m", 1.0, 2), (6, None, None, 1)]
    new = [(1, "k", 1.0 + 1e-12, 1), (7, "k", 1.0, 1), (3, "m", 1.1, 1), (4, "k", 1.0, 1), (4, "k", 1.0, 1), (5, "m", 1.0, 1), (5, "k", 1.0, 2), (6, None, 0.0, 1)]
    assert changes(spark, old, new) == {
        2: ("removed", 1, 0, None), 7: ("added", 0, 1, None), 3: ("changed", 1, 1, "a,x"),
        4: ("changed", 1, 2, ""), 5: ("changed", 2, 2, ""), 6: ("changed", 1, 1, "x"),
    }
    assert changes(spark, [], []) == {}


def test_earlier_entrants_count_each_person_once(spark):
    history = spark.createDataFrame(
        [(1, "S", None, "US", "201610", 3.0), (1, "S", None, "US", "201610", 3.5), (2, "S", None, "US", "201710", None)],
        "person_uid long, institution string, cluster string, hs_nation string, profile_academic_period string, first_term_gpa double",
    )
    points = spark.createDataFrame([("school", "S", "201610"), ("school", "S", "201720"), ("nation", "US", "201710"), ("nation", "FR", "201710")], "level string, group_code string, profile_academic_period string")
    got = points.join(earlier_entrants(points, history), points.columns).collect()
    assert {tuple(r) for r in got} == {("school", "S", "201610", 0), ("school", "S", "201720", 2), ("nation", "US", "201710", 1), ("nation", "FR", "201710", 0)}


def test_pivot_takes_listed_categories_only(spark):
    df = spark.createDataFrame([(1, "A", 2), (1, "A", 5), (1, "a", 9), (2, "B", 1), (3, "C", 1), (2, None, 1)], "id long, c string, v int")
    assert {tuple(r) for r in pivot_columns(df, ["id"], "c", "v", {"A": "a", "B": "b"}).collect()} == {(1, 7, None), (2, None, 1)}
    assert {tuple(r) for r in pivot_columns(df, ["id"], "c", "v", {"A": "a"}, how=F.max).collect()} == {(1, 5)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_clusters_keep_little_distance_inside(spark, name):
    rows = [r.asDict() for r in run_high_school_clusters(spark, data_dir(name)).collect()]
    known = duck_connection(data_dir(name)).sql(r"""
        with e as (select institution, try_cast(trim(school_gpa) as decimal(9,4)) g from previous_education
                   where institution_type = 'H' and institution not like 'UNKHS%' and regexp_full_match(trim(school_gpa), '[0-9]+(\.[0-9]+)?')),
             s as (select institution, subject, try_cast(trim(gpa) as decimal(9,4)) g from school_subject where regexp_full_match(trim(gpa), '[0-9]+(\.[0-9]+)?'))
        select institution, avg(g) from e where g <= 4 group by 1
        having institution in (select institution from s where g <= 4 and subject in ('CORE', 'MATH', 'ENGL') group by 1 having count(distinct subject) = 3)
    """).fetchall()
    assert {r["institution"]: round(r["mean_hs_gpa"], 9) for r in rows} == {i: round(g, 9) for i, g in known}
    assert 1 < len({r["cluster"] for r in rows}) <= 20
    points = []
    for m in MEANS:
        values = [r[m] for r in rows]
        mean = sum(values) / len(values)
        spread = (sum((v - mean) ** 2 for v in values) / len(values)) ** 0.5 or 1.0
        points.append([(v - mean) / spread for v in values])
    total = sum(v * v for column in points for v in column)
    within = 0.0
    for cluster in {r["cluster"] for r in rows}:
        members = [i for i, r in enumerate(rows) if r["cluster"] == cluster]
        for column in points:
            centre = sum(column[i] for i in members) / len(members)
            within += sum((column[i] - centre) ** 2 for i in members)
    assert within <= 0.3 * total


def test_no_schools_give_no_clusters(spark):
    empty = spark.createDataFrame([], "institution string, " + ", ".join(f"{m} double" for m in MEANS))
    assert cluster_schools(empty).collect() == []
