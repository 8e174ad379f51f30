"""Operators against brute-force versions on small generated inputs."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featurelab.functions.columns import parse_decimal_text, threshold_flags
from featurelab.operators.assembly import auto_key_join, feature_columns
from featurelab.operators.sizing import group_rare_repeats
from featurelab.operators.temporal import asof_join, mapped_asof_join, period_lookup, prior_mean

PERIODS = ["201010", "201020", "201030", "201110", "201120", "201210"]


def _history_rows(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(["A", "B", "C", None])
        e = rnd.randint(1, 60)
        p = rnd.choice(PERIODS)
        v = rnd.choice([None, 1.5, 2.0, 2.75, 3.25, 4.0])
        rows.append((g, p, e, v))
    rows += rows[:20]  # exact repeats
    return rows


def _brute_prior(rows):
    out = {}
    cands = {(g, p) for g, p, _, _ in rows if g is not None}
    for g, p in cands:
        earlier = [r for r in rows if r[0] == g and r[1] < p]
        people = {r[2] for r in earlier}
        vals = [r[3] for r in earlier if r[3] is not None]
        mean = sum(vals) / len(vals) if vals else None
        out[(g, p)] = (len(people), mean)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prior_mean_matches_pairwise(spark, seed):
    rows = _history_rows(seed)
    df = spark.createDataFrame(rows, "g string, p string, e bigint, v double").repartition(5)
    got = {
        (r["g"], r["p"]): (r["n"], r["m"])
        for r in prior_mean(df, "g", "p", "e", "v", count_name="n", mean_name="m").collect()
    }
    want = _brute_prior(rows)
    assert set(got) == set(want)
    for k, (n, m) in want.items():
        assert got[k][0] == n
        assert (m is None and got[k][1] is None) or got[k][1] == pytest.approx(m)


def test_prior_mean_threshold(spark):
    rows = _history_rows(7)
    df = spark.createDataFrame(rows, "g string, p string, e bigint, v double")
    got = prior_mean(df, "g", "p", "e", "v", count_name="n", above=10).collect()
    want = {k for k, (n, _) in _brute_prior(rows).items() if n > 10}
    assert {(r["g"], r["p"]) for r in got} == want


def _brute_asof(left, right):
    out = {}
    for k, t in left:
        cands = [r for r in right if r[0] == k and r[1] is not None and r[1] <= t]
        best = max(cands, key=lambda r: r[1]) if cands else None
        out[(k, t)] = best[2] if best else None
    return out


@pytest.mark.parametrize("seed", [11, 12])
def test_asof_join_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    keys = ["k1", "k2", "k3"]
    right, seen = [], set()
    for _ in range(25):
        k, t = rnd.choice(keys), rnd.choice(PERIODS)
        if (k, t) in seen:
            continue
        seen.add((k, t))
        right.append((k, t, rnd.choice([None, 1.0, 2.0, 3.0])))
    right.append(("k1", None, 9.0))  # no time: never matched
    left = [(k, t) for k in keys + ["k4"] for t in PERIODS]
    l_df = spark.createDataFrame(left, "k string, t string")
    r_df = spark.createDataFrame(right, "k string, rt string, v double")
    got = {(r["k"], r["t"]): r["v"] for r in asof_join(l_df, r_df, ["k"], "t", "rt", ["v"]).collect()}
    assert got == _brute_asof(left, right)


def test_asof_newest_null_hides_older_value(spark):
    l_df = spark.createDataFrame([("k", "201120")], "k string, t string")
    r_df = spark.createDataFrame([("k", "201010", 3.0), ("k", "201110", None)], "k string, rt string, v double")
    assert asof_join(l_df, r_df, ["k"], "t", "rt", ["v"]).first()["v"] is None


def test_mapped_asof_ties_go_to_smallest_group(spark):
    left = spark.createDataFrame([("s", "201120"), ("s", "201010")], "e string, t string")
    mapping = spark.createDataFrame([("s", "C2"), ("s", "C1"), ("s", "C1")], "e string, g string")
    right = spark.createDataFrame(
        [("C1", "201020", 1.0), ("C2", "201020", 2.0), ("C2", "201010", 5.0)],
        "g string, rt string, v double",
    )
    got = {r["t"]: (r["g"], r["v"]) for r in mapped_asof_join(left, mapping, right, "e", "g", "t", "rt", ["v"]).collect()}
    assert got == {"201120": ("C1", 1.0), "201010": ("C2", 5.0)}


def test_period_lookup_overlap_and_gaps(spark):
    cal = spark.createDataFrame(
        [
            ("201620", dt.date(2016, 1, 10), dt.date(2016, 5, 10)),
            ("201630", dt.date(2016, 5, 10), dt.date(2016, 8, 1)),
            ("201710", dt.date(2016, 8, 20), dt.date(2017, 1, 5)),
        ],
        "academic_period string, start_date date, end_date date",
    )
    dates = [dt.date(2016, 5, 10), dt.date(2016, 8, 10), dt.date(2017, 1, 5), dt.date(2016, 1, 10), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, d date")
    got = {r["i"]: r["academic_period"] for r in period_lookup(df, "d", cal).collect()}
    assert got == {0: "201620", 1: None, 2: "201710", 3: "201620", 4: None}


def test_parse_decimal_text(spark):
    texts = ["3.5", "3.50", " 4.0000 ", "92.40", "", "N/A", "3,60", "A-", None, "1e3", "3.14155", "-1.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_text("t")).collect()]
    want = ["3.5000", "3.5000", "4.0000", "92.4000", None, None, None, None, None, None, "3.1416", None]
    assert [None if g is None else str(g) for g in got] == want


def test_threshold_flags_are_monotone(spark):
    cuts = {"a": 2.25, "b": 2.5, "c": 3.0, "d": 4.0}
    vals = [i / 20 for i in range(0, 90)]
    df = spark.createDataFrame([(v,) for v in vals], "g double")
    for r in df.select(*threshold_flags("g", cuts)).collect():
        assert list(r) == sorted(r)


def test_auto_key_join_shapes(spark):
    base = spark.createDataFrame(
        [(1, "201010", "C1"), (1, "201020", "C2"), (2, "201010", "C1")],
        "person_uid bigint, academic_period string, course_identification string",
    )
    shapes = {
        ("person_uid",): [(1, 10), (2, 20)],
        ("academic_period",): [("201010", 30)],
        ("course_identification",): [("C1", 40)],
        ("person_uid", "academic_period"): [(1, "201010", 50)],
        ("person_uid", "course_identification"): [(1, "C2", 60)],
        ("academic_period", "course_identification"): [("201010", "C1", 70)],
        ("person_uid", "academic_period", "course_identification"): [(2, "201010", "C1", 80)],
    }
    out = base
    for i, (keys, rows) in enumerate(shapes.items()):
        schema = ", ".join(
            [f"{k} {'bigint' if k == 'person_uid' else 'string'}" for k in keys] + [f"f{i} int"]
        )
        out = auto_key_join(out, spark.createDataFrame(rows, schema))
    assert out.count() == 3
    assert len(out.columns) == 3 + len(shapes)
    got = {(r[0], r[1]): tuple(r[3:]) for r in out.collect()}
    assert got[(1, "201010")] == (10, 30, 40, 50, None, 70, None)
    assert got[(1, "201020")] == (10, None, None, None, 60, None, None)
    assert got[(2, "201010")] == (20, 30, 40, None, None, 70, 80)


def test_auto_key_join_errors(spark):
    base = spark.createDataFrame([(1, "x")], "person_uid bigint, f string")
    with pytest.raises(ValueError):
        auto_key_join(base, spark.createDataFrame([("a", 1)], "other string, g int"))
    with pytest.raises(ValueError):
        auto_key_join(base, spark.createDataFrame([(1, "y")], "person_uid bigint, f string"))


def test_feature_columns_excludes_identifiers(spark):
    df = spark.createDataFrame(
        [(1, "a", "b", "c", 1.0, 2.0)],
        "person_uid bigint, puid string, academic_period string, x_person_detail_y string, "
        "feat double, person_detail_ double",
    )
    assert feature_columns(df) == ["feat", "person_detail_"]


def test_results_do_not_depend_on_partitioning(spark):
    rows = _history_rows(5)
    df = spark.createDataFrame(rows, "g string, p string, e bigint, v double")
    a = sorted(map(tuple, prior_mean(df.repartition(1), "g", "p", "e", "v").collect()))
    b = sorted(map(tuple, prior_mean(df.repartition(7, "e"), "g", "p", "e", "v").collect()))
    assert a == b


def test_broadcast_only_below_the_limit(spark):
    from featurelab.operators.sizing import broadcast_if_small

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    facts = spark.range(1000).select((F.col("id") % 100).alias("k"))
    plan_small = facts.join(broadcast_if_small(small, max_rows=10), "k")._jdf.queryExecution().analyzed().toString()
    plan_big = facts.join(broadcast_if_small(big, max_rows=10), "k")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_big.lower()


@pytest.mark.parametrize("loads", [1, 3])
def test_grade_merges_in_loads_equal_one_pass(spark, out_dir, loads):
    from conftest import data_dir
    from featurelab.plans.grades import merge_loads, term_gpa_upsert
    from featurelab.sources.tables import SourceTables

    grades = SourceTables(spark, data_dir("sf0.001")).term_gpa
    undated = grades.limit(50).withColumn("activity_date", F.lit(None).cast("timestamp_ntz")).withColumn("person_uid", -F.col("person_uid"))
    grades = grades.unionByName(undated)
    want = term_gpa_upsert(grades)
    got = merge_loads(spark, grades, out_dir, loads)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Older rows and loads that were merged before change nothing.
    again = merge_loads(spark, grades.where("activity_date < date'2020-01-01'"), out_dir, loads)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_merging_nothing_gives_no_grades(spark, out_dir):
    from featurelab.plans.grades import merge_loads
    from featurelab.sources.tables import ddl_schema

    assert merge_loads(spark, spark.createDataFrame([], ddl_schema("term_gpa")), out_dir).count() == 0


def test_rare_repeats_are_grouped_a_bounded_number_of_rows_at_a_time(spark, out_dir):
    """More rows make more tasks, not larger ones, and rows that are equal, nulls included, still meet."""
    rows = spark.range(4000).selectExpr("id % 3900 AS person", "nullif(id % 2, 1) AS half")
    rows.unionByName(rows.limit(100)).write.parquet(f"{out_dir}/rows")
    stored = spark.read.parquet(f"{out_dir}/rows")
    counts = group_rare_repeats(stored, "person", "half", rows=500).agg(F.count(F.lit(1)).alias("n"))
    sizes = [len(part) for part in counts.rdd.glom().collect()]
    assert len(sizes) == 9 and max(sizes) < 1000
    plain = stored.groupBy("person", "half").agg(F.count(F.lit(1)).alias("n"))
    assert counts.exceptAll(plain).isEmpty() and counts.count() == plain.count()
