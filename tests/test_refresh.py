"""Stored tables and their refresh; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from featurelab.operators.assembly import FeatureTable
from featurelab.plans.course_input import build_keyed_input, own_key_check
from featurelab.plans.model_input import BuildStopped
from featurelab.plans.refresh import STORED_NAMES, refresh_model_input
from featurelab.sources.store import TableStore

DAY = dt.date(2027, 1, 6)


def at(days_before):
    return dt.datetime.combine(DAY - dt.timedelta(days=days_before), dt.time(9))


def test_store_reads_the_newest_logged_version(spark, out_dir):
    store = TableStore(spark, out_dir)
    assert store.log().count() == 0
    with pytest.raises(LookupError):
        store.read("a.t")
    store.write("a.t", spark.range(3), at(5))
    store.write("a.t", spark.range(4), at(2), key="id")
    store.write("a.t", spark.range(5), at(9))
    assert store.read("a.t").count() == 4
    assert TableStore(spark, out_dir + "/").log().count() == 3


def test_refresh_rebuilds_what_is_stale_or_missing_and_reuses_the_rest(spark, out_dir):
    store = TableStore(spark, out_dir)
    root = data_dir("sf0.001")
    first = refresh_model_input(spark, root, store, DAY, max_days=10)
    assert first.rebuilt == sorted(STORED_NAMES.values())
    assert refresh_model_input(spark, root, store, DAY, max_days=10).rebuilt == []

    # A fresh table is taken as it stands, here without most persons.
    core = store.read("feat_demo.hs_core_gpa")
    store.write("feat_demo.hs_core_gpa", core.limit(1), dt.datetime.combine(DAY + dt.timedelta(days=5), dt.time()))
    later = refresh_model_input(spark, root, store, DAY + dt.timedelta(days=11), max_days=10)
    assert later.rebuilt == sorted(set(STORED_NAMES.values()) - {"feat_demo.hs_core_gpa"})
    assert later.path != first.path and later.snapshot.count() == first.snapshot.count()
    held = [s.where(F.col("hs_core_gpa").isNotNull()).select("person_uid").distinct().count() for s in (later.snapshot, first.snapshot)]
    assert held[0] <= 1 < held[1]


def test_refresh_stops_on_repeated_person_keys(spark, out_dir):
    store = TableStore(spark, out_dir)
    root = data_dir("sf0.001")
    refresh_model_input(spark, root, store, DAY)
    core = store.read("feat_demo.hs_core_gpa")
    store.write("feat_demo.hs_core_gpa", core.unionByName(core), dt.datetime.combine(DAY, dt.time(8)))
    with pytest.raises(BuildStopped):
        refresh_model_input(spark, root, store, DAY)


def test_tables_join_by_the_keys_they_have(spark, out_dir):
    base = spark.createDataFrame([(1, "201610", "MATH"), (1, "201610", "ARTS"), (2, "201710", "MATH")], "person_uid long, profile_academic_period string, course_identification string")
    by_course = FeatureTable("by_course", spark.createDataFrame([("MATH", 3.0)], "course_identification string, c double"))
    by_period = FeatureTable("by_period", spark.createDataFrame([(1, "201610", 2.0), (2, "201610", 9.0)], "person_uid long, academic_period string, p double"))
    out = build_keyed_input(base, [by_course, by_period], out_dir, "m", "G", DAY)
    assert sorted(map(tuple, out.collect())) == [(1, "201610", "ARTS", None, 2.0), (1, "201610", "MATH", 3.0, 2.0), (2, "201710", "MATH", 3.0, None)]


def test_keyless_and_repeating_tables_are_rejected(spark, out_dir):
    base = spark.createDataFrame([(1, "201610")], "person_uid long, profile_academic_period string")
    with pytest.raises(ValueError, match="none of the keys"):
        build_keyed_input(base, [FeatureTable("x", spark.createDataFrame([(1.0,)], "v double"))], out_dir, "m", "G", DAY)
    twice = FeatureTable("twice", spark.createDataFrame([(1, 1.0), (1, 2.0)], "person_uid long, v double"))
    assert own_key_check([twice]).first()["repeated_keys"] == 1
    with pytest.raises(BuildStopped):
        build_keyed_input(base, [twice], out_dir, "m", "G", DAY)
