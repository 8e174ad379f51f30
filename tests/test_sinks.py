"""Table sinks, snapshot names and the model input build."""

from concurrent.futures import ThreadPoolExecutor
import datetime as dt
import os

import pytest

from conftest import data_dir
from pyspark.sql import functions as F
from featurelab.plans.model_input import build_model_input, validate_groups
from featurelab.plans.demographics import run_demographic_features
from featurelab.plans.model_input import run_model_input
from featurelab.sources.sinks import latest_version, replace_table, snapshot_name, validate_identifier, write_keyed, write_snapshot


def test_snapshot_name():
    assert snapshot_name("gpa_model", ["XYZ"], dt.date(2019, 3, 7)) == "gpa_model_input_table_XYZ_07_Mar_2019"
    assert snapshot_name("m", ["XYZ", "AID"], dt.date(2024, 12, 25)) == "m_input_table_XYZ_AID_25_Dec_2024"


@pytest.mark.parametrize("bad", ["", "1abc", "a-b", "a.b", "x; drop table y", None])
def test_invalid_identifiers(bad):
    with pytest.raises(ValueError):
        validate_identifier(bad)


@pytest.mark.parametrize("groups", [[], ["XYZ", "XYZ"], ["NOPE"], ["AID"]])
def test_invalid_groups(groups):
    with pytest.raises(ValueError):
        validate_groups(groups)


def test_keyed_write_round_trip_and_same_day_replace(spark, out_dir):
    df = spark.range(100).selectExpr("id % 7 as person_uid", "id as v")
    path = write_keyed(df, out_dir, "s", "t", "person_uid", 4)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    day = dt.date(2020, 1, 2)
    p1 = write_snapshot(df, out_dir, "s", "m", ["XYZ"], day)
    p2 = write_snapshot(df.limit(3), out_dir, "s", "m", ["XYZ"], day)
    newest = latest_version(spark, out_dir, "s", snapshot_name("m", ["XYZ"], day))
    assert newest.endswith(p2) and p1 != p2
    assert spark.read.parquet(newest).count() == 3
    files = [f for f in os.listdir(p2) if f.endswith(".parquet")]
    assert 1 <= len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_model_input_build(spark, out_dir):
    res = build_model_input(spark, data_dir("sf0.001"), out_dir, as_of=dt.date(2019, 3, 7))
    assert "/model_inputs/first_term_gpa_input_table_XYZ_07_Mar_2019/version-" in res.path
    assert len(res.snapshot.columns) == 32
    assert all(r["ok"] for r in res.key_checks)
    assert {r["refresh_rule"] for r in res.plan} == {"age", "term"}
    labels = spark.read.parquet(latest_version(spark, out_dir, "features", "outcome_labels"))
    assert res.snapshot.count() == labels.count()


def test_scale_settings_size_partitions_to_the_input():
    from featurelab.sources.session import scale_settings

    small = scale_settings(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024**4, cores=8000, target_mb=256)
    # 100 TB over 256 MB partitions is 409,600 partitions: 52 waves of 8000 slots
    assert big["spark.sql.shuffle.partitions"] == str(52 * 8000)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_tune_session_reads_sizes_from_metadata(spark):
    from conftest import data_dir
    from featurelab.sources.session import input_bytes, tune_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, data_dir("sf0.001")) > 0
        applied = tune_session(spark, data_dir("sf0.001"), keep=["spark.sql.files.maxPartitionBytes"])
        assert "spark.sql.files.maxPartitionBytes" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == applied["spark.sql.shuffle.partitions"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_failed_write_keeps_the_table_readable(spark, out_dir):
    replace_table(spark.range(3), out_dir, "s", "kept")
    broken = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_table(broken, out_dir, "s", "kept")
    assert spark.read.parquet(latest_version(spark, out_dir, "s", "kept")).count() == 3
    assert latest_version(spark, out_dir, "s", "absent") is None


def test_builds_and_single_jobs_run_at_the_same_time(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs = [run_model_input, run_model_input, run_demographic_features]
    with ThreadPoolExecutor(3) as pool:
        counts = list(pool.map(lambda job: job(spark, root).count(), jobs))
    assert counts[0] == counts[1] > 0
    assert counts[2] > 0


def test_names_with_a_final_newline_are_rejected():
    with pytest.raises(ValueError):
        validate_identifier("model_inputs\n")
