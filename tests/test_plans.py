"""Physical-plan properties of the five jobs and the point-in-time law."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from featurelab.plans.core_gpa import core_gpa_feature
from featurelab.plans.demographics import demographic_features
from featurelab.plans.labels import outcome_labels
from featurelab.plans.model_input import SOURCE_GROUPS, assemble_model_input
from featurelab.plans.point_in_time import sums_by_first_start
from featurelab.plans.school_history import SchoolHistory, first_term_history, level_history
from featurelab.sources.tables import SourceTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return SourceTables(spark, data_dir("sf0.001"))


def _jobs(t):
    built = {s.name: s.build(t) for s in SOURCE_GROUPS["XYZ"]}
    return {
        "outcome_labels": outcome_labels(t.student_profile, t.term_gpa),
        "demographic_features": demographic_features(t.person_detail),
        "core_gpa_feature": core_gpa_feature(t.previous_education, t.school_subject),
        "school_history_features": SchoolHistory(t).features(),
        "model_input": assemble_model_input(built, ["XYZ"]),
    }


def test_jobs_have_no_python_and_no_products(tables):
    for name, df in _jobs(tables).items():
        plan = _plan(df)
        for node in PYTHON_NODES + PRODUCT_NODES:
            assert node not in plan, f"{name} plan contains {node}"


def test_label_filters_reach_the_scan(tables):
    plan = _plan(outcome_labels(tables.student_profile, tables.term_gpa))
    assert "EqualTo(freeze_event,TERM_END)" in plan
    assert "EqualTo(gpa_type,I)" in plan
    assert "EqualTo(profile_level,UG)" in plan


def test_scans_read_only_needed_columns(tables):
    plan = _plan(demographic_features(tables.person_detail))
    assert "ReadSchema: struct<person_uid:bigint,citizenship_ind:string,gender:string,reporting_ethnicity_code:string>" in plan
    plan = _plan(core_gpa_feature(tables.previous_education, tables.school_subject))
    assert "school_gpa" not in plan


def test_grades_are_read_once_for_all_levels(tables):
    history = first_term_history(SchoolHistory(tables).latest, tables.term_gpa, tables.school_cluster, carry=["activity_date"])
    assert _plan(level_history(history)).count("term_gpa.parquet") == 1


def test_grades_are_read_once_for_sums_by_term_start(tables):
    history = first_term_history(SchoolHistory(tables).latest, tables.term_gpa, tables.school_cluster, carry=["activity_date"])
    assert _plan(sums_by_first_start(history, tables.academic_calendar)).count("term_gpa.parquet") == 1


def test_changing_grades_of_a_period_changes_no_earlier_feature(spark, tables):
    base = SchoolHistory(tables).features()
    cut = "201810"

    class Shifted(SourceTables):
        @property
        def term_gpa(self):
            g = super().term_gpa
            return g.withColumn(
                "gpa",
                F.when(
                    F.col("academic_period") == cut, (F.lit(4) - F.col("gpa")).cast("decimal(9,4)")
                ).otherwise(F.col("gpa")),
            )

    moved = SchoolHistory(Shifted(spark, tables.root)).features()
    early = F.col("profile_academic_period") <= cut
    a = sorted(map(tuple, base.where(early).collect()), key=str)
    b = sorted(map(tuple, moved.where(early).collect()), key=str)
    assert a == b
    late_a = sorted(map(tuple, base.where(~early).collect()), key=str)
    late_b = sorted(map(tuple, moved.where(~early).collect()), key=str)
    assert late_a != late_b


def test_bucketed_group_tables_join_without_a_shuffle(spark, tables, out_dir):
    from featurelab.sources.sinks import write_bucketed

    built = {
        s.name: write_bucketed(s.build(tables), out_dir, "features", s.name, "person_uid", num_buckets=4)[0]
        for s in SOURCE_GROUPS["XYZ"]
    }
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        # no broadcast, as when the tables are large
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = _plan(assemble_model_input(built, ["XYZ"]))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("SortMergeJoin") == 3
    assert "Exchange" not in plan
