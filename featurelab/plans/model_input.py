"""Model input: the label rows with every feature of the chosen source groups.

A source group names feature tables; the first table of group ``XYZ`` (the
labels) is the base, and every other table is left-joined onto it by the
keys it carries.  The result is written as a dated snapshot
``<schema>.<model>_input_table_<groups>_<DD_Mon_YYYY>``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.assembly import DerivedKey, FeatureTable, assemble_features, auto_key_join
from featurelab.operators.cohorts import cohort_filter
from featurelab.operators.freshness import refresh_plan
from featurelab.plans.applications import hs_admit_rate, zip_income
from featurelab.plans.core_gpa import core_gpa_feature
from featurelab.plans.demographics import demographic_features
from featurelab.plans.labels import outcome_labels
from featurelab.plans.rules import INSTITUTIONAL_TERM_END
from featurelab.plans.school_history import PERIOD, SchoolHistory
from featurelab.sources.sinks import (
    drop_entries,
    output_root,
    validate_identifier,
    write_bucketed,
    write_keyed,
    write_snapshot,
)
from featurelab.sources.tables import SourceTables

# Tracked feature tables of the catalogue log: rebuilt daily when older than
# the allowed number of days, or termly when last built in an earlier term.
DAILY_TABLES = (
    "feat_labels.first_term_labels",
    "feat_demo.high_school",
    "feat_demo.hs_inst_gpa",
    "feat_demo.hs_core_gpa",
    "feat_demo.person_feats",
    "feat_demo.zip_income",
    "feat_demo.hs_admit_rate",
)
TERMLY_TABLES = ("feat_demo.profile_feats", "feat_aid.aid_year_level")

AID_COLUMNS = (
    "aid_year",
    "total_offered",
    "total_accepted",
    "pell_eligible_ind",
    "expected_family_contribution",
)

DEFAULT_AS_OF = dt.date(2027, 1, 6)
DEFAULT_MAX_DAYS = 7
DEFAULT_MODEL = "first_term_gpa"
DEFAULT_SCHEMA = "model_inputs"


@dataclass(frozen=True)
class GroupTable:
    """A table of a source group: how to build it and how to join it."""

    name: str
    build: Callable[[SourceTables], DataFrame]
    override: DerivedKey | None = None


def _school_history(t: SourceTables) -> DataFrame:
    return SchoolHistory(t).features()


SOURCE_GROUPS: dict[str, tuple[GroupTable, ...]] = {
    "XYZ": (
        GroupTable("outcome_labels", lambda t: outcome_labels(t.student_profile, t.term_gpa)),
        GroupTable("demographic_features", lambda t: demographic_features(t.person_detail)),
        GroupTable("school_history_features", _school_history),
        GroupTable(
            "core_gpa_feature", lambda t: core_gpa_feature(t.previous_education, t.school_subject)
        ),
    ),
    "AID": (
        GroupTable(
            "fin_aid_year",
            lambda t: t.fin_aid_year.select("person_uid", *AID_COLUMNS),
            override=DerivedKey(),
        ),
    ),
    # What is known of an applicant's high school, as of the term applied for.
    "ZYX": (
        GroupTable("zip_income", lambda t: zip_income(t).withColumnRenamed(PERIOD, "academic_period")),
        GroupTable("hs_admit_rate", lambda t: hs_admit_rate(t).withColumnRenamed(PERIOD, "academic_period")),
    ),
}

BASE_TABLE = "outcome_labels"
#: The label table's name for the period that some feature tables are keyed by.
KEY_ALIAS = {"academic_period": PERIOD}


def validate_groups(groups: Sequence[str], known: Mapping[str, object] = SOURCE_GROUPS) -> list[str]:
    """Reject an empty selection, unknown groups and repeated groups."""
    groups = list(groups)
    if not groups:
        raise ValueError("no source group selected")
    unknown = [g for g in groups if g not in known]
    if unknown:
        raise ValueError(f"unknown source groups: {unknown}")
    if len(set(groups)) != len(groups):
        raise ValueError(f"repeated source groups: {groups}")
    if BASE_TABLE not in [t.name for g in groups for t in known[g]]:
        raise ValueError("the selected groups do not include the label table")
    return groups


def assemble_model_input(
    built: Mapping[str, DataFrame],
    groups: Sequence[str],
    catalog: Mapping[str, tuple[GroupTable, ...]] = SOURCE_GROUPS,
) -> DataFrame:
    """Join the built tables of the groups onto the label base, in group order; its columns come first."""
    specs = [t for g in groups for t in catalog[g]]
    tables = [FeatureTable(s.name, built[s.name], s.override) for s in specs]
    joined = assemble_features(built[BASE_TABLE], tables, key_alias=KEY_ALIAS, base_name=BASE_TABLE)
    own = built[BASE_TABLE].columns
    return joined.select(*own, *[c for c in joined.columns if c not in own])


def aid_year_join(labels: DataFrame, aid: DataFrame) -> DataFrame:
    """Label rows with every aid row of the person whose aid year shares the period's year digits."""
    base = FeatureTable("fin_aid_year", aid.select("person_uid", *AID_COLUMNS), DerivedKey())
    return assemble_features(labels, [base])


def feature_key_check(tables: Mapping[str, DataFrame], key: str = "person_uid") -> DataFrame:
    """Per feature table: rows, persons, NULL keys, repeated persons and ``ok``."""
    parts = []
    for name, df in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(key).alias("persons"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0))
                .cast("bigint")
                .alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1)).alias("repeated_persons"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", (F.col("repeated_persons") == 0) & (F.col("null_keys") == 0))


def feature_null_rates(df: DataFrame) -> DataFrame:
    """Share of NULLs in each column, from one aggregation pass and an unpivot."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        F.col("__rows").alias("row_count"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i + 1).alias("column_position"),
                        F.col(f"__null_{i}").alias("null_rows"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("__c"),
    )
    return stacked.select(
        "__c.column_name",
        "__c.column_position",
        "row_count",
        "__c.null_rows",
        F.when(F.col("row_count") > 0, F.col("__c.null_rows") / F.col("row_count")).alias(
            "null_share"
        ),
    )


def _mean(c: str):
    return F.when(F.count(c) > 0, F.sum(c).cast("double") / F.count(c))


def feature_means_by_period(df: DataFrame) -> DataFrame:
    """Per entry period: rows, rows with a baseline, and means of the school features."""
    return df.groupBy("profile_academic_period").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("hs_inst_gpa").alias("with_baseline"),
        _mean("hs_inst_gpa").alias("mean_hs_inst_gpa"),
        _mean("hs_gpa_vs_hs_inst_gpa_diff").alias("mean_gap"),
        _mean("hs_core_gpa").alias("mean_hs_core_gpa"),
    )


def graded_key_features(grades: DataFrame) -> DataFrame:
    """Joins three feature tables of different key shapes onto graded (person, period) rows."""
    g = cohort_filter(grades, INSTITUTIONAL_TERM_END)
    base = g.select("person_uid", "academic_period").distinct()
    by_person = g.groupBy("person_uid").agg(
        F.count_distinct(F.when(F.col("gpa").isNotNull(), F.col("academic_period"))).alias(
            "graded_terms"
        )
    )
    by_period = g.groupBy("academic_period").agg(_mean("gpa").alias("period_mean_gpa"))
    by_both = g.groupBy("person_uid", "academic_period").agg(F.max("gpa").alias("term_max_gpa"))
    out = base
    for feats in (by_person, by_period, by_both):
        out = auto_key_join(out, feats)
    return out.select("person_uid", "academic_period", "graded_terms", "period_mean_gpa", "term_max_gpa")


# ---------------------------------------------------------------- the build


@dataclass
class BuildResult:
    snapshot: DataFrame
    path: str
    plan: list
    key_checks: list


class BuildStopped(RuntimeError):
    """A pre-build check failed; no snapshot was written."""


def build_model_input(
    spark: SparkSession,
    root: str,
    out_root: str,
    groups: Sequence[str] = ("XYZ",),
    schema: str = DEFAULT_SCHEMA,
    model: str = DEFAULT_MODEL,
    as_of: dt.date = DEFAULT_AS_OF,
    max_days: int = DEFAULT_MAX_DAYS,
    daily: Sequence[str] = DAILY_TABLES,
    termly: Sequence[str] = TERMLY_TABLES,
    external: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Check freshness, build the group tables, assemble and write the snapshot.

    ``external`` supplies tables built elsewhere, in place of the library's own.

    Steps: validate names and groups; compute the refresh plan (bounded by the
    tracked list); build and write every group table in buckets of person,
    so the assembly joins read co-partitioned tables and shuffle nothing; stop
    if a person-keyed feature table repeats or lacks keys; join the tables
    onto the labels in one plan; write the snapshot, replacing a same-day one.
    """
    from featurelab.plans.audits import check_source_schemas

    groups = validate_groups(groups)
    validate_identifier(schema, "schema")
    validate_identifier(model, "model name")
    t = SourceTables(spark, root)
    check_source_schemas(spark, root)
    plan = refresh_plan(
        spark, t.build_log, t.academic_calendar, daily, termly, as_of, max_days
    ).collect()

    external = dict(external or {})
    built: dict[str, DataFrame] = {}
    entries: list[str] = []
    for g in groups:
        for spec in SOURCE_GROUPS[g]:
            if spec.name in external:
                built[spec.name] = external[spec.name]
                continue
            if spec.override is not None:
                built[spec.name] = spec.build(t)
                continue
            built[spec.name], entry = write_bucketed(
                spec.build(t), out_root, "features", spec.name, "person_uid"
            )
            entries.append(entry)

    person_keyed = {
        n: df
        for n, df in built.items()
        if n != BASE_TABLE and (n in _PERSON_KEYED or n in external)
    }
    checks = feature_key_check(person_keyed).collect() if person_keyed else []
    bad = [r["table_name"] for r in checks if not r["ok"]]
    if bad:
        raise BuildStopped(f"feature tables with repeated or missing person keys: {bad}")

    snapshot = assemble_model_input(built, groups)
    path = write_snapshot(snapshot, out_root, schema, model, groups, as_of)
    drop_entries(spark, entries)
    return BuildResult(spark.read.parquet(path), path, plan, checks)


_PERSON_KEYED = ("demographic_features", "school_history_features", "core_gpa_feature", "zip_income", "hs_admit_rate")


# ---------------------------------------------------------------- runners


def run_model_input(spark: SparkSession, root: str) -> DataFrame:
    return build_model_input(spark, root, output_root(spark)).snapshot


def run_model_input_with_aid(spark: SparkSession, root: str) -> DataFrame:
    return build_model_input(spark, root, output_root(spark), groups=("XYZ", "AID")).snapshot


def run_model_input_external_groups(spark: SparkSession, root: str) -> DataFrame:
    """The model input with the income around each person's high school and its admission rate."""
    return build_model_input(spark, root, output_root(spark), groups=("XYZ", "ZYX")).snapshot


def run_aid_year_join(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return aid_year_join(outcome_labels(t.student_profile, t.term_gpa), t.fin_aid_year)


def run_auto_key_join(spark: SparkSession, root: str) -> DataFrame:
    return graded_key_features(SourceTables(spark, root).term_gpa)


def _xyz_tables(t: SourceTables) -> dict[str, DataFrame]:
    return {s.name: s.build(t) for s in SOURCE_GROUPS["XYZ"]}


def run_feature_key_check(spark: SparkSession, root: str) -> DataFrame:
    built = _xyz_tables(SourceTables(spark, root))
    return feature_key_check({n: df for n, df in built.items() if n in _PERSON_KEYED})


def _xyz_input(spark: SparkSession, root: str) -> DataFrame:
    return assemble_model_input(_xyz_tables(SourceTables(spark, root)), ["XYZ"])


def run_feature_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return feature_null_rates(_xyz_input(spark, root))


def run_feature_means_by_period(spark: SparkSession, root: str) -> DataFrame:
    return feature_means_by_period(_xyz_input(spark, root))
