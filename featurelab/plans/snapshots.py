"""Dated snapshots of the model input as past extracts gave them, and what changed between two.

A rebuild can change rows that a model was trained on: grades are corrected,
and wrong profile rows are dropped from later extracts.  ``snapshot_diff`` lists
every person and period whose stored rows differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.plans.model_input import DEFAULT_AS_OF, DEFAULT_MODEL, DEFAULT_SCHEMA, SOURCE_GROUPS, assemble_model_input
from featurelab.plans.school_history import PERIOD
from featurelab.sources.sinks import output_root, write_snapshot
from featurelab.sources.tables import SourceTables

GROUP = "XYZ"
KEYS = ("person_uid", PERIOD)
#: Doubles closer than this count as equal.
TOLERANCE = 1e-9
BEFORE = dt.date(2026, 1, 6)


def extract_of(spark: SparkSession, root: str, day: dt.date) -> SourceTables:
    """The sources as extracted on ``day``: without grades loaded later, and with profile rows removed later."""
    t = SourceTables(spark, root)
    t.term_gpa = t.term_gpa.where(F.to_date("activity_date") <= F.lit(day))
    removed = t.get("profile_removed").where(F.col("removed_on") > F.lit(day))
    t.student_profile = t.student_profile.unionByName(removed.select(*t.student_profile.columns))
    return t


def write_model_input(tables: SourceTables, out_root: str, day: dt.date) -> str:
    """Build the model input from ``tables`` and store it as the snapshot of ``day``."""
    built = {spec.name: spec.build(tables) for spec in SOURCE_GROUPS[GROUP]}
    return write_snapshot(assemble_model_input(built, [GROUP]), out_root, DEFAULT_SCHEMA, DEFAULT_MODEL, [GROUP], day)


def _same(a: Column, b: Column, kind: str) -> Column:
    equal = a.eqNullSafe(b)
    return equal | F.coalesce(F.abs(a - b) < TOLERANCE, F.lit(False)) if kind == "double" else equal


def snapshot_diff(old: DataFrame, new: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The keys whose rows, repeats counted, differ between two tables of the same columns.

    ``change`` is ``added``, ``removed`` or ``changed``.  For changed keys,
    ``changed_columns`` names the columns whose sets of values differ; it is
    empty if only repeats or combinations do.  NULL counts as a value, and keys
    are never NULL.  Equal rows are counted before they are gathered, so a
    key that repeats a row many times costs one row.
    """
    kinds = {c: t for c, t in new.dtypes if c not in keys}
    # Exact columns sort first, so that doubles within the tolerance don't reorder rows.
    order = sorted(kinds, key=lambda c: kinds[c] == "double")

    def gathered(df: DataFrame, name: str) -> DataFrame:
        counted = df.groupBy(*keys, *kinds).agg(F.count(F.lit(1)).alias("__n"))
        rows = F.sort_array(F.collect_list(F.struct(*order, "__n"))).alias(name)
        return counted.groupBy(*keys).agg(rows, F.sum("__n").alias(f"{name}_rows"))

    both = gathered(old, "old").join(gathered(new, "new"), list(keys), "full")

    def equal_rows(a: Column, b: Column) -> Column:
        out = a["__n"] == b["__n"]
        for c in order:
            out = out & _same(a[c], b[c], kinds[c])
        return out

    def differs(c: str) -> Column:
        within = lambda x, rows: F.exists(rows, lambda r: _same(x[c], r[c], kinds[c]))
        one_way = lambda a, b: F.forall(a, lambda x: within(x, F.col(b)))
        return ~(one_way("old", "new") & one_way("new", "old"))

    same = (F.size("old") == F.size("new")) & F.forall(F.zip_with("old", "new", equal_rows), lambda x: x)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    columns = F.concat_ws(",", *[F.when(differs(c), c) for c in kinds])
    changed = both.where(F.col("old").isNull() | F.col("new").isNull() | ~same).withColumn("change", change)
    return changed.select(
        *keys,
        "change",
        *[F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in ("old", "new")],
        F.when(F.col("change") == "changed", columns).alias("changed_columns"),
    )


def run_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshots of two days a year apart, and compare them as stored."""
    paths = [write_model_input(extract_of(spark, root, day), output_root(spark), day) for day in (BEFORE, DEFAULT_AS_OF)]
    return snapshot_diff(*[spark.read.parquet(path) for path in paths])
