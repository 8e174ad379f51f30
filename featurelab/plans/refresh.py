"""The model input from stored feature tables, of which only the stale ones are rebuilt.

``build_model_input`` builds every table anew.  A daily run need not: labels and
features stay in a ``TableStore``, and a refresh rebuilds those that are older
than allowed or were never built, logs each rebuild, and joins what is stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.freshness import stale_by_age, tracked_frame
from featurelab.plans.model_input import (
    BASE_TABLE,
    DEFAULT_MODEL,
    DEFAULT_SCHEMA,
    SOURCE_GROUPS,
    BuildStopped,
    assemble_model_input,
    feature_key_check,
)
from featurelab.sources.sinks import write_snapshot
from featurelab.sources.store import TableStore
from featurelab.sources.tables import SourceTables

GROUP = "XYZ"
#: Where each table of the group is stored.
STORED_NAMES = {
    "outcome_labels": "feat_labels.first_term_labels",
    "demographic_features": "feat_demo.person_feats",
    "school_history_features": "feat_demo.hs_inst_gpa",
    "core_gpa_feature": "feat_demo.hs_core_gpa",
}
DEFAULT_MAX_DAYS = 240


@dataclass
class Refresh:
    snapshot: DataFrame
    path: str
    rebuilt: list[str]


def due_tables(store: TableStore, as_of: dt.date, max_days: int) -> list[str]:
    """The stored names that are stale on ``as_of`` or were never built."""
    audit = stale_by_age(tracked_frame(store.spark, list(STORED_NAMES.values())), store.log(), as_of, max_days)
    return sorted(r["table_name"] for r in audit.where("stale or never_built").select("table_name").collect())


def build_stored_table(store: TableStore, name: str, tables: SourceTables, built_at: dt.datetime) -> None:
    """Build one of the stored tables from the sources, and log the build at ``built_at``."""
    source = {stored: table for table, stored in STORED_NAMES.items()}[name]
    build = next(spec.build for spec in SOURCE_GROUPS[GROUP] if spec.name == source)
    store.write(name, build(tables), built_at, key="person_uid")


def refresh_model_input(
    spark: SparkSession,
    root: str,
    store: TableStore,
    as_of: dt.date,
    max_days: int = DEFAULT_MAX_DAYS,
    schema: str = DEFAULT_SCHEMA,
    model: str = DEFAULT_MODEL,
) -> Refresh:
    """Rebuild the stored tables that are due, then write the dated snapshot from all that are stored.

    Fresh tables keep their rows, so they lack what the sources received since
    their last build.  Rebuilds are logged at the start of ``as_of``: a second
    refresh on that day rebuilds nothing.  Stops before the snapshot if a
    feature table repeats or lacks person keys.
    """
    rebuilt = due_tables(store, as_of, max_days)
    for name in rebuilt:
        build_stored_table(store, name, SourceTables(spark, root), dt.datetime.combine(as_of, dt.time()))

    stored = {table: store.read(name) for table, name in STORED_NAMES.items()}
    checks = feature_key_check({name: df for name, df in stored.items() if name != BASE_TABLE})
    bad = [r["table_name"] for r in checks.where(~F.col("ok")).collect()]
    if bad:
        raise BuildStopped(f"feature tables with repeated or missing person keys: {bad}")
    path = write_snapshot(assemble_model_input(stored, [GROUP]), store.root, schema, model, [GROUP], as_of)
    return Refresh(spark.read.parquet(path), path, rebuilt)
