"""Result tables.

Outputs are Parquet datasets under an output root, ``<root>/<schema>/<table>``.
The root is an argument; ``output_root(spark)`` supplies the session's
``featurelab.output.root`` setting, or else its warehouse directory, which on a
cluster is shared storage.

Every write goes to a new version folder of its table, and nothing is
overwritten: jobs that write a table at the same time do not disturb each other
or its readers, and a failed write leaves the versions before it readable.
``latest_version`` finds the newest version whose write ended well.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# English month abbreviations used in snapshot date stamps, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

OUTPUT_ROOT_SETTING = "featurelab.output.root"


def output_root(spark: SparkSession) -> str:
    """Where result tables go: the session's setting, else its warehouse directory."""
    root = spark.conf.get(OUTPUT_ROOT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def validate_identifier(name: str, what: str = "identifier") -> str:
    """Check that ``name`` is a plain SQL identifier (letters, digits, underscores)."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"invalid {what}: {name!r}")
    return name


def table_location(root: str, schema: str, table: str) -> str:
    schema = validate_identifier(schema, "schema")
    table = validate_identifier(table, "table name")
    return f"{root.rstrip('/')}/{schema}/{table}"


def new_version(root: str, schema: str, table: str) -> str:
    """A folder for a table's next version; later versions have greater names."""
    now = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_location(root, schema, table)}/version-{now}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str, schema: str, table: str) -> str | None:
    """The folder of a table's newest complete version, or None if it has none."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_location(root, schema, table)}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((str(f.getPath().getParent()) for f in found or ()), default=None)


def replace_table(df: DataFrame, root: str, schema: str, table: str) -> str:
    """Replace ``schema.table`` in full with the rows of ``df``; returns the new version's path."""
    path = new_version(root, schema, table)
    df.write.parquet(path)
    return path


def write_keyed(
    df: DataFrame,
    root: str,
    schema: str,
    table: str,
    key: Sequence[str] | str,
    num_partitions: int | None = None,
) -> str:
    """Replace a table with its rows grouped by ``key``.

    Rows are hash-partitioned on the key and sorted within each file, so every
    key lives in one file and Parquet row-group min/max statistics prune
    lookups by key within it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = new_version(root, schema, table)
    df.repartition(n, *keys).sortWithinPartitions(*keys).write.parquet(path)
    return path


def bucketed_name(path: str) -> str:
    """The catalog entry of a bucketed table's version."""
    schema, table, version = path.split("/")[-3:]
    return validate_identifier(f"{schema}_{table}_{version.rpartition('-')[2]}", "table name")


def write_bucketed(
    df: DataFrame,
    root: str,
    schema: str,
    table: str,
    key: Sequence[str] | str,
    num_buckets: int | None = None,
) -> tuple[DataFrame, str]:
    """Replace a table stored in buckets of ``key``; returns it read back, and its catalog entry.

    Tables bucketed the same way on the same key join without a shuffle:
    Spark reads each bucket as a partition already hash-partitioned by the
    key.  The files live under the output root like every other table; a
    catalog entry of the version's own, named ``<schema>_<table>_<version>``,
    records the bucket layout.  ``drop_entries`` removes it when it is read no more.
    """
    keys = [key] if isinstance(key, str) else list(key)
    spark = df.sparkSession
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_version(root, schema, table)
    name = bucketed_name(path)
    (
        df.repartition(n, *keys)
        .write.bucketBy(n, *keys)
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name), name


def drop_entries(spark: SparkSession, names: Sequence[str]) -> None:
    """Remove catalog entries that ``write_bucketed`` made; the files stay."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {validate_identifier(name)}")


def snapshot_name(model: str, groups: Sequence[str], as_of: dt.date) -> str:
    """``<model>_input_table_<groups>_<DD_Mon_YYYY>``, validated."""
    if not groups:
        raise ValueError("at least one source group is needed")
    stamp = f"{as_of.day:02d}_{MONTH_ABBREVIATIONS[as_of.month - 1]}_{as_of.year:04d}"
    name = f"{model}_input_table_{'_'.join(groups)}_{stamp}"
    return validate_identifier(name, "snapshot name")


def write_snapshot(
    df: DataFrame,
    root: str,
    schema: str,
    model: str,
    groups: Sequence[str],
    as_of: dt.date,
    key: str | None = "person_uid",
) -> str:
    """Write a dated snapshot; a rerun on the same day adds a version that takes its place."""
    name = snapshot_name(validate_identifier(model, "model name"), groups, as_of)
    if key:
        return write_keyed(df, root, schema, name, key)
    return replace_table(df, root, schema, name)
