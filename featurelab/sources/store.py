"""Stored result tables that later runs find again by name, with a log of their builds.

A table is named ``schema.table``.  Each build adds a version of it and then an
entry in the log; readers take the version of the newest entry.  A build that
fails before its entry is written leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.sources.sinks import latest_version, replace_table, table_location, write_keyed

LOG_TABLE = ("catalogue", "table_builds")
LOG_SCHEMA = "table_name string, action string, object_type string, built_at timestamp_ntz, version string"


class TableStore:
    """The tables under one output root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """Every build, in the form of a catalogue log; empty for a new store."""
        if latest_version(self.spark, self.root, *LOG_TABLE) is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{table_location(self.root, *LOG_TABLE)}/version-*")

    def write(self, name: str, df: DataFrame, built_at: dt.datetime, key: str | None = None) -> None:
        """Store ``df`` as the newest version of ``name``, grouped by ``key`` if given, and log the build."""
        schema, _, table = name.partition(".")
        path = write_keyed(df, self.root, schema, table, key) if key else replace_table(df, self.root, schema, table)
        entry = (name, "CREATE", "TABLE", built_at, path.rpartition("/")[2])
        replace_table(self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1), self.root, *LOG_TABLE)

    def read(self, name: str) -> DataFrame:
        """The newest logged version of ``name``."""
        schema, _, table = name.partition(".")
        newest = self.log().where(F.col("table_name") == name).agg(F.max(F.struct("built_at", "version"))).first()[0]
        if newest is None:
            raise LookupError(f"table {name} was never built")
        return self.spark.read.parquet(f"{table_location(self.root, schema, table)}/{newest['version']}")
