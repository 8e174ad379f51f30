"""Reading source tables and writing result tables."""

from featurelab.sources.sinks import (
    output_root,
    replace_table,
    snapshot_name,
    validate_identifier,
    write_keyed,
    write_snapshot,
)
from featurelab.sources.tables import EXPECTED_SCHEMAS, SOURCE_TABLES, SourceTables, scan_table

__all__ = [
    "EXPECTED_SCHEMAS",
    "SOURCE_TABLES",
    "SourceTables",
    "output_root",
    "replace_table",
    "scan_table",
    "snapshot_name",
    "validate_identifier",
    "write_keyed",
    "write_snapshot",
]
