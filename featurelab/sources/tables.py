"""Source tables of the feature pipeline.

Each source is a Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy:
Catalyst prunes columns and pushes filters into the scan, so a job that needs
three columns of ``term_gpa`` reads only those three.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Expected columns and Spark SQL types of the ten source tables.
EXPECTED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "student_profile": [
        ("person_uid", "bigint"),
        ("profile_academic_period", "string"),
        ("profile_level", "string"),
        ("profile_reporting_campus", "string"),
        ("profile_admissions_population", "string"),
        ("profile_firstime_fulltime_ind", "string"),
    ],
    "term_gpa": [
        ("person_uid", "bigint"),
        ("id", "string"),
        ("academic_period", "string"),
        ("gpa", "decimal(9,4)"),
        ("gpa_type", "string"),
        ("freeze_event", "string"),
        ("academic_study_value", "string"),
        ("activity_date", "timestamp_ntz"),
    ],
    "previous_education": [
        ("person_uid", "bigint"),
        ("institution", "string"),
        ("institution_type", "string"),
        ("secondary_school_grad_date", "date"),
        ("school_gpa", "string"),
    ],
    "school_subject": [
        ("person_uid", "bigint"),
        ("institution", "string"),
        ("subject", "string"),
        ("gpa", "string"),
    ],
    "person_detail": [
        ("person_uid", "bigint"),
        ("citizenship_ind", "string"),
        ("gender", "string"),
        ("reporting_ethnicity_code", "string"),
    ],
    "fin_aid_year": [
        ("person_uid", "bigint"),
        ("aid_year", "string"),
        ("total_offered", "decimal(12,2)"),
        ("total_accepted", "decimal(12,2)"),
        ("pell_eligible_ind", "string"),
        ("expected_family_contribution", "bigint"),
    ],
    "institution": [
        ("institution", "string"),
        ("institution_desc", "string"),
        ("nation", "string"),
        ("state_province", "string"),
    ],
    "school_cluster": [
        ("institution", "string"),
        ("cluster", "string"),
    ],
    "academic_calendar": [
        ("academic_period", "string"),
        ("academic_period_desc", "string"),
        ("start_date", "date"),
        ("end_date", "date"),
    ],
    "build_log": [
        ("table_name", "string"),
        ("action", "string"),
        ("object_type", "string"),
        ("built_at", "timestamp_ntz"),
    ],
}

SOURCE_TABLES: tuple[str, ...] = tuple(EXPECTED_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named source table from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def ddl_schema(name: str) -> str:
    """DDL string of a source table's expected schema, for streaming reads."""
    return ", ".join(f"`{c}` {t}" for c, t in EXPECTED_SCHEMAS[name])


class SourceTables:
    """Lazy accessor for the source tables under one folder.

    ``SourceTables(spark, root).term_gpa`` reads ``<root>/term_gpa.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def get(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @cached_property
    def student_profile(self) -> DataFrame:
        return self.get("student_profile")

    @cached_property
    def term_gpa(self) -> DataFrame:
        return self.get("term_gpa")

    @cached_property
    def previous_education(self) -> DataFrame:
        return self.get("previous_education")

    @cached_property
    def school_subject(self) -> DataFrame:
        return self.get("school_subject")

    @cached_property
    def person_detail(self) -> DataFrame:
        return self.get("person_detail")

    @cached_property
    def fin_aid_year(self) -> DataFrame:
        return self.get("fin_aid_year")

    @cached_property
    def institution(self) -> DataFrame:
        return self.get("institution")

    @cached_property
    def school_cluster(self) -> DataFrame:
        return self.get("school_cluster")

    @cached_property
    def academic_calendar(self) -> DataFrame:
        return self.get("academic_calendar")

    @cached_property
    def build_log(self) -> DataFrame:
        return self.get("build_log")
