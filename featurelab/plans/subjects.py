"""High-school transcripts as one row per person with a column for each subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import parse_decimal_text
from featurelab.operators.encoding import pivot_columns
from featurelab.plans.core_gpa import core_school_choice
from featurelab.sources.sinks import output_root, write_keyed
from featurelab.sources.tables import SourceTables

# Subject codes of the transcripts.
SUBJECT_CODES = (
    "ALG1", "ALG2", "ARTS", "BIOL", "CALC", "CHEM", "COMP", "CORE", "ECON", "ENGL",
    "ESCI", "FLAN", "FREN", "GEOM", "GERM", "GOVT", "HLTH", "LATN", "MATH", "MUSC",
    "PCAL", "PHED", "PHYS", "SCIE", "SOCS", "SPAN", "STAT", "TRIG", "USHI", "WHIS",
)


def subject_gpa_features(education: DataFrame, subjects: DataFrame) -> DataFrame:
    """The highest GPA of each subject at the school that also supplies the core GPA.

    Persons without a transcript row of a listed subject there are absent.  The
    pivot runs per person and school, before the join, so a transcript moves
    as one row and the join reuses its partitioning.
    """
    choice = core_school_choice(education).where(F.col("institution").isNotNull())
    names = {code: f"gpa_{code.lower()}" for code in SUBJECT_CODES}
    rows = subjects.where(F.col("institution").isNotNull())
    wide = pivot_columns(rows, ["person_uid", "institution"], "subject", parse_decimal_text("gpa"), names, how=F.max)
    return choice.join(wide, ["person_uid", "institution"]).select("person_uid", *names.values())


def run_subject_gpa_features(spark: SparkSession, root: str) -> DataFrame:
    """Replace the subject feature table, grouped by person, and return it."""
    t = SourceTables(spark, root)
    feats = subject_gpa_features(t.previous_education, t.school_subject)
    return spark.read.parquet(write_keyed(feats, output_root(spark), "features", "subject_gpa_features", "person_uid"))
