"""High schools grouped by academic profile.

The result can serve as the cluster table that school baselines fall back on
when a school has too few earlier entrants.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import parse_decimal_text
from featurelab.operators.cohorts import exclude_codes
from featurelab.operators.encoding import pivot_columns
from featurelab.plans.rules import HIGH_SCHOOL_TYPE, UNKNOWN_SCHOOL_CODES
from featurelab.sources.sinks import output_root, write_keyed
from featurelab.sources.tables import SourceTables

CLUSTERS = 20
TOP_GPA = 4
SUBJECT_MEANS = {"CORE": "mean_core_gpa", "MATH": "mean_math_gpa", "ENGL": "mean_engl_gpa"}
MEANS = ("mean_hs_gpa", *SUBJECT_MEANS.values())


def _known_gpa(col: str):
    """The GPA as a number; NULL above 4, where another scale was used."""
    gpa = parse_decimal_text(col)
    return F.when(gpa <= TOP_GPA, gpa)


def _mean(value):
    return F.when(F.count(value) > 0, F.sum(value).cast("double") / F.count(value))


def school_profiles(education: DataFrame, subjects: DataFrame) -> DataFrame:
    """Mean high-school, core, mathematics and English GPA of each known high school that has all four."""
    schools = exclude_codes(education.where(F.col("institution_type") == HIGH_SCHOOL_TYPE), "institution", UNKNOWN_SCHOOL_CODES)
    overall = schools.groupBy("institution").agg(_mean(_known_gpa("school_gpa")).alias("mean_hs_gpa"))
    by_subject = pivot_columns(subjects, ["institution"], "subject", _known_gpa("gpa"), SUBJECT_MEANS, how=_mean)
    return overall.join(by_subject, "institution").dropna(subset=list(MEANS)).select("institution", *MEANS)


def cluster_schools(profiles: DataFrame, clusters: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """``profiles`` with a ``cluster`` label: at most ``clusters`` groups by k-means over the standardised means.

    A table without schools gives none.
    """
    if profiles.isEmpty():
        return profiles.select("institution", F.lit(None).cast("string").alias("cluster"), *MEANS)
    steps = [
        VectorAssembler(inputCols=list(MEANS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=clusters, seed=seed, maxIter=50, initSteps=5, predictionCol="group"),
    ]
    found = Pipeline(stages=steps).fit(profiles).transform(profiles)
    return found.select("institution", F.format_string("HSC%04d", "group").alias("cluster"), *MEANS)


def run_high_school_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Replace the school-to-cluster table and return it; the profiles are stored first, as k-means reads them often."""
    t = SourceTables(spark, root)
    out = output_root(spark)
    profiles = spark.read.parquet(write_keyed(school_profiles(t.previous_education, t.school_subject), out, "features", "school_profiles", "institution"))
    return spark.read.parquet(write_keyed(cluster_schools(profiles), out, "features", "high_school_clusters", "institution"))
