"""Models trained on the model input of earlier cohorts and applied to later ones.

Training uses only rows whose entry period is before the split period, so
no label or GPA of a scored row reaches the model.  Missing feature values
are imputed with training medians and also flagged by indicator columns, so
no row is dropped.

The student's own high-school GPA is the strongest signal; the model input
carries it as the gap to the school baseline, so it is recovered as
gap + baseline.  High-school GPAs arrive on a 4-point or a 100-point scale;
values above 5 are read as percentages and divided by 25.  Features are
standardised and fed to a logistic regression (probation) or a linear
regression (GPA).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.plans.model_input import SOURCE_GROUPS, assemble_model_input
from featurelab.plans.rules import DEMOGRAPHIC_INDICATORS
from featurelab.sources.sinks import new_version, output_root, replace_table
from featurelab.sources.tables import SourceTables

SPLIT_PERIOD = "202210"
# Above this a high-school GPA is on a 100-point scale.
PERCENT_SCALE_CUT = 5.0
PERCENT_TO_FOUR_POINT = 25.0

DERIVED_FEATURES = ("hs_gpa_4pt", "hs_core_gpa_4pt", "hs_inst_gpa", "num_students_for_inst_gpa")
MODEL_FEATURES = (*DEMOGRAPHIC_INDICATORS, *DERIVED_FEATURES)


def four_point(c):
    """A high-school GPA on the 4-point scale (percentages divided by 25)."""
    return F.when(c > F.lit(PERCENT_SCALE_CUT), c / F.lit(PERCENT_TO_FOUR_POINT)).otherwise(c)


def feature_frame(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Derived features as doubles plus a 0/1 missing flag per feature."""
    derived = df.select(
        "*",
        four_point(
            F.col("hs_gpa_vs_hs_inst_gpa_diff").cast("double") + F.col("hs_inst_gpa").cast("double")
        ).alias("hs_gpa_4pt"),
        four_point(F.col("hs_core_gpa").cast("double")).alias("hs_core_gpa_4pt"),
    )
    return derived.select(
        "*",
        *[F.col(c).cast("double").alias(f"__x_{c}") for c in features],
        *[F.col(c).isNull().cast("double").alias(f"__m_{c}") for c in features],
    )


def _pipeline(features: Sequence[str], estimator) -> Pipeline:
    raw = [f"__x_{c}" for c in features]
    filled = [f"__f_{c}" for c in features]
    flags = [f"__m_{c}" for c in features]
    return Pipeline(
        stages=[
            Imputer(inputCols=raw, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled + flags, outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features"),
            estimator,
        ]
    )


def split_by_period(df: DataFrame, target: str, split: str = SPLIT_PERIOD):
    """Training rows: earlier periods with a known target.  Scored rows: the split period and later."""
    period = F.col("profile_academic_period")
    train = df.where((period < F.lit(split)) & F.col(target).isNotNull())
    score = df.where(period >= F.lit(split))
    return train, score


def train_probation_model(train: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", regParam=0.01)
    data = feature_frame(train).withColumn("__label", F.col("probation_ind").cast("double"))
    return _pipeline(features, lr).fit(data)


def score_probation(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(feature_frame(rows))
    return out.select(
        "person_uid",
        "profile_academic_period",
        vector_to_array("probability")[1].alias("probation_score"),
    )


def train_gpa_model(train: DataFrame) -> PipelineModel:
    reg = LinearRegression(featuresCol="__features", labelCol="__label", regParam=0.01)
    data = feature_frame(train).withColumn("__label", F.col("first_term_term_gpa").cast("double"))
    return _pipeline(MODEL_FEATURES, reg).fit(data)


def predict_gpa(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(feature_frame(rows))
    return out.select("person_uid", "profile_academic_period", F.col("prediction").alias("predicted_gpa"))


def load_model_input(spark: SparkSession, root: str) -> DataFrame:
    """The XYZ model input, persisted: training and scoring both read it."""
    t = SourceTables(spark, root)
    built = {s.name: s.build(t) for s in SOURCE_GROUPS["XYZ"]}
    return assemble_model_input(built, ["XYZ"]).persist(StorageLevel.MEMORY_AND_DISK)


def run_probation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on earlier cohorts, save the model, write and return the scores of later ones."""
    train, score = split_by_period(load_model_input(spark, root), "probation_ind")
    model = train_probation_model(train)
    out = output_root(spark)
    model.save(new_version(out, "models", "probation_risk_model"))
    path = replace_table(score_probation(model, score), out, "scores", "probation_risk")
    return spark.read.parquet(path)


def run_first_term_gpa_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on earlier cohorts, save the model, write and return predictions for later ones."""
    train, score = split_by_period(load_model_input(spark, root), "first_term_term_gpa")
    model = train_gpa_model(train)
    out = output_root(spark)
    model.save(new_version(out, "models", "first_term_gpa_model"))
    path = replace_table(predict_gpa(model, score), out, "scores", "first_term_gpa")
    return spark.read.parquet(path)
