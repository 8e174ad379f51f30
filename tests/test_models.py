"""Held-out quality of the two models: trained on cohorts before the split
period, measured on the split period and later."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from conftest import data_dir
from featurelab.plans.models import (
    SPLIT_PERIOD,
    load_model_input,
    feature_frame,
    split_by_period,
    train_gpa_model,
    train_probation_model,
)


@pytest.fixture(scope="module")
def model_input(spark):
    return load_model_input(spark, data_dir("sf0.01"))


def test_training_rows_come_before_the_split(model_input):
    train, score = split_by_period(model_input, "probation_ind")
    assert train.where(F.col("profile_academic_period") >= SPLIT_PERIOD).count() == 0
    assert score.where(F.col("profile_academic_period") < SPLIT_PERIOD).count() == 0
    assert score.count() == model_input.where(F.col("profile_academic_period") >= SPLIT_PERIOD).count()


def test_probation_auc(model_input):
    train, score = split_by_period(model_input, "probation_ind")
    scored = (
        train_probation_model(train)
        .transform(feature_frame(score))
        .where(F.col("probation_ind").isNotNull())
        .select(
            vector_to_array("probability")[1].alias("score"),
            F.col("probation_ind").cast("double").alias("label"),
        )
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.68


def test_gpa_rmse_beats_the_training_mean(model_input):
    train, score = split_by_period(model_input, "first_term_term_gpa")
    mean = train.agg(F.avg(F.col("first_term_term_gpa").cast("double"))).first()[0]
    known = (
        train_gpa_model(train)
        .transform(feature_frame(score))
        .where(F.col("first_term_term_gpa").isNotNull())
        .select(F.col("prediction"), F.col("first_term_term_gpa").cast("double").alias("y"))
    )
    r = known.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("y")) ** 2)).alias("baseline"),
    ).first()
    assert r["model"] <= 0.95 * r["baseline"]
