"""The model input with admission rates and incomes, and how their texts are read; rows built here are made up."""

import pytest

from conftest import data_dir
from featurelab.plans.applications import five_digit_zip, hs_admit_rate, published_income, zip_income
from featurelab.plans.model_input import run_model_input, run_model_input_external_groups
from featurelab.sources.tables import SourceTables


def test_both_tables_join_by_person_and_period(spark):
    d = data_dir("sf0.001")
    base, wide = run_model_input(spark, d), run_model_input_external_groups(spark, d)
    added = ["hs_zip_income", "hs_zip_survey_year", "hs_decided_applications", "hs_admit_rate"]
    assert wide.columns == [*base.columns, *added]
    kept = wide.select(*base.columns)
    assert base.exceptAll(kept).count() == 0 and kept.exceptAll(base).count() == 0
    t = SourceTables(spark, d)
    own = {(r[0], r[1]): tuple(r[2:]) for r in zip_income(t).join(hs_admit_rate(t), ["person_uid", "profile_academic_period"]).collect()}
    rows = wide.select("person_uid", "profile_academic_period", *added).collect()
    assert any(r[5] is not None for r in rows)
    assert all(tuple(r[2:]) == own.get((r[0], r[1]), (None,) * 4) for r in rows)


@pytest.mark.parametrize(
    ("read", "texts"),
    [
        (five_digit_zip, {"47906": "47906", " 2139-0012 ": "02139", "7": "00007", "479061": None, "": None, "-12": None, "4790a": None, "12 -3": None, None: None}),
        (published_income, {"61,234": 61234, "250,000+": 250000, "2,500-": 2500, "-": None, "": None, "1++": None, "+1": None, "1.5": None, None: None}),
    ],
)
def test_published_texts(spark, read, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", read("t").alias("v"))
    assert {r.t: r.v for r in df.collect()} == texts
