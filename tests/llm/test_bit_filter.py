import numpy as np

from featurelab.llm import bit_filter as filters
from featurelab.llm.bit_filter import bit_filter, may_hold


def test_filter_passes_all_its_values_and_few_others(spark, monkeypatch):
    values = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 5_000)
    df = spark.createDataFrame([(int(v),) for v in values], "v long").repartition(3)
    others = np.arange(20_000)
    words = bit_filter(df, "v").value
    assert may_hold(words, values).all() and may_hold(words, others).mean() < 0.08
    # A full filter passes more, and still all of its own.
    monkeypatch.setattr(filters, "MOST", 10)
    assert may_hold(bit_filter(df, "v").value, values).all()
    assert not may_hold(bit_filter(df.limit(0), "v").value, others).any()
