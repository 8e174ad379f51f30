"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.storage import stored


def _with_least(pairs: DataFrame) -> DataFrame:
    """Adds to each pair the least id among the first one's neighbours and itself."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id that links lead to, for every id of the links ``a``, ``b``.

    Each round ties every id's larger neighbours, then its smaller ones, to the
    least id next to it (Kiveris et al., 2014), until all ids hang on the
    least one of their component.  The number of rounds grows with the
    logarithm of the number of ids.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _with_least(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        edges = stored(small.where("a != b").distinct(), "links")
