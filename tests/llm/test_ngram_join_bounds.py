"""What keeps the near-duplicate join small must never lose a link."""

import random

import pytest
from pyspark.sql import functions as F

from featurelab.llm import ngram_join
from featurelab.llm.bit_filter import bit_filter
from featurelab.llm.ngram_join import near_duplicates


def test_sketches_never_promise_too_few_shared_elements(spark):
    rng = random.Random(3)
    number = lambda: rng.randrange(-(2**63), 2**63)
    rows = []
    for size in (0, 1, 5, 40, 300, 3_000):
        for apart in (0, 1, size // 10, size):
            shared = [number() for _ in range(size - apart)]
            rows.append((shared + [number() for _ in range(apart)], [number() for _ in range(apart // 2)] + shared))
    pairs = spark.createDataFrame(rows, "p array<long>, q array<long>")
    side = lambda name: F.struct(F.size(name).alias("length"), *ngram_join._sketch(name))
    found = pairs.select(side("p").alias("a"), side("q").alias("b"), F.size(F.array_intersect("p", "q")).alias("shared"))
    found = found.select("shared", ngram_join._most_shared("a", "b").alias("most"), F.col("a.length").alias("length")).collect()
    assert all(r.most >= r.shared for r in found)
    # Short prefixes that share nothing are told apart nearly exactly.
    assert all(r.most <= 8 for r in found if r.length == 40 and r.shared == 0)


@pytest.mark.parametrize("apart", [800, 4_000])
def test_very_long_near_copies(spark, apart):
    rng = random.Random(apart)
    base = [f"w{rng.randrange(10**9)}" for _ in range(80_000)]
    # Each copy has its own changes, spread over the text, so each spoils three runs of three words.
    texts = [base]
    for copy in range(3):
        own = list(base)
        for k in range(copy, len(own), len(own) // apart):
            own[k] = f"changed{copy}x{k}"
        texts.append(own)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    grams = [set(zip(t, t[1:], t[2:], strict=False)) for t in texts]
    linked = [100 * len(grams[0] & g) >= 90 * len(grams[0] | g) for g in grams]
    assert got == {i: 0 if linked[i] else i for i in range(4)}
    assert linked == [True, *[apart == 800] * 3]


def test_elements_of_a_single_document_stay_where_they_are(spark):
    shared, own = range(50), [(doc, 1_000 * (doc + 1) + k) for doc in range(2) for k in range(900)]
    elements = spark.createDataFrame([(doc, k) for doc in range(2) for k in shared] + own, "doc long, element long")
    counts = elements.groupBy("element").count().where("count > 1")
    kept = {tuple(r) for r in ngram_join._held(elements, bit_filter(counts, "element")).collect()}
    assert kept >= {(doc, k) for doc in range(2) for k in shared}
    assert len(kept) < 100 + len(own) // 5
