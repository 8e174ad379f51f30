"""Search for benchmark items inside documents, by the items' MinHash shingles.

For each of a number of hash functions, an item is known by its shingle of the
least value.  A document that contains the share c of an item's shingles holds
each of these with probability c.  Long documents hold more of them by chance,
so documents are partitioned by size and larger ones must hold more before the
exact containment is worked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.storage import stored

WIDTH = 5
CONTAINMENT = 0.8
HASHES = 12
#: Least number of an item's MinHash shingles that a document must hold, by its number of words.
#: With 12 functions, a document at the threshold is missed once in 240 million, or in 5 million if larger.
SIZE_CLASSES = ((2_000, 1), (None, 2))


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column, width: int) -> Column:
    """A hash of each run of ``width`` words; of all words, if there are fewer."""
    run = lambda i: F.xxhash64(F.size(words) < width, *[F.get(words, i + k) for k in range(width)])
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))), run)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    width: int = WIDTH,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each item of which a document holds at least that share.

    The share is that of the item's distinct shingles.  An item of fewer than
    ``width`` words is found only in documents of the same words.  Texts that
    are null or have no letter or digit hold nothing and are found nowhere.
    Rows of the same id count as one document, or one item.
    """
    has_words = F.col(text).rlike(r"[\p{L}\p{N}]")
    items = benchmark.where(has_words).select(F.col(item_id).alias("item"), _words(F.col(text)).alias("words"))
    items = stored(items.select("item", F.explode(F.array_distinct(_shingles(F.col("words"), width))).alias("shingle")).distinct(), "items")
    least = [F.min_by("shingle", F.xxhash64(F.lit(k), "shingle")).alias(f"s{k}") for k in range(HASHES)]
    probes = items.groupBy("item").agg(*least)
    probes = probes.select("item", F.explode(F.array(*[f"s{k}" for k in range(HASHES)])).alias("shingle"))
    probes = stored(probes.groupBy("item", "shingle").agg(F.count(F.lit(1)).alias("functions")), "probes")

    texts = docs.where(has_words).select(F.col(doc_id).alias("doc"), _words(F.col(text)).alias("words"))
    needed = F.lit(None)
    for most, count in reversed(SIZE_CLASSES):
        needed = F.lit(count) if most is None else F.when(F.size("words") <= most, count).otherwise(needed)
    runs = texts.select("doc", needed.alias("needed"), F.explode(F.array_distinct(_shingles(F.col("words"), width))).alias("shingle"))
    found = runs.join(probes, "shingle").groupBy("doc", "item").agg(F.sum("functions").alias("held"), F.first("needed").alias("needed"))
    candidates = stored(found.where("held >= needed").select("doc", "item"), "candidates")

    chosen = texts.join(candidates.select("doc").distinct(), "doc", "left_semi")
    runs = chosen.select("doc", F.explode(F.array_distinct(_shingles(F.col("words"), width))).alias("shingle"))
    shared = runs.join(items, "shingle").groupBy("doc", "item").agg(F.count_distinct("shingle").alias("shared"))
    sizes = items.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    exact = shared.join(candidates, ["doc", "item"], "left_semi").join(sizes, "item")
    share = F.col("shared") / F.col("size")
    return exact.where(share >= containment).select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), share.alias("containment"))
