"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three characters
of letters, words padded with a blank on both sides) by rank.  A text goes to
the language whose profile its own ranking is least out of place with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from featurelab.llm.words import slices

PROFILE_SIZE = 400
UNKNOWN = "und"

#: Room for a code point in an n-gram's number.
_BITS = np.uint64(21)
_HELD = 1 << 20


def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """All n-grams of a text as numbers, one a place, with every run of other characters read as one blank."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = letters[points]
    points = np.where(letter, points, 32).astype(np.uint64)
    keep = letter.copy()
    keep[:-1] |= letter[1:]
    keep[1:] |= letter[:-1]
    keep[1:] &= letter[1:] | letter[:-1] | (points[1:] != points[:-1])
    points = points[keep]
    blank = points == 32
    double = np.zeros(points.size, bool)
    double[1:] = blank[1:] & blank[:-1]
    points = points[~double]
    pairs = (points[:-1] << _BITS) | points[1:]
    triples = (pairs[:-1] << _BITS) | points[2:]
    return np.concatenate([points[points != 32], pairs, triples[(triples >> _BITS) & np.uint64(0x1FFFFF) != 32]])


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by their numbers."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The profile of each language, from all rows whose text and language are not null.

    Only the profiles reach the caller: ``size`` numbers for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(name: str) -> tuple[np.ndarray, np.ndarray]:
            grams, at = np.unique(np.concatenate([g for g, _ in held[name]]), return_inverse=True)
            return grams, np.bincount(at, weights=np.concatenate([n for _, n in held[name]])).astype(np.int64)

        def rows(name: str) -> pa.RecordBatch:
            grams, counts = merged(name)
            return pa.RecordBatch.from_arrays([pa.array([name] * grams.size, pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

        for batch in slices(batches, "text"):
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text").to_pylist()
            for name in set(names):
                joined = " ".join(texts[i] for i in np.flatnonzero(names == name))
                parts = held.setdefault(name, [])
                parts.append(np.unique(letter_ngrams(joined, letters), return_counts=True))
                if len(parts) > 8:
                    held[name] = [merged(name)]
                if len(held[name][0][0]) > _HELD:
                    yield rows(name)
                    held[name] = []
        for name in held:
            if held[name]:
                yield rows(name)

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(count, "lang string, gram long, n long")
    total = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = total.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in top.select("lang", "gram", "rank").collect():
        profiles.setdefault(row.lang, []).append((row.rank, row.gram))
    return {name: np.array([g for _, g in sorted(grams)], dtype=np.uint64) for name, grams in sorted(profiles.items())}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    ``score`` is 1 where the text's ranking equals the profile's and 0 where
    they share no n-gram.  Equal distances go to the first language by name.  A
    text that is null or has no letter, or any text if there is no profile, is
    ``und`` with score 0.
    """
    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    names = sorted(profiles)
    size = max([1, *(len(p) for p in profiles.values())])
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *profiles.values()]))
    ranks = np.full((known.size + 1, len(names)), size, dtype=np.int32)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in slices(batches, text):
            langs, scores = [], []
            for value in batch.column(text).to_pylist():
                top = ranked(letter_ngrams(value or "", letters), size)
                if not top.size or not names:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, top)
                at[known[np.minimum(at, known.size - 1)] != top] = known.size
                theirs = ranks[at]
                off = np.where(theirs == size, size, np.abs(theirs - np.arange(top.size)[:, None])).sum(axis=0)
                best = int(off.argmin())
                langs.append(names[best])
                scores.append(1.0 - float(off[best]) / (size * top.size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], schema.names)

    return kept.mapInArrow(predict, schema)
