"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by their counts.  For each of the
fingerprint's samples, every term gets a value from two gamma variates and a
uniform one, all drawn from a hash of the term and the sample's number, and
the term of the least value is kept (Ioffe, 2010).  Two texts agree on a sample
with a probability equal to their generalised Jaccard similarity: the sum of
the terms' smaller weights over that of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import mix, slices, word_hashes

SAMPLES = 64
#: Hexadecimal digits kept of each sampled term; unequal terms agree by chance once in 65,536.
DIGITS = 4

_BLOCK = 1 << 9
_LEVELS = 1 << 16


def _gamma_quantiles() -> np.ndarray:
    """The gamma(2, 1) distribution's quantiles at the middles of ``_LEVELS`` equal steps, by bisection."""
    share = (np.arange(_LEVELS) + 0.5) / _LEVELS
    low, high = np.zeros(_LEVELS), np.full(_LEVELS, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        under = 1 - np.exp(-middle) * (1 + middle) < share
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return high.astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)


def sample_keys(terms: np.ndarray, counts: np.ndarray, samples: int) -> np.ndarray:
    """For each term with its count (row) and sample (column), a number whose upper half orders
    the terms and whose lower half is the mark that the fingerprint keeps."""
    bits = (terms[:, None] ^ mix(np.arange(samples, dtype=np.uint64))) * np.uint64(0xD6E8FEB86659FD93)
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0xD6E8FEB86659FD93)
    draws = bits.view(np.uint16).reshape(*bits.shape, 4)
    r = _GAMMA[draws[:, :, 3]]
    beta = (draws[:, :, 1] + np.float32(0.5)) * np.float32(1 / _LEVELS)
    step = np.floor(np.log(counts.astype(np.float32))[:, None] / r + beta)
    value = _LOG_GAMMA[draws[:, :, 2]] - r * (step - beta + 1)
    marks = draws[:, :, 0] + mix(terms).astype(np.uint16)[:, None] + step.astype(np.uint16) * np.uint16(40503)
    return (np.clip((value + 64) * 800, 0, _LEVELS - 1).astype(np.uint32) << np.uint32(16)) | marks


def signatures(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """A row of marks for each text; rows of texts without words are all 0."""
    hashes, starts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    terms, at = np.unique(hashes, return_inverse=True)
    held, counts = np.unique(owner * max(1, terms.size) + at, return_counts=True)
    owner, at = np.divmod(held, max(1, terms.size))
    pairs, at = np.unique(at * (1 << 32) + counts, return_inverse=True)
    keys = np.empty((pairs.size, samples), dtype=np.uint32)
    for a in range(0, pairs.size, _BLOCK):
        part = pairs[a : a + _BLOCK]
        keys[a : a + _BLOCK] = sample_keys(terms[part >> 32], part & 0xFFFFFFFF, samples)
    least = np.full((len(texts), samples), 0xFFFFFFFF, dtype=np.uint32)
    for a in range(0, at.size, _BLOCK):
        rows = owner[a : a + _BLOCK]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        part = np.minimum.reduceat(keys[at[a : a + _BLOCK]], first, axis=0)
        least[rows[first]] = np.minimum(least[rows[first]], part)
    least[np.diff(starts) == 0] = 0
    return least.astype(np.uint16)


def fingerprint(docs: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``docs`` without the text columns that ``columns`` names, each replaced by its fingerprint under the name it maps to.

    A fingerprint has ``DIGITS`` hexadecimal digits for each sample.  Texts
    without words, null ones included, get the empty string.
    """
    texts = list(columns)
    kept = docs.select(*[c for c in docs.columns if c not in columns and c not in columns.values()], *texts)
    rest = kept.columns[: -len(texts)]
    schema = kept.select(*rest).schema
    for name in columns.values():
        schema = schema.add(name, "string")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, texts[0]):
            rows = signatures(pa.concat_arrays([batch.column(c) for c in texts]), samples).astype(">u2")
            marks = pa.array([row.tobytes().hex() if row.any() else "" for row in rows], pa.string())
            signed = [marks.slice(k * batch.num_rows, batch.num_rows) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(rest)], *signed], schema.names)

    return kept.mapInArrow(sign, schema)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples on which two fingerprints agree: 1 for two empty ones, 0 if only one is empty."""
    part = lambda x, i: F.substring(x, i * DIGITS + 1, F.lit(DIGITS))
    same = F.aggregate(F.sequence(F.lit(0), F.lit(samples - 1)), F.lit(0), lambda n, i: n + (part(a, i) == part(b, i)).cast("int"))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same / samples)
