"""A quality classifier learned from trusted positives and unlabelled text.

A small network on measures of a text's surface is fitted by minimising the
non-negative unbiased risk of positive-unlabelled learning (Kiryo et al.,
2017): the negatives' risk is the unlabelled risk less the positives' share
of it, and a step that would push it below zero is undone instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import shingles, slices, text_bytes, word_hashes

#: Rows of either kind that the network is fitted on, the first by a hash of their id.
TRAINING_ROWS = 20_000

_UPPER, _LOWER, _DIGIT, _MARK, _LINE, _WIDE = range(6)
_KIND = np.full(256, 6)
_KIND[33:128] = _MARK
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[10], _KIND[128:] = _UPPER, _LOWER, _DIGIT, _LINE, _WIDE
#: Marks that ordinary prose uses.
_PROSE = np.isin(np.arange(256), [ord(c) for c in ".,;:?'\"()-"])


def _distinct_share(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    counts = np.diff(starts)
    owner = np.repeat(np.arange(counts.size), counts)
    order = np.lexsort((values, owner))
    fresh = np.ones(values.size, bool)
    fresh[1:] = (values[order][1:] != values[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    return np.bincount(owner[order], weights=fresh, minlength=counts.size) / np.maximum(counts, 1)


def measures(texts: pa.Array) -> np.ndarray:
    """A row of surface measures for each text: shares of kinds of characters, lengths and repetition."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    owner = np.repeat(np.arange(size.size), size)
    kinds = np.bincount(owner * 7 + _KIND[data], minlength=size.size * 7).reshape(-1, 7) / np.maximum(size, 1)[:, None]
    odd = np.bincount(owner, weights=(_KIND[data] == _MARK) & ~_PROSE[data], minlength=size.size) / np.maximum(size, 1)
    hashes, starts = word_hashes(texts)
    words = np.diff(starts)
    columns = [
        *kinds[:, :6].T,
        odd,
        np.log1p(words) / 10,
        size / np.maximum(words, 1) / 10,
        _distinct_share(hashes, starts),
        _distinct_share(*shingles(hashes, starts, 2)),
        words == 0,
    ]
    return np.stack([np.asarray(c, dtype=np.float64) for c in columns], axis=1)


@dataclass
class Network:
    """One hidden layer of tanh units; ``scores`` are probabilities of the positive class."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])
        units = np.column_stack([np.tanh(inputs @ self.hidden), np.ones(len(x))])
        return inputs, units, 1 / (1 + np.exp(-np.clip(units @ self.out, -30, 30)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.layers(x)[2]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 16, epochs: int = 60, batch: int = 1000, rate: float = 0.01, seed: int = 7) -> Network:
    """A network that minimises the non-negative risk with the logistic loss, by Adam on paired batches."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    net = Network(both.mean(axis=0), both.std(axis=0) + 1e-3, rng.normal(0, 0.3, (both.shape[1] + 1, units)), np.zeros(units + 1))
    state = [np.zeros_like(p) for p in (net.hidden, net.hidden, net.out, net.out)]
    step = 0
    for _ in range(epochs):
        order_p, order_u = rng.permutation(len(positive)), rng.permutation(len(unlabelled))
        for k in range(0, max(len(positive), len(unlabelled)), batch):
            p = positive[np.take(order_p, range(k, k + batch), mode="wrap")]
            u = unlabelled[np.take(order_u, range(k, k + batch), mode="wrap")]
            inputs, hidden, score = net.layers(np.concatenate([p, u]))
            sp, su = score[:batch], score[batch:]
            # Losses are -log(score) for a positive and -log(1 - score) for a negative.
            negative_risk = -np.log1p(-np.minimum(su, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-12)).mean()
            if negative_risk >= 0:
                slope = np.concatenate([prior * (sp - 1) - prior * sp, su]) / batch
            else:
                slope = np.concatenate([prior * sp, -su]) / batch
            back = np.outer(slope, net.out[:-1]) * (1 - hidden[:, :-1] ** 2)
            step += 1
            for i, (weights, grad) in enumerate(((net.hidden, inputs.T @ back), (net.out, hidden.T @ slope))):
                first, second = state[2 * i], state[2 * i + 1]
                first += 0.1 * (grad - first)
                second += 0.001 * (grad**2 - second)
                weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return net


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> Network | None:
    """A network learned from the documents labelled 1 against all of ``docs``.

    At most ``rows`` documents of either kind are used, the first by a hash of
    their id.  The class prior is the share of 1 among the non-null labels, or
    0.5 if no label is 0.  Without a positive there is nothing to learn, and
    the result is None.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(doc_id).agg(F.max(label).alias("label"))
    counts = known.join(docs.select(doc_id), doc_id, "left_semi").agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("n")).first()
    if not counts.ones:
        return None
    prior = counts.ones / counts.n if counts.ones < counts.n else 0.5
    first = lambda ids: ids.orderBy(F.xxhash64(doc_id), doc_id).limit(rows)
    ids = first(known.where("label = 1").join(docs.select(doc_id), doc_id, "left_semi").select(doc_id)).withColumn("kind", F.lit(1))
    ids = ids.unionByName(first(docs.select(doc_id)).withColumn("kind", F.lit(0)))
    chosen = docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(ids), doc_id)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = pa.array(list(measures(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("kind"), values], ["id", "kind", "x"])

    measured = chosen.select(F.xxhash64(doc_id).alias("id"), "kind", "text").mapInArrow(measure, "id long, kind int, x array<double>").toArrow()
    measured = measured.take(pc.sort_indices(measured, [("kind", "ascending"), ("id", "ascending")]))
    kind, x = measured.column("kind").to_numpy(), np.array(measured.column("x").to_pylist())
    return fit(x[kind == 1], x[kind == 0], prior)


def score_quality(docs: DataFrame, net: Network | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row; a null text scores as an empty one, and 0.5 without a network."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = net.scores(measures(batch.column("text"))) if net else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values)], [doc_id, "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(score, f"`{doc_id}` {kind}, score double")
