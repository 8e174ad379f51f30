"""Filters that tell in any task whether a value may be in a table, without a join.

A filter sets one bit per value, at a place given by its hash.  It lets all
values of the table pass and few others, so what it lets through can be joined
exactly at a small cost.  Its size follows the table's up to a bound; beyond that
more other values pass, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import mix

#: A filter has at least this many bits for each value, and at most 2 to ``MOST`` bits, which are 16 MB.
BITS_PER_VALUE = 16
MOST = 27


def _places(values: np.ndarray, bits: int) -> np.ndarray:
    return (mix(values.view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64)


def may_hold(words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each 64-bit value may be in the table that ``words`` were made from."""
    at = _places(values, 64 * words.size)
    return (words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def bit_filter(values: DataFrame, column: str) -> Broadcast:
    """The filter's words for a column of 64-bit integers without nulls; the rows are read twice."""
    bits = 1 << min(MOST, max(6, (BITS_PER_VALUE * values.count()).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_places(batch.column(0).to_numpy(), bits))
            words, first = np.unique(at >> 6, return_index=True)
            marks = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first) if at.size else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(marks.view(np.int64))], ["at", "marks"])

    found = values.select(column).mapInArrow(mark, "at long, marks long").groupBy("at").agg(F.bit_or("marks").alias("marks")).toArrow()
    words = np.zeros(bits >> 6, np.uint64)
    words[found["at"].to_numpy()] = found["marks"].to_numpy().view(np.uint64)
    return values.sparkSession.sparkContext.broadcast(words)
