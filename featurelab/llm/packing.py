"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces of at most a sequence's length.  Packing sees
only how many pieces there are of each length.  It places them longest first,
each into the shortest sequence so far, a whole run of equal sequences at a
time.  Pieces then find their places by their rank among those of their length.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import stored
from featurelab.llm.words import hash_words, slices, split_words

CAPACITY = 4096
#: Pieces of one length that are ranked together in a task.
RANKED_TOGETHER = 50_000

_HELD_WORDS = 2_000_000
_ENCODED_TOGETHER = 200


class WordTokens:
    """Token ids of words, worked out once for each word and kept in arrays by the word's hash.

    The tokenizer must lower the case, drop white space before it merges, and
    part runs of letters from other characters.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + max(ends, default=0) + 1, bool)
        self.ends[ends] = True
        self.reset()

    def reset(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (with the end)."""
        ids, starts, first, _ = self.encode_words(texts)
        return ids, starts[first]

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in a row, where each word's ids start (with the end), the position of
        each text's first word (with the end), and the words' hashes."""
        data, begins, ends, first = split_words(texts)
        hashes = hash_words(data, begins, ends)
        words, example, at = np.unique(hashes, return_index=True, return_inverse=True)
        if self.hashes.size > _HELD_WORDS:
            self.reset()
        new = ~np.isin(words, self.hashes, assume_unique=True)
        if new.any():
            self._learn(words[new], [data[begins[i] : ends[i]].tobytes().decode() for i in example[new]])
        row = np.searchsorted(self.hashes, words)[at]
        sizes = self.sizes[row]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.starts[row] - stops[:-1], sizes) + np.arange(stops[-1])], stops, first, hashes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Adds words, each encoded as letters and the stops or commas after them, or else whole."""
        parts = []
        for word in words:
            letters = word.rstrip(".,")
            parts.append((letters, word[len(letters) :]) if letters.isalpha() else (word, ""))
        apart = list({p for pair in parts for p in pair})
        plain = [w for w in apart if w.isalpha()]
        known: dict[str, bytes] = {}
        for k in range(0, len(plain), _ENCODED_TOGETHER):
            some = plain[k : k + _ENCODED_TOGETHER]
            ids = np.array(self._encode([" ".join(some)])[0], dtype=np.uint32)
            stops = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
            if len(stops) == len(some) + 1:
                raw = ids.tobytes()
                known.update({w: raw[a:b] for w, a, b in zip(some, stops, stops[1:], strict=False)})
        rest = [w for w in apart if w not in known]
        known.update({w: np.array(x, dtype=np.uint32).tobytes() for w, x in zip(rest, self._encode(rest), strict=True)})
        found = [known[a] + known[b] for a, b in parts]
        sizes = np.array([len(x) for x in found], dtype=np.int64) // 4
        starts = self.ids.size + np.cumsum(sizes) - sizes
        self.ids = np.append(self.ids, np.frombuffer(b"".join(found), dtype=np.uint32))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (np.insert(old, at, own) for old, own in ((self.hashes, hashes), (self.starts, starts), (self.sizes, sizes)))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The process's own table, kept from one task to the next."""
    return WordTokens(definition)


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids and then ``end_id``, cut into pieces of at most ``capacity``.

    ``definition`` is the JSON text of a tokenizer.  A null text counts as
    empty and so is one piece of one id.  Returns ``doc_id``, ``start`` (ids of
    the document before the piece), ``length``, ``doc_tokens`` and ``ids``,
    little-endian 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(shared.value)
        for batch in slices(batches, "text"):
            at, starts, lengths, totals, ids = [], [], [], [], []
            encoded, first = words.encode(batch.column("text"))
            for k in range(batch.num_rows):
                own = np.append(encoded[first[k] : first[k + 1]], np.uint32(end_id)).astype("<u4")
                for start in range(0, own.size, capacity):
                    piece = own[start : start + capacity]
                    at.append(k)
                    starts.append(start)
                    lengths.append(piece.size)
                    totals.append(own.size)
                    ids.append(piece.tobytes())
            longs = [pa.array(x, pa.int64()) for x in (starts, lengths, totals)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at, pa.int64())), *longs, pa.array(ids, pa.binary())], [doc_id, "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"`{doc_id}` {kind}, start long, length long, doc_tokens long, ids binary")


class Places(NamedTuple):
    """The pieces of ``length`` ranked ``first_rank`` to ``last_rank`` stand at ``offset`` in as many sequences from ``first_sequence`` on."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    offset: int


def plan_places(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Places]:
    """Places for all pieces, from the number of pieces of each length.

    Runs of sequences that are filled alike are held as one, so the work
    depends on the number of lengths, not of pieces.
    """
    runs: list[tuple[int, int, int]] = []
    places, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if runs and runs[0][0] + length <= capacity:
                fill, first, count = heapq.heappop(runs)
            else:
                fill, first, count = 0, sequences, left
                sequences += left
            used = min(left, count)
            if used < count:
                heapq.heappush(runs, (fill, first + used, count - used))
            if fill + length < capacity:
                heapq.heappush(runs, (fill + length, first, used))
            places.append(Places(length, rank, rank + used - 1, first, fill))
            left, rank = left - used, rank + used
    return places


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, both counted from 0.

    ``keys`` identify a piece.  Lengths must be from 1 to ``capacity``.  The
    rows are stored once, as they are counted before they are placed.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}
    places = plan_places(histogram, capacity)
    if not places:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})

    parts = 1 + sum(histogram.values()) // RANKED_TOGETHER
    # The input's columns stay inside a struct, so that none can clash with those made here.
    key = [F.col("row")[k] for k in keys]
    split = pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row"), F.col(length).alias("size"))
    split = split.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    before = split.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("size", "part").orderBy(*key)) - 1
    ranked = split.withColumn("within", within).join(before, ["size", "part"]).withColumn("rank", F.col("within") + F.col("before"))
    # At most a few places for each length, whatever the number of pieces.
    table = spark.createDataFrame(places, "size long, first long, last long, sequence long, offset long")
    return ranked.join(F.broadcast(table), "size").where("rank between first and last").select(
        "row.*", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )
