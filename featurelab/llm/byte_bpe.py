"""Token ids of texts under a byte-level BPE vocabulary, and the texts of token ids.

A vocabulary is the text of a rank file: on each line a piece of bytes in
base64, and its rank, which is also its id.  A pattern splits texts into words.
Each distinct word's bytes are merged once in a task, always the adjacent pair
whose bytes have the least rank.  Decoding joins the ids' bytes in Spark.
"""

from __future__ import annotations

import base64
import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import slices

#: Words: contractions, letters, digits or other marks, each with the space before it, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker holds at a time.
HELD_WORDS = 500_000


def _pieces(ranks: str) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, ranks.splitlines())}


class WordIds(dict):
    """The ids of each word as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, ranks: str, pattern: str) -> None:
        import regex
        import tiktoken

        self.words = regex.compile(pattern).findall
        # Texts come split into words, so that each is merged as a whole.
        self.encoding = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=_pieces(ranks), special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(word), dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > HELD_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self.words(text)))


@functools.lru_cache(maxsize=1)
def word_ids(ranks: str, pattern: str) -> WordIds:
    """The process's own table, kept from one task to the next."""
    return WordIds(ranks, pattern)


def encode(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row of ``docs``.

    Null and empty texts have no ids.  Special tokens in a text count as
    ordinary text.  Other columns of ``docs`` are left out, and repeated rows
    stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(shared.value, pattern)
        for batch in slices(batches, "text"):
            encoded = [table.encode(value or "") for value in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4"), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], [doc_id, "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"`{doc_id}` {kind}, ids array<int>")


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes of an array of token ids; null ids and ids that the vocabulary lacks add nothing.

    Pieces of bytes are held as strings of the characters 0 to 255, which
    Spark can join, and become bytes again at the end.
    """
    known = {rank: piece.decode("latin-1") for piece, rank in _pieces(ranks).items()}
    pieces = F.from_json(F.lit(json.dumps([known.get(i) for i in range(max(known) + 1)])), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""), "ISO-8859-1")
