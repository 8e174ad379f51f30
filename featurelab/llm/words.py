"""Words and word shingles of Arrow text columns as 64-bit hashes, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z read as a-z.  Its hash is a polynomial over
random byte values, mixed at the end; equal words have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each value (the finaliser of SplitMix64)."""
    x = x + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_VALUE = mix(_LOWER)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWER, _INVERSE = _powers(_BASE, BLOCK_BYTES), _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, side="right"))
            stop = max(start + 1, stop)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (with the end); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, where each word begins and ends in them, and the position of each text's first word (with the end)."""
    data, offsets = text_bytes(texts)
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < data.size)]
    first[cuts], last[cuts - 1] = word[cuts], word[cuts - 1]
    begins = np.flatnonzero(first)
    return data, begins, np.flatnonzero(last) + 1, np.searchsorted(begins, offsets)


def hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word."""
    hashes = np.empty(begins.size, dtype=np.uint64)
    a = 0
    while a < begins.size:
        low = begins[a]
        b = int(np.searchsorted(ends, low + BLOCK_BYTES, side="right"))
        if b == a:
            hashes[a] = _long_word(data[low : ends[a]])
            a += 1
            continue
        terms = _VALUE[data[low : ends[b - 1]]] * _POWER[: ends[b - 1] - low]
        edges = np.stack([begins[a:b], ends[a:b]], axis=1).ravel()[:-1] - low
        hashes[a:b] = np.add.reduceat(terms, edges)[::2] * _INVERSE[begins[a:b] - low]
        a = b
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (with the end)."""
    data, begins, ends, starts = split_words(texts)
    return hash_words(data, begins, ends), starts


def _long_word(data: np.ndarray) -> np.uint64:
    """The hash of a word that is longer than a block, from its blocks' sums."""
    total, scale = 0, 1
    for i in range(0, data.size, BLOCK_BYTES):
        part = _VALUE[data[i : i + BLOCK_BYTES]]
        total += int((part * _POWER[: part.size]).sum(dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, BLOCK_BYTES, 2**64) % 2**64
    return np.uint64(total % 2**64)


def shingles(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words, and where each text's runs start (with the end).

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    counts = np.diff(starts)
    full = np.maximum(counts - width + 1, 0)
    runs = np.where(counts > 0, np.maximum(full, 1), 0)
    out_starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out_starts[-1]) - np.repeat(out_starts[:-1] - starts[:-1], runs)
    size = np.repeat(np.minimum(counts, width), runs)
    out = np.zeros(at.size, dtype=np.uint64)
    for k in range(width):
        inside = size > k
        if inside.all():
            out = mix(out ^ hashes[at + k])
        else:
            out[inside] = mix(out[inside] ^ hashes[at[inside] + k])
    return out, out_starts
