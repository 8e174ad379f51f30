"""Byte-level BPE against a plain merge loop; all texts are made up for the tests."""

import base64
import random

import pytest
import regex
from pyspark.sql import functions as F

from featurelab.llm.byte_bpe import SPLIT_PATTERN, decoded, encode
from featurelab.llm.queries import BYTE_RANKS, tokenizer_definition


def merged(word, ranks):
    """The ids of a word: merge the adjacent pair of the least rank, the leftmost first, until none is left."""
    parts = [bytes([b]) for b in word.encode()]
    while True:
        least = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)
        if least is None:
            return [ranks[p] for p in parts]
        i = least[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@pytest.fixture(scope="module")
def rank_file():
    return tokenizer_definition(BYTE_RANKS)


def test_ids_equal_a_plain_merge_loop_and_decode_to_the_text(spark, rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, rank_file.splitlines())}
    rng = random.Random(3)
    texts = [None, "", " ", "It's  2024,\r\n  don't!", "ÄÖ über straße", "日本語 текст 🙂🙂", "<|endoftext|>", "a\u0085b c   d", "\x00\x1f"]
    texts += ["".join(rng.choice("ab cdeé'st\n  1") for _ in range(rng.randrange(200))) for _ in range(60)]
    rows = [(i % 67, t, "x") for i, t in enumerate(texts)]
    out = encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), rank_file)
    got = out.select("doc_id", "ids", decoded(F.col("ids"), rank_file).alias("bytes")).collect()
    expected = [(i, [x for w in regex.findall(SPLIT_PATTERN, t or "") for x in merged(w, ranks)], (t or "").encode()) for i, t, _ in rows]
    assert sorted((r.doc_id, r.ids, bytes(r.bytes)) for r in got) == sorted(expected)


def test_very_long_words_and_blanks_come_back_whole(spark, rank_file):
    texts = ["x" * 300_000, " " * 1_000_000 + "a", "ab cd " * 100_000]
    out = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rank_file)
    got = {r.doc_id: bytes(r.bytes).decode() for r in out.select("doc_id", decoded(F.col("ids"), rank_file).alias("bytes")).collect()}
    assert got == dict(enumerate(texts))


def test_no_rows_give_no_rows_and_unknown_ids_add_nothing(spark, rank_file):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), rank_file).count() == 0
    row = spark.createDataFrame([([64, None, 10**6, 65],)], "ids array<int>").select(decoded(F.col("ids"), rank_file)).first()
    ranks = {int(b): base64.b64decode(a) for a, b in map(str.split, rank_file.splitlines())}
    assert bytes(row[0]) == ranks[64] + ranks[65]
