"""Each operator over its whole table; functions of the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.byte_bpe import decoded, encode
from featurelab.llm.decontamination import find_contamination
from featurelab.llm.language_id import identify_language, learn_profiles
from featurelab.llm.line_dedup import dedup_lines
from featurelab.llm.lm_scores import score_texts
from featurelab.llm.ngram_join import near_duplicates
from featurelab.llm.packing import pack, token_pieces
from featurelab.llm.quality import score_quality, train_quality
from featurelab.llm.url_filters import Rule, filter_urls
from featurelab.llm.warc import read_records, write_archives

URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
#: Vocabulary of lower-case words that drops white space, and the id that ends a document.
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
GOOD_SCORE = 0.7
#: Ranks of a byte-level vocabulary for many languages.
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability, by a model that learned from six of seven folds."""
    docs = table(spark, root, "documents")
    scores = score_texts(docs, ~held_out(7, 2), tokenizer_definition(WORD_TOKENIZER))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages of lines that occurred before."""
    return dedup_lines(table(spark, root, "documents").select("doc_id", "text"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near copies: runs of three words, similarity 0.9."""
    return near_duplicates(table(spark, root, "documents"), width=3, percent=90)


def run_warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to an archive and read back from it."""
    index = write_archives(table(spark, root, "pages"))
    return read_records(spark, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document stands in the training sequences."""
    pieces = token_pieces(table(spark, root, "documents"), tokenizer_definition(WORD_TOKENIZER), END_ID)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "start"])


def run_url_filters(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    return filter_urls(table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, by profiles learned from two of three folds."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out(3, 1)))
    return identify_language(docs.drop("lang"), profiles).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, by a classifier that learned from three of four folds."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    net = train_quality(docs.where(~held_out(4, 2)), table(spark, root, "labels"))
    scored = score_quality(docs, net)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def run_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids under a byte-level vocabulary, and the bytes they stand for, as digests."""
    ranks = tokenizer_definition(BYTE_RANKS)
    ids = encode(table(spark, root, "documents"), ranks)
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
