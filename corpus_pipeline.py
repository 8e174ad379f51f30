"""Turns raw documents into packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.  All but the last return documents with the columns
they came with.  ``run`` stores what each stage returns in the shared folder,
so a stage never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.decontamination import find_contamination
from featurelab.llm.language_id import identify_language, learn_profiles
from featurelab.llm.line_dedup import dedup_lines
from featurelab.llm.ngram_join import near_duplicates
from featurelab.llm.packing import pack, token_pieces
from featurelab.llm.queries import END_ID, WORD_TOKENIZER, table, tokenizer_definition
from featurelab.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no learned language: those without text or letters, or that share no n-gram with any language.

    All documents with a language are learned from.  If there are none, every
    document with a letter stays.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_language(docs, profiles).where(F.col("score") > 0).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of lines that stand earlier in the corpus, and drops documents that this leaves blank."""
    cut = dedup_lines(docs).where((F.col("removed_lines") == 0) | (F.length(F.trim(F.translate("text", "\n", ""))) > 0))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of each component of near copies: runs of five words, similarity 0.8."""
    copies = near_duplicates(docs, width=5, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    found = stored(find_contamination(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenised document stands in the training sequences."""
    pieces = token_pieces(docs, tokenizer_definition(WORD_TOKENIZER), END_ID)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "start"])


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
