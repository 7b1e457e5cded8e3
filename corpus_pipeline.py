"""Prepare a text corpus for training: five stages, each a Parquet table.

Texts without a recognisable language leave, of equal texts one stays, then of similar
texts; what remains is mixed to the sources' target weights and packed into batches.
Every stage reads the table that the stage before it wrote, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.llm.exact_dedup import drop_copies
from triagekit.llm.jaccard_join import drop_near_copies
from triagekit.llm.language_id import identify_languages, train_language_model
from triagekit.llm.mixing import take_mix
from triagekit.llm.packing import pack_batches
from triagekit.llm.settings import TEXT_BATCHES, settings
from triagekit.session import materialize

# A text whose likeliest language is less probable than this has no clear language.
CLEAR_LANGUAGE = 0.5


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those that no known language fits best.

    If no text has a language label, there is nothing to compare with, and every text with
    a letter stays.  Rejected texts are noted by their hash, so that whole rows never pass
    through Python."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = identify_languages(docs.select("text"), model)
    unclear = found.where((F.col("lang_pred") == "und") | (F.col("score") < CLEAR_LANGUAGE))
    with settings(spark, TEXT_BATCHES):
        rejected = materialize(unclear.select(F.xxhash64("text").alias("rejected")).distinct(), "unclear-languages")
    return docs.join(broadcast_if_small(rejected), F.xxhash64(docs["text"]) == F.col("rejected"), "left_anti")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    return drop_copies(docs)


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that share four fifths of their five-word shingles, keep the smallest id."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that sources reach their target weights."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its padded length and its batch."""
    return pack_batches(docs)


STAGES = [
    ("language", keep_clear_languages),
    ("exact copies", keep_first_copies),
    ("similar documents", keep_distinct_documents),
    ("source mix", mix_sources),
    ("batches", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
