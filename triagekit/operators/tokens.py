"""Word-level tokenisation against a vocabulary table.

A word is a maximal run of characters other than the six ASCII white-space
characters.  Each word maps to the id whose piece equals it exactly, else to the
unknown id 0; a sequence starts with the start id 1, may end with the end id 2,
and is cut to ``max_length`` ids.

The vocabulary is shipped to every task as a broadcast dictionary once a
bounded count proves it small, and an Arrow-batched pandas UDF maps each batch
of texts - no shuffle, no per-row Python call.  A vocabulary too big to
broadcast takes an exact JVM path instead: distinct texts are split into words,
joined to the vocabulary and regrouped, then joined back to the rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StructField,
    StructType,
)

from triagekit.functions.joins import broadcast_if_small, fits_broadcast
from triagekit.functions.text import word_count, words

UNK_ID, BOS_ID, EOS_ID = 0, 1, 2
MAX_LENGTH = 1024
# Largest vocabulary held as a dictionary in every Python worker (about 100 MB at the bound).
MAX_BROADCAST_VOCAB = 1_000_000

TOKEN_STRUCT = StructType([
    StructField("ids", ArrayType(IntegerType())),
    StructField("n_ids", IntegerType()),
    StructField("truncated", BooleanType()),
    StructField("n_words", IntegerType()),
    StructField("n_unknown", IntegerType()),
])


def make_encoder(max_length: int = MAX_LENGTH, eos: bool = False, head: int | None = None):
    """A function text, lookup -> (ids, n_ids, truncated, n_words, n_unknown).

    Built as a closure so that it travels to Python workers by value: workers
    need no copy of this package.
    """
    word_re = re.compile(r"[^ \t\n\x0b\f\r]+")
    bos, unk, end = BOS_ID, UNK_ID, EOS_ID

    def encode(text, lookup):
        if text is None:
            return None, 0, False, None, None
        found = [lookup.get(w) for w in word_re.findall(text)]
        ids = [bos] + [unk if i is None else i for i in found]
        if eos:
            ids.append(end)
        cut = ids[:max_length]
        unknown = sum(1 for i in found if i is None)
        return cut[:head], len(cut), len(ids) > max_length, len(found), unknown

    return encode


def vocab_dict(vocab: DataFrame, piece: str = "piece", token_id: str = "token_id") -> dict:
    """The vocabulary as piece -> id, after proving it small enough to ship.

    Reads at most ``MAX_BROADCAST_VOCAB`` + 1 rows; a larger vocabulary is an error.
    """
    rows = vocab.select(piece, token_id).limit(MAX_BROADCAST_VOCAB + 1).collect()
    if len(rows) > MAX_BROADCAST_VOCAB:
        raise ValueError("vocabulary too large to broadcast")
    return {r[0]: int(r[1]) for r in rows}


def _udf_tokens(df: DataFrame, text: str, lookup: dict, max_length: int, eos: bool, out: str,
                head: int | None = None) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(lookup)
    encode_one = make_encoder(max_length, eos, head)
    columns = TOKEN_STRUCT.fieldNames()

    def encode_batch(texts: pd.Series) -> pd.DataFrame:
        table = shared.value
        return pd.DataFrame([encode_one(t, table) for t in texts], columns=columns)

    encode = F.pandas_udf(encode_batch, TOKEN_STRUCT)
    return df.withColumn(out, encode(F.col(text)))


def _join_tokens(df: DataFrame, text: str, vocab: DataFrame, max_length: int, eos: bool, out: str,
                 piece: str, token_id: str) -> DataFrame:
    texts = df.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    exploded = texts.select("_text", F.posexplode(words(F.col("_text"))).alias("_pos", "_word"))
    voc = vocab.select(F.col(piece).alias("_word"), F.col(token_id).cast("int").alias("_id"))
    joined = exploded.join(voc, "_word", "left")
    grouped = joined.groupBy("_text").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_id"))).alias("_pairs"),
        F.count_if(F.col("_id").isNull()).cast("int").alias("_unk"),
    )
    body = F.transform("_pairs", lambda p: F.coalesce(p["_id"], F.lit(UNK_ID)))
    full = F.concat(F.array(F.lit(BOS_ID)), body, F.array(F.lit(EOS_ID)) if eos else F.array().cast("array<int>"))
    per_text = grouped.select(
        "_text", full.alias("_full"), F.size("_pairs").cast("int").alias("_n_words"), "_unk"
    )
    back = df.join(per_text, df[text].eqNullSafe(per_text["_text"]), "left")
    present = F.col(text).isNotNull()
    # A text with no words never reaches the word join; it still gets its start id.
    fallback_full = F.concat(F.array(F.lit(BOS_ID)), F.array(F.lit(EOS_ID)) if eos else F.array().cast("array<int>"))
    full_ids = F.coalesce(F.col("_full"), fallback_full)
    struct = F.struct(
        F.when(present, F.slice(full_ids, 1, max_length)).alias("ids"),
        F.when(present, F.least(F.size(full_ids), F.lit(max_length))).otherwise(0).cast("int").alias("n_ids"),
        F.when(present, F.size(full_ids) > max_length).otherwise(False).alias("truncated"),
        F.when(present, F.coalesce(F.col("_n_words"), F.lit(0))).cast("int").alias("n_words"),
        F.when(present, F.coalesce(F.col("_unk"), F.lit(0))).cast("int").alias("n_unknown"),
    )
    return back.withColumn(out, struct).drop("_text", "_full", "_n_words", "_unk")


def tokenize_corpus(
    df: DataFrame,
    text: str,
    vocab: DataFrame,
    max_length: int = MAX_LENGTH,
    eos: bool = False,
    out: str = "tok",
    piece: str = "piece",
    token_id: str = "token_id",
    head: int | None = None,
) -> DataFrame:
    """Add struct ``out`` = (ids, n_ids, truncated, n_words, n_unknown) for ``text``.

    NULL text gives NULL ids, 0 ids and no truncation; empty text gives [1].  With
    ``head``, ``ids`` holds only the first ones; the counts don't change.
    """
    if fits_broadcast(vocab, MAX_BROADCAST_VOCAB):
        return _udf_tokens(df, text, vocab_dict(vocab, piece, token_id), max_length, eos, out, head)
    found = _join_tokens(df, text, vocab, max_length, eos, out, piece, token_id)
    return found if head is None else found.withColumn(out, F.col(out).withField("ids", F.slice(F.col(out)["ids"], 1, head)))


def uncut_length(text: str, eos: bool = False):
    """Length in ids before any cut: the start id, one per word, and the end id if added."""
    return word_count(text) + F.lit(1 + (1 if eos else 0))


def unknown_word_counts(df: DataFrame, text: str, vocab: DataFrame, group: Sequence[str],
                        piece: str = "piece") -> DataFrame:
    """Per group: total words and words without an exactly equal piece, before any cut.

    Fully JVM-side: words are exploded, matched against the vocabulary by a
    (size-checked) broadcast join, and counted with partial aggregation, so only
    one row per group per task crosses the shuffle.  Groups whose texts hold no
    word at all still appear, with zero words.
    """
    present = df.where(F.col(text).isNotNull())
    exploded = present.select(*group, F.explode_outer(words(F.col(text))).alias("_word"))
    known = broadcast_if_small(
        vocab.select(F.col(piece).alias("_word")).distinct().withColumn("_known", F.lit(True))
    )
    joined = exploded.join(known, "_word", "left")
    return joined.groupBy(*group).agg(
        F.count("_word").alias("words"),
        F.count_if(F.col("_word").isNotNull() & F.col("_known").isNull()).alias("unknown"),
    )
