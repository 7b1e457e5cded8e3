"""Token-level views of the training data with a word-level vocabulary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from triagekit.operators import prompts, tokens
from triagekit.plans.chat import CHAT_TRANSCRIPT_TEXT_SQL, chat_transcript_text
from triagekit.plans.examples import triage_examples
from triagekit.plans.tables import read_table
from triagekit.sources import files


def vocab(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vocab")


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return triage_examples(spark, root).select("example_id", "split", prompts.training_text().alias("text"))


def tokenize_training_text(spark: SparkSession, root: str, max_length: int = tokens.MAX_LENGTH,
                           eos: bool = False) -> DataFrame:
    """Token ids of every layout-A training text, cut at ``max_length``."""
    df = tokens.tokenize_corpus(_texts(spark, root), "text", vocab(spark, root), max_length, eos)
    return df.select("example_id", "tok.ids", "tok.n_ids", "tok.truncated")


def token_length_histogram(spark: SparkSession, root: str, width: int = 128) -> DataFrame:
    """Training texts per split and 128-id bucket of their uncut length."""
    length = tokens.uncut_length("text")
    df = _texts(spark, root).where(F.col("text").isNotNull())
    bucket = (F.floor(length / F.lit(width)) * F.lit(width)).cast("int")
    return df.groupBy("split", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("examples"))


def truncated_examples_report(spark: SparkSession, root: str, max_length: int = tokens.MAX_LENGTH) -> DataFrame:
    """Per split: texts, how many exceed ``max_length`` ids, and the longest uncut length."""
    length = tokens.uncut_length("text")
    return _texts(spark, root).groupBy("split").agg(
        F.count("text").alias("examples"),
        F.count_if(length > max_length).alias("truncated"),
        F.max(length).cast("int").alias("max_uncut"),
    )


def unknown_token_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per split: words, words the vocabulary lacks, and their share."""
    counts = tokens.unknown_word_counts(_texts(spark, root), "text", vocab(spark, root), ["split"])
    rate = F.when(F.col("words") > 0, F.col("unknown") / F.col("words"))
    return counts.select("split", "words", "unknown", rate.alias("rate"))


def chat_token_ids(spark: SparkSession, root: str, max_length: int = tokens.MAX_LENGTH) -> DataFrame:
    """Token ids of each serialised analyst conversation."""
    chats = chat_transcript_text(spark, root)
    df = tokens.tokenize_corpus(chats, "text", vocab(spark, root), max_length)
    return df.select("conv_id", "tok.ids", "tok.n_ids", "tok.truncated")


def tokenize_documents(spark: SparkSession, root: str, max_length: int = tokens.MAX_LENGTH,
                       head: int = 8) -> DataFrame:
    """Token counts and the first ids of every document text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    df = tokens.tokenize_corpus(docs, "text", vocab(spark, root), max_length, head=head)
    return df.select("doc_id", "tok.n_ids", "tok.truncated", F.col("tok.ids").alias("first_ids"))


CORPUS_SCHEMA = StructType(
    [StructField("example_id", LongType())] + [StructField(f, StringType()) for f in files.EXAMPLE_FIELDS]
)


def training_token_corpus(spark: SparkSession, split_paths: Mapping[str, str], vocab_df: DataFrame,
                          max_length: int = tokens.MAX_LENGTH) -> DataFrame:
    """The trainer's data side: read example files as named splits, render and tokenise.

    ``split_paths`` maps split names (train, validation) to JSONL folders.
    """
    examples = files.read_splits(spark, split_paths, CORPUS_SCHEMA)
    texts = examples.select("example_id", "split", prompts.training_text().alias("text"))
    df = tokens.tokenize_corpus(texts, "text", vocab_df, max_length)
    return df.select("example_id", "split", "text", "tok.ids", "tok.n_ids")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Words are the non-empty pieces of a split on ASCII
# white space; the vocabulary is joined per word and ids re-aggregated in order.

_TEXT_A = (
    "'### Instruction:' || chr(10) || instruction || chr(10) || chr(10) || '### Cybersecurity Event:' || chr(10)"
    " || input || chr(10) || chr(10) || '### Response:' || chr(10) || output"
)
_WORDS = "list_filter(regexp_split_to_array({t}, '[ \\t\\n\\x0B\\f\\r]+'), lambda w: w <> '')"


def _token_sql(source_sql: str, key: str, text: str, keep_text: bool = False) -> str:
    """DuckDB: (key, ids, n_ids, truncated) with start id 1, no end id, cut at 1024."""
    words = _WORDS.format(t="_t")
    return f"""
WITH src AS (SELECT row_number() OVER () AS _row, {key}, {text} AS _t FROM ({source_sql})),
w AS (SELECT _row, unnest(generate_series(1, len({words})))::BIGINT AS pos,
             unnest({words}) AS word FROM src WHERE _t IS NOT NULL),
ids AS (SELECT w._row, list(coalesce(v.token_id, 0) ORDER BY w.pos) AS body
        FROM w LEFT JOIN vocab v ON v.piece = w.word GROUP BY w._row),
full_ids AS (SELECT src.*,
                    CASE WHEN src._t IS NULL THEN NULL ELSE list_concat([1], coalesce(ids.body, [])) END AS f
             FROM src LEFT JOIN ids ON ids._row = src._row)
SELECT {key}, {"_t AS text, " if keep_text else ""}f[1:1024] AS ids, CAST(coalesce(len(f[1:1024]), 0) AS INTEGER) AS n_ids,
       coalesce(len(f) > 1024, false) AS truncated
FROM full_ids
"""


# Token ids of every training text.
TOKENIZE_TRAINING_TEXT_SQL = _token_sql("SELECT * FROM triage_examples", "example_id", _TEXT_A)

# Training texts per split and 128-id bucket of their uncut length.
TOKEN_LENGTH_HISTOGRAM_SQL = f"""
SELECT split, CAST(floor((1 + len({_WORDS.format(t='t')})) / 128) * 128 AS INTEGER) AS bucket, count(*) AS examples
FROM (SELECT split, {_TEXT_A} AS t FROM triage_examples) WHERE t IS NOT NULL GROUP BY 1, 2
"""

# Per split: texts, texts over 1024 ids, longest uncut length.
TRUNCATED_EXAMPLES_REPORT_SQL = f"""
SELECT split, count(t) AS examples,
       count(*) FILTER (WHERE 1 + len({_WORDS.format(t='t')}) > 1024) AS truncated,
       CAST(max(1 + len({_WORDS.format(t='t')})) AS INTEGER) AS max_uncut
FROM (SELECT split, {_TEXT_A} AS t FROM triage_examples) GROUP BY split
"""

# Per split: words, unknown words and their share.
UNKNOWN_TOKEN_RATE_SQL = f"""
WITH w AS (
  SELECT split, unnest({_WORDS.format(t='t')}) AS word
  FROM (SELECT split, {_TEXT_A} AS t FROM triage_examples) WHERE t IS NOT NULL
), c AS (
  SELECT split, count(*) AS words, count(*) FILTER (WHERE v.piece IS NULL) AS unknown
  FROM w LEFT JOIN (SELECT DISTINCT piece FROM vocab) v ON v.piece = w.word GROUP BY split
)
SELECT split, words, unknown, CASE WHEN words > 0 THEN unknown / words END AS rate FROM c
"""

# Token ids of each serialised analyst conversation.
CHAT_TOKEN_IDS_SQL = _token_sql(CHAT_TRANSCRIPT_TEXT_SQL, "conv_id", "text")

# Token counts and first eight ids of every document.
TOKENIZE_DOCUMENTS_SQL = f"""
SELECT doc_id, n_ids, truncated, ids[1:8] AS first_ids
FROM ({_token_sql("SELECT doc_id, text FROM documents", "doc_id", "text")})
"""
