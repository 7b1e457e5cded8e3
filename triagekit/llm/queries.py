"""Corpus jobs over the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.chosen_path import near_copies
from triagekit.llm.exact_dedup import find_copies
from triagekit.llm.hard_negatives import hard_negatives
from triagekit.llm.jaccard_join import similar_documents
from triagekit.llm.language_id import identify_languages, train_language_model
from triagekit.llm.mixing import plan_mix
from triagekit.llm.nearest import nearest_vectors
from triagekit.llm.packing import pack_batches
from triagekit.llm.pseudonyms import pseudonymize
from triagekit.llm.repeated_text import remove_repeats
from triagekit.llm.secret_scan import secret_spans, train_secret_model
from triagekit.llm.token_files import token_index, write_token_files
from triagekit.llm.whitening import fit_whitening, identity_error, usable_vector, whiten
from triagekit.plans.tables import read_table
from triagekit.session import fresh_dir, materialize

TOKENIZER = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = find_copies(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of texts that share nine tenths of their word triples."""
    found = similar_documents(read_table(spark, root, "documents"), width=3, threshold=0.9)
    return found.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return plan_mix(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def length_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batch of every document when texts are padded to twelve lengths."""
    docs = read_table(spark, root, "documents")
    return pack_batches(docs.select("doc_id", "text")).drop("text")


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced.

    The key comes from the setting ``spark.triagekit.pseudonymSecret``, whose name makes
    Spark hide it in its logs.  A run that sets none links values within its own table only."""
    docs = read_table(spark, root, "documents")
    return pseudonymize(docs, spark.conf.get("spark.triagekit.pseudonymSecret", None)).select(
        "doc_id", "text", "n_found")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and digest of the patterns' spans, and all spans with scores."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", secret_spans(spark, docs["text"], train_secret_model(docs)).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "learned")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed("found").alias("spans"), F.col("found.score").alias("scores"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and describe them from the files."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_index(spark, path)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth id, among all rows."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its eight leading components, one row each, from entries in steps of 1/1024.

    ``deviation`` is the squared distance from the mean times the squared number of rows,
    NULL beyond 64 bits."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    table = read_table(spark, root, "embeddings")
    table = table.where(usable_vector("embedding")).select("vec_id", steps.alias("embedding"))
    model = fit_whitening(table)
    found = materialize(whiten(table, model), "whitened")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    away = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.rows), x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(float(e) / model.total_variance) for e in model.eigenvalues]).cast("array<double>")
    rows = found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(identity_error(found)).cast("double").alias("identity_error"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in whole numbers of 1/256.

    Every seventh label is moved on by one, so that some labels are wrong as in real data."""
    table = read_table(spark, root, "embeddings").where(usable_vector("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    table = table.select("vec_id", label.alias("label"), steps.alias("embedding"))
    return hard_negatives(table, F.col("vec_id") % 100 == 0)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their four-word shingles."""
    found = near_copies(read_table(spark, root, "documents"), width=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
