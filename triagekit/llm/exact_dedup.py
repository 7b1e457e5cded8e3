"""Exact de-duplication as a stateful stream that never forgets a text.

Documents arrive as small records: the SHA-256 of the normalised text, the document
id and the file that holds it.  A streaming aggregation keeps one state entry per
digest - smallest id, its file, number of copies - in RocksDB on the executors'
disks, backed up to the checkpoint folder.  There is no watermark, so an entry never
expires, and a stopped or later run goes on where the last one ended.

Where a digest was hit more than once, the full bytes decide: those texts, and only
those, are grouped by their content, so two texts that merely share a digest stay
apart.  Grouping combines on the map side; a text with millions of copies leaves each
task once.

Texts are equal when identical after each run of ASCII white space became one space;
NULL counts as empty.  The row with the smallest id stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.llm.settings import settings
from triagekit.session import fresh_dir, materialize

# State lives on disk.  Space is not reserved ahead: a small input in many partitions
# would hold megabytes for each of them.  All partitions on an executor share its memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}
ARRIVAL_SCHEMA = "id long, digest string, locator string"


def normalized_text(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL as empty.

    Single spaces, nearly all of the runs, are already right and not matched."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_seen_texts(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Bring the state in folder ``state`` up to date with all files in ``arrivals``.

    Returns one row per digest: ``digest, id, locator, copies``.  Files that an
    earlier call has read are skipped, so the state costs what is new.
    """
    with settings(spark, STATE_SETTINGS):
        seen = (spark.readStream.schema(ARRIVAL_SCHEMA).parquet(arrivals)
                .groupBy("digest")
                .agg(F.min("id").alias("id"), F.min_by("locator", "id").alias("locator"),
                     F.count("*").alias("copies")))

        def write(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").parquet(f"{state}/seen/batch={number}")

        (seen.writeStream.outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", f"{state}/checkpoint").foreachBatch(write).start().awaitTermination())
    # An entry changes only towards a smaller id and more copies: the last version wins.
    return (spark.read.schema("digest string, id long, locator string, copies long, batch long")
            .parquet(f"{state}/seen").groupBy("digest")
            .agg(F.max_by(F.struct("id", "locator", "copies"), "batch").alias("last"))
            .select("digest", "last.*"))


def find_copies(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """``id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    ``digest`` may be any function of the normalised text: one that gives different
    texts the same value costs time, never correctness.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "exact-copies")
    content = normalized_text(docs[text])
    docs.select(docs[key].cast("long").alias("id"), digest(content).cast("string").alias("digest"),
                F.input_file_name().alias("locator")).write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    hits = (update_seen_texts(spark, f"{folder}/arrivals", f"{folder}/state")
            .where("copies > 1").select("digest"))

    texts = docs.select(docs[key].cast("long").alias("id"), digest(content).cast("string").alias("digest"),
                        content.alias("content"))
    groups = materialize(
        texts.join(broadcast_if_small(hits), "digest").groupBy("digest", "content")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).drop("content"), "copies")
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    plain = groups.join(broadcast_if_small(shared), "digest", "left_anti")

    found = arrivals.join(broadcast_if_small(plain.select("digest", "keep_id", "group_size")), "digest", "left")
    if not shared.isEmpty():
        apart = texts.join(broadcast_if_small(shared), "digest", "left_semi")
        same = apart.groupBy("digest", "content").agg(
            F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = apart.join(same, ["digest", "content"]).select("id", "digest", "keep_id", "group_size")
        found = (found.join(broadcast_if_small(shared), "digest", "left_anti")
                 .select("id", "digest", "keep_id", "group_size").union(apart))
    keep = F.coalesce("keep_id", "id")
    return found.select("id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), "digest")


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose text a row with a smaller id has."""
    dropped = find_copies(docs, text, key).where("not kept").select(F.col("id").alias("_dropped"))
    return docs.join(broadcast_if_small(dropped), docs[key] == F.col("_dropped"), "left_anti")
