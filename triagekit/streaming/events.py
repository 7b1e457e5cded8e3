"""Structured Streaming: clean, count and render event files as they arrive.

Each job reads a folder of Parquet event files with an explicit schema, applies
the same operators as the batch jobs, and keeps its progress in a checkpoint
folder, so it can be stopped and restarted at any point without losing or
repeating rows:

* ``start_clean_events``   - append-only Parquet file sink (exactly once through
  the sink's commit log).
* ``start_label_counts``   - running count per label in the state store; each
  micro-batch adds the complete counts in a folder of its own, so readers find
  whole counts at any time.  No watermark: late events count like any other and
  nothing expires.
* ``start_triage_examples`` - rendered examples appended to a JSON file sink,
  partitioned by split.  Captions and answers repeat in every example, so the
  files are compressed (``.json.gz``).  The split is a keyed draw on the event id, so a row's
  split is fixed on first sight and survives restarts without any state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from triagekit.functions.fs import remove_folder
from triagekit.functions.presets import KEY_COL, LABEL_COL
from triagekit.operators import clean, render, sampling

CLEAN_STREAM_KEEP = (KEY_COL, "ingested_at")
# Label counts of this many batches stay, so that a reader never loses the one it reads.
KEPT_BATCHES = 20


def event_file_stream(spark: SparkSession, source_dir: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet event files arriving in ``source_dir``, read with a fixed schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def clean_event_stream(stream: DataFrame, keep=CLEAN_STREAM_KEEP) -> DataFrame:
    """The batch cleaning rules applied to a stream of raw events."""
    present = [k for k in keep if clean.resolve_columns(stream, [k])[k]]
    return clean.clean_events(clean.conform_schema(stream, keep=present))


def _run(writer, available_now: bool):
    """Process what has arrived and stop, or keep polling every ten seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_clean_events(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                       checkpoint_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving clean event to a Parquet table."""
    cleaned = clean_event_stream(event_file_stream(spark, source_dir, schema, max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now).start(table_dir)


def start_label_counts(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                       checkpoint_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep clean-event counts per label; ``read_label_counts`` returns the newest.

    A table belongs to one checkpoint folder, whose batch numbers order its counts.  Of the
    batches that one run writes, the newest ``KEPT_BATCHES`` stay for readers under way."""
    stream = event_file_stream(spark, source_dir, schema, max_files_per_trigger)
    counts = clean_event_stream(stream).groupBy(LABEL_COL).count()

    written: list[str] = []

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        # One file, so that the counts of a batch appear all at once.
        path = f"{table_dir}/batch={batch_id}"
        batch.coalesce(1).write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > KEPT_BATCHES:
            remove_folder(spark, written.pop(0))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(add_counts)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now).start()


def read_label_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The complete counts that the newest finished batch of ``start_label_counts`` wrote."""
    counts = spark.read.schema(f"{LABEL_COL} string, count bigint, batch bigint").parquet(table_dir)
    newest = counts.agg(F.max("batch")).first()[0]
    return counts.where(F.col("batch") == F.lit(newest)).drop("batch")


def start_triage_examples(spark: SparkSession, source_dir: str, schema: StructType, answers: DataFrame,
                          out_dir: str, checkpoint_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Render arriving clean events as examples and append them, one folder per split."""
    cleaned = clean_event_stream(event_file_stream(spark, source_dir, schema, max_files_per_trigger))
    examples = render.build_examples(cleaned, answers, keep=(KEY_COL,))
    split = sampling.assign_split(examples)
    writer = (
        split.writeStream.format("json")
        .partitionBy("split")
        .option("compression", "gzip")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now).start(out_dir)


EXAMPLE_STREAM_SCHEMA = (
    "event_id bigint, instruction string, input string, output string, label_binary string, split string"
)


def read_stream_examples(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed rows of ``start_triage_examples``; uncommitted files are never read."""
    return spark.read.schema(EXAMPLE_STREAM_SCHEMA).json(out_dir)
