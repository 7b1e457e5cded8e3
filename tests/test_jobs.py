"""Whole jobs: the preparation job (rerun after a stop, command line) and the streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from triagekit.sources import files
from triagekit.streaming import events as streaming

SPLITS = ("train", "validation", "test")


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _read_back(spark, out):
    return files.read_splits(spark, {s: f"{out}/{s}" for s in SPLITS})


def test_streams_survive_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    events = spark.read.parquet(f"{root}/soc_events.parquet")
    answers = spark.read.parquet(f"{root}/label_answers.parquet")
    source = os.path.join(scratch, "arrivals")
    first = F.col("timestamp") < F.lit("2026-02-15").cast("timestamp_ntz")
    events.where(first | F.col("timestamp").isNull()).write.parquet(source)

    def run_all():
        for query in (
            streaming.start_clean_events(spark, source, events.schema, f"{scratch}/clean", f"{scratch}/c1",
                                         max_files_per_trigger=1),
            streaming.start_label_counts(spark, source, events.schema, f"{scratch}/counts", f"{scratch}/c2"),
            streaming.start_triage_examples(spark, source, events.schema, answers, f"{scratch}/ex", f"{scratch}/c3"),
        ):
            query.awaitTermination()

    run_all()
    events.where(~first).write.mode("append").parquet(source)
    run_all()
    run_all()  # a restart with nothing new changes nothing

    from triagekit.operators import clean

    expected = clean.clean_events(clean.conform_schema(events, keep=("event_id", "ingested_at")))
    got = spark.read.parquet(f"{scratch}/clean")
    assert _bag(got.select(*expected.columns)) == _bag(expected)
    counts = dict(streaming.read_label_counts(spark, f"{scratch}/counts").collect())
    assert counts == dict(expected.groupBy("label_binary").count().collect())
    examples = streaming.read_stream_examples(spark, f"{scratch}/ex")
    assert examples.count() == expected.count()
    assert {r[0] for r in examples.select("split").distinct().collect()} == set(SPLITS)
    stored = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(f"{scratch}/ex") for name in names)
    texts = examples.agg(F.sum(F.octet_length("input") + F.octet_length("output"))).first()[0]
    assert stored < texts / 3


def test_old_label_counts_are_removed(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "KEPT_BATCHES", 2)
    events = spark.createDataFrame([(k, "benign", "a message that is long enough") for k in range(5)],
                                   "event_id long, label_binary string, message_sanitized string")
    events.repartition(5).write.parquet(f"{scratch}/source")
    streaming.start_label_counts(spark, f"{scratch}/source", events.schema, f"{scratch}/counts", f"{scratch}/state",
                                 max_files_per_trigger=1).awaitTermination()
    assert len([name for name in os.listdir(f"{scratch}/counts") if name.startswith("batch=")]) == 2
    assert [tuple(r) for r in streaming.read_label_counts(spark, f"{scratch}/counts").collect()] == [("benign", 5)]
