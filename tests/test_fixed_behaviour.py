"""Known answers on small tables made up for each test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from triagekit.operators import profile, prompts
from triagekit.plans.examples import write_training_subsets
from triagekit.plans.quality import redelivered_event_report, source_share_report
from triagekit.sources import files

EXAMPLE = "example_id long, split string, instruction string, input string, output string"


def test_subsets_of_any_size_are_exact_and_nested(spark, scratch):
    rows = [(i, s, "do", f"in {i}", "out") for i, s in enumerate(["train"] * 30 + ["validation"] * 9)]
    chosen = write_training_subsets(spark.createDataFrame(rows, EXAMPLE), scratch, {
        "tiny": {"train": 5, "validation": 2}, "more": {"train": 10, "validation": 2}})
    found = {}
    for row in chosen.collect():
        found.setdefault((row["subset"], row["split"]), set()).add(row["example_id"])
    assert {k: len(v) for k, v in found.items()} == {
        ("tiny", "train"): 5, ("tiny", "validation"): 2, ("more", "train"): 10, ("more", "validation"): 2}
    assert found["tiny", "train"] < found["more", "train"]
    assert spark.read.json(os.path.join(scratch, "more", "train")).count() == 10


def test_report_returns_every_text(spark, scratch):
    texts = ["benign", "benign ", " benign", "", None, "a\r\nb", "a\nb", "a,b", 'say "x"', "\\N ", "\\N", "NULL", '""', "\\"]
    rows = [(t, i) for i, t in enumerate(texts)]
    path = files.write_report(spark.createDataFrame(rows, "label string, n int"), os.path.join(scratch, "r"))
    with open(os.path.join(path, "notes.csv"), "w") as stray:
        stray.write("not,a,report\n")
    back = {r["n"]: r["label"] for r in files.read_report(spark, path, "label string, n int").collect()}
    assert back == {i: t for i, t in enumerate(texts)}


def test_splits_from_single_files_and_copied_folders(spark, scratch):
    plain = os.path.join(scratch, "train_10k.jsonl")
    with open(plain, "w") as file:
        file.write('{"instruction": "a", "input": "b\\nc", "output": null}\n')
    assert [tuple(r) for r in files.read_splits(spark, {"train": plain}).collect()] == [("train", "a", "b\nc", None)]
    copied = os.path.join(scratch, "copied")
    os.mkdir(copied)
    os.link(plain, os.path.join(copied, "part-0.json"))
    assert files.read_splits(spark, {"x": copied}, finished=False).count() == 1
    try:
        files.read_splits(spark, {"x": copied})
    except FileNotFoundError:
        return
    raise AssertionError("an unfinished folder was read")


def test_long_conversations_are_not_compared_pair_by_pair(spark):
    turns = spark.range(40_000).select(
        F.lit(1).alias("conv_id"), F.col("id").cast("int").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("content"))
    text = prompts.chat_text(turns.union(turns.limit(5)))
    assert "array_distinct" not in text._jdf.queryExecution().toString()
    assert text.first()["n_messages"] == 40_000


def test_examples_in_two_splits_are_found(spark):
    rows = [("do", "a", "x", "train"), ("do", "a", "x", "test"), ("do", "a", "x", "test"),
            ("do", "b", None, "train"), ("do", "b", None, "train"), ("do", "c", None, "test"), ("do", "c", None, "train")]
    found = profile.cross_split_duplicates(spark.createDataFrame(rows, "instruction string, input string, output string, split string"))
    assert sorted((r["input"], r["splits"], r["rows"]) for r in found.collect()) == [
        ("a", ["test", "train"], 3), ("c", ["test", "train"], 2)]


def test_event_reports_on_known_events(spark, scratch):
    kind = "event_id long, label_binary string, message_sanitized string, src_ip string"
    text = "a message that is long enough"
    events = [(1, "benign", text, "10.0.0.1"), (1, "benign", text, "10.0.0.1"), (2, "Malicious", text, "10.0.0.1"),
              (3, "benign", text, None), (4, "unknown", text, "10.0.0.2"), (5, "benign", "short", "10.0.0.2")]
    for table, rows in (("soc_events", events), ("legacy_events", events[2:4])):
        spark.createDataFrame(rows, kind).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    sources = {r["src_ip"]: tuple(r)[1:] for r in source_share_report(spark, scratch).collect()}
    assert sources == {"10.0.0.1": (3, 0.75, 2, 0, 1), None: (1, 0.25, 1, 0, 0)}
    again = {r["source"]: tuple(r)[1:] for r in redelivered_event_report(spark, scratch).collect()}
    assert again == {"soc_events": (6, 5, 1, 1), "legacy_events": (2, 2, 0, 0)}
