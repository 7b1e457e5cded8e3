"""Jobs on small made-up tables whose answers are known."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from triagekit.plans.incidents import group_incidents
from triagekit.plans.readiness import find_unfit
from triagekit.plans.scoring import score_models
from triagekit.sources import files

START = datetime(2026, 1, 1, 23, 50)


def test_a_pause_of_exactly_the_gap_ends_no_incident(spark):
    # Made-up events: minutes after the start, target, label, rules.
    rows = [(0, "t1", "malicious", "b,,a"), (30, "t1", "suspicious", None), (60, "t2", "suspicious", "a,c "), (90.001, None, "malicious", "")]
    events = spark.createDataFrame(
        [(k, "s", START + timedelta(minutes=m), t, label, rules) for k, (m, t, label, rules) in enumerate([*rows, rows[0]])]
        + [(0, "s", START, "t1", "malicious", "b,,a"), (9, None, START, "t1", "malicious", "a")],
        "event_id long, src_ip string, timestamp timestamp_ntz, dst_ip string, label_binary string, matched_rules string")
    found = [tuple(r) for r in group_incidents(events).orderBy("first_seen").collect()]
    last = START + timedelta(minutes=90.001)
    assert found == [("s", START, START + timedelta(minutes=60), 4, 2, 2, ["a", "b", "c "]), ("s", last, last, 1, 1, 0, [])]


def test_the_first_reason_against_an_example_counts(spark):
    answer = "Classification: benign\n"
    rows = [(1, "train", "i", "x", None, "missing_field"), (2, "test", "i", "x", answer, "seen_in_train"),
            (3, "test", "i", "X", answer, "ok"), (4, "validation", "i", "x", "Classification: Benign", "no_label"),
            (5, "train", "i", "w " * 1100, answer, "answer_cut"), (6, "train", "i", "x", answer, "ok"), (7, "test", "ix", "", answer, "ok")]
    examples = spark.createDataFrame([r[:5] for r in rows], "example_id long, split string, instruction string, input string, output string")
    assert {r["example_id"]: r["reason"] for r in find_unfit(examples).collect()} == {r[0]: r[5] for r in rows}


def test_models_are_scored_on_labelled_test_examples(spark):
    examples = spark.createDataFrame(
        [(1, "test", "Classification: benign"), (2, "test", "Classification: malicious"), (3, "test", None), (4, "train", "Classification: benign")],
        "example_id long, split string, output string")
    # Made-up answers.
    answers = spark.createDataFrame(
        [(1, "m", "Sure. CLASSIFICATION:\n Benign!"), (2, "m", "Classification: benign"), (2, "m", "Classification: benign"),
         (3, "m", "Classification: benign"), (4, "n", "Classification: benign")], "example_id long, model string, answer string")
    found = {(r["model"], r["label_binary"]): tuple(r)[2:] for r in score_models(examples, answers).collect()}
    assert len(found) == 6 and found["m", "benign"] == (1, 2, 1, 0, 0.5, 1.0, 2 / 3)
    assert found["m", "suspicious"] == (0, 0, 0, 0, None, None, None) and found["n", "malicious"] == (1, 0, 0, 0, None, 0.0, 0.0)


@pytest.mark.parametrize("line", ["5", "[]", '[{"input": "a"}]', "", '{"input": ', "text"])
def test_a_line_that_is_no_object_is_an_error(spark, scratch, line):
    path = os.path.join(scratch, "train.jsonl")
    with open(path, "w") as out:
        out.write('{"input": "a"}\n' + line + '\n{"input": "b"}\n')
    with pytest.raises(Exception, match="JSON|MALFORMED"):
        files.read_splits(spark, {"train": path}).collect()
    with pytest.raises(Exception, match="not a JSON object"):
        files.read_splits(spark, {"train": path}).count()
    with pytest.raises(Exception, match="not a JSON object"):
        files.read_splits(spark, {"train": path}).select("split").collect()
