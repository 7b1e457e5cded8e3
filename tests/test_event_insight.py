"""Classifier, timelines, drift and families on small tables made up for each test."""

from __future__ import annotations

import os
import random
import re
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from triagekit.operators import bayes
from triagekit.operators.families import SPLIT_PERCENT, divide_sizes, message_families, split_families
from triagekit.operators.timeline import latest_before, running_sums
from triagekit.plans import drift, families, fields, unlabelled


def test_values_tell_the_label(spark):
    # Counts plus one of three for each label: "red" is 3:1 for a, 4 pale values of 5 say b.
    rows = [("a", "red", None)] * 2 + [("a", "blue", 1), ("b", "blue", None)] + [("b", "blue", 2)] * 2
    table = spark.createDataFrame(rows, "label string, colour string, n int")
    model = bayes.learn_values(table, ["colour", "n"], "label", ("a", "b"))
    asked = spark.createDataFrame([("red", None), ("blue", 2), ("blue", None), ("green", 1), (None, 9)], "colour string, n int")
    found = [r["predicted"] for r in bayes.predict_label(asked, model).collect()]
    # blue and NULL: (1 + 1) * (2 + 1) for a against (3 + 1) * (1 + 1) for b.
    assert found == ["a", "b", "b", "a", "b"]


def test_unlabelled_events_are_triaged(spark, data_dir):
    found = unlabelled.triage_unlabelled_events(spark, os.path.join(data_dir, "sf0.01"))
    rows, again = (sorted(map(tuple, found.collect()), key=str) for _ in range(2))
    assert rows == again and all(output.startswith(f"Classification: {predicted}\n") for *_, predicted, output in rows)
    shares = []
    for label in ("benign", "suspicious", "malicious"):
        held_back = [predicted == label for _, known, predicted, _ in rows if known == label]
        shares.append(sum(held_back) / len(held_back))
    assert sum(shares) / 3 >= 0.8
    without = duck(os.path.join(data_dir, "sf0.01")).sql(
        "SELECT DISTINCT event_id FROM soc_events WHERE length(message_sanitized) >= 20"
        " AND coalesce(lower(label_binary), '') NOT IN ('benign', 'suspicious', 'malicious')").fetchall()
    assert {(k,) for k, known, *_ in rows if known is None} == set(without)


@pytest.mark.parametrize("slot", [1, 7, 1_000])
def test_timelines_carry_totals_over_slots(spark, slot):
    rng = random.Random(slot)
    rows = [(k, rng.choice("ab"), rng.randrange(-20, 60), rng.choice([None, 1, 5, 9])) for k in range(120)]
    table = spark.createDataFrame(rows, "id int, source string, at long, n long")
    latest = {r["id"]: r["n"] for r in latest_before(table, "source", "at", ["n"], slot).collect()}
    sums = {r["id"]: r["n"] for r in running_sums(table, "source", "at", ["n"], slot).collect()}
    for key, source, at, _ in rows:
        own = [(t, n) for _, s, t, n in rows if s == source and n is not None]
        assert latest[key] == max((n for t, n in own if t < at), default=None)
        assert sums[key] == sum(n for t, n in own if t <= at)


def test_periods_compare_from_day_summaries(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    events = spark.read.parquet(os.path.join(folder, "soc_events.parquet"))
    # March is added later, without the days before it.
    for some in (events.where("ingested_at < '2026-03-01'"), events.where("ingested_at >= '2026-03-01'")):
        drift.write_day_summaries(some, scratch)
    summaries = spark.read.parquet(scratch)
    found = {r["label_binary"]: tuple(r)[1:] for r in drift.compare_periods(summaries, drift.JANUARY, drift.MARCH).collect()}
    back = {r["label_binary"]: tuple(r)[1:] for r in drift.compare_periods(summaries, drift.MARCH, drift.JANUARY).collect()}
    exact = duck(folder).sql(drift.EXACT_EVENT_DRIFT_SQL).fetchall()
    assert len(found) == len(exact) == 3
    for label, *want in exact:
        got = found[label]
        assert list(got[:2]) == want[:2]
        assert all(abs(a - b) <= 1 + 0.05 * b for a, b in zip(got[2:4], want[2:4]))
        assert all(abs(a - b) <= 0.03 for a, b in zip(got[4:], want[4:]))
        assert back[label][:4] == (got[1], got[0], got[3], got[2]) and back[label][4:] == pytest.approx(got[4:], abs=0.01)
    none = drift.compare_periods(summaries, (date(2020, 1, 1), date(2020, 1, 2)), drift.MARCH).collect()
    assert len(none) == 3 and all(r["rows_a"] == 0 and r["score_shift"] is None and r["length_shift"] is None for r in none)


def test_rules_that_fire_together_in_longer_sets(spark):
    rows = [(1, "benign", "d,b,a,c,a"), (2, "malicious", "a,b,c,d"), (3, "benign", "a,,b"), (3, "benign", "a,,b"), (4, "benign", None), (5, "benign", "a,e")]
    events = spark.createDataFrame(rows, "event_id long, label_binary string, matched_rules string")
    found = {(tuple(r["rules"]), r["label_binary"]): (r["events"], r["lift"]) for r in fields.rule_sets(events).collect()}
    sets = {rules for rules, _ in found}
    assert sets == {c for n in (2, 3, 4) for c in combinations("abcd", n)}
    assert found[("a", "b"), "benign"] == (2, pytest.approx(2 / 3 / (4 / 5)))
    assert found[("a", "b", "c", "d"), "malicious"] == (1, pytest.approx(1 / 2 / (1 / 5)))
    assert {tuple(r["rules"]) for r in fields.rule_sets(events, one_in=2).collect()} == {("a", "b")}
    assert fields.rule_sets(events.where("false")).count() == 0


def test_fields_without_events_say_nothing(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "sf0.001", "soc_events.parquet")).where("false")
    found = fields.label_information(events).collect()
    assert len(found) == 15 and all(tuple(r)[1:] == (0, None, None) for r in found)


def test_copies_are_dropped_in_parts_of_bounded_size(spark):
    events = spark.createDataFrame([(k % 3, "benign") for k in range(9)], "event_id long, label_binary string")
    once = fields._each_event_once(events)
    assert sorted(map(tuple, once.collect())) == [(k, "benign") for k in range(3)]
    first_steps = once._jdf.queryExecution().executedPlan().toString().split("Aggregate")[-1]
    assert "REBALANCE" in first_steps


def _linked(a: list[str], b: list[str]) -> bool:
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1


def test_families_are_what_is_linked(spark):
    rng = random.Random(2)
    messages = [" ".join(rng.choice(["deny", "allow", "from", f"h{rng.randrange(99)}", "é"]) for _ in range(rng.randrange(7))) for _ in range(150)]
    masked = [["0" if re.search("[0-9]", word) else word for word in message.split()] for message in messages]
    root = list(range(len(messages)))
    for a, b in combinations(range(len(messages)), 2):
        if root[a] != root[b] and _linked(masked[a], masked[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(messages)), "event_id long, message string")
    found = split_families(message_families(table, "message", "event_id"))
    got = {r["event_id"]: (r["family"], r["split"]) for r in found.collect()}
    assert [got[k][0] for k in range(len(messages))] == root
    assert len(set(got.values())) == len(set(root))


def test_no_family_could_move_to_a_better_place():
    for seed in range(60):
        rng = random.Random(seed)
        sizes = {rng.choice([1, 2, 3, 40, rng.randint(1, 5_000)]): rng.randint(1, rng.choice([2, 3_000])) for _ in range(rng.randrange(7))}
        dealt, every = divide_sizes(sizes, SPLIT_PERCENT), sum(size * n for size, n in sizes.items())
        assert {size: sum(counts) for size, counts in dealt.items()} == sizes

        def away(rows: list[int]) -> int:
            return sum(abs(100 * n - share * every) for n, share in zip(rows, SPLIT_PERCENT.values()))

        rows = [sum(size * counts[k] for size, counts in dealt.items()) for k in range(3)]
        for size, counts in dealt.items():
            for a in range(3):
                for b in range(3):
                    if a != b and counts[a]:
                        moved = [n + size * (k == b) - size * (k == a) for k, n in enumerate(rows)]
                        assert away(moved) >= away(rows)


def test_family_splits_of_a_table(spark, data_dir):
    found = families.split_by_message_family(spark, os.path.join(data_dir, "odd"))
    assert found.groupBy("family").agg(F.countDistinct("split").alias("n")).where("n > 1").isEmpty()
    events = duck(os.path.join(data_dir, "odd")).sql(f"SELECT count(*) FROM ({drift.CLEAN_SQL})").fetchall()[0][0]
    assert found.count() == events and found.where("split = 'train'").count() == pytest.approx(0.9 * events, abs=1)
