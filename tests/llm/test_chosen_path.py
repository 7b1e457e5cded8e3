"""Near-copies by chosen paths against all pairs, on small tables made up for each test."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from triagekit.llm import chosen_path
from triagekit.llm.chosen_path import near_copies
from triagekit.llm.queries import near_copy_groups

# Columns whose names the operator also uses inside.
SCHEMA = "doc_id long, text string, id string, set string, node string, root string, tokens string"


def _shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def _components(texts: list[str | None], width: int) -> list[int]:
    """The first row that each row is connected to by links of at least four fifths."""
    sets = [_shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def _changed(text: str, share: float, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"new{rng.integers(9999)}" if rng.random() < share else word for word in text.split(" "))


def _some_texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    passage = " ".join(f"shared{k}" for k in range(40))
    base = [" ".join(f"w{rng.integers(5000)}" for _ in range(n)) for n in (30, 80, 200, 6_000)]
    texts = [None, None, "", " \t\n", "one", "ONE", "one two", "one two three", "é", "x" * 9_000, *base, base[2].upper(), base[1]]
    texts += [_changed(text, share, k) for k, share in enumerate((0.005, 0.02, 0.04, 0.06, 0.1)) for text in base[1:]]
    # A passage that many otherwise different documents share, and many near-copies of one text.
    texts += [passage + " " + " ".join(f"own{rng.integers(9999)}" for _ in range(20 + 3 * k)) for k in range(60)]
    return texts + [_changed(base[2], 0.01 + k % 5 / 100, 100 + k) for k in range(150)]


@pytest.mark.parametrize("leaf", [2_000, 16])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(chosen_path, "LEAF", leaf)
    texts = _some_texts()
    rows = [(3 * k + 1, text, *["clash"] * 5) for k, text in enumerate(texts)]
    found = {r["id"]: r for r in near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), width=4).collect()}
    assert len(found) == len(texts)
    assert [found[3 * k + 1]["component_id"] for k in range(len(texts))] == [3 * r + 1 for r in _components(texts, 4)]
    assert [found[3 * k + 1]["n_shingles"] for k in range(len(texts))] == [len(_shingles(t, 4)) for t in texts]


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    text = " ".join(f"word{k}" for k in range(50))
    rows = [(7, text), (7, text), (7, "other words stand here"), (None, text), (None, None), (9, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in near_copies(docs).collect()), key=str)
    assert found == sorted([(7, 46, 7), (7, 46, 7), (7, 1, 7), (None, 46, 7), (None, 0, None), (9, 47, 7)], key=str)
    assert near_copies(docs.where("false")).count() == 0


def test_groups_of_a_table(spark, scratch):
    text = " ".join(f"word{k}" for k in range(50))
    spark.createDataFrame([(4, text), (2, text + " end"), (3, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = sorted(tuple(r) for r in near_copy_groups(spark, scratch).select("doc_id", "n_shingles", "component_id", "kept").collect())
    assert found == [(2, 48, 2, True), (3, 0, 3, True), (4, 47, 2, False)]
