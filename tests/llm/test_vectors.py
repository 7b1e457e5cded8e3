"""Whitening and hard negatives against numpy and brute force, on vectors made up for each test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from triagekit.llm import hard_negatives as negatives
from triagekit.llm.queries import embedding_hard_negatives, whitened_embeddings
from triagekit.llm.whitening import fit_whitening, identity_error, leading_components, whiten

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_solve_the_matrix(size):
    some = np.random.default_rng(size).normal(size=(size, size))
    for matrix in (some @ some.T, np.eye(size), np.diag(np.arange(size) // 2 + 1.0), np.ones((size, size))):
        values, found = leading_components(matrix, min(8, size))
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-12 * size)
        assert np.allclose(found @ found.T, np.eye(len(found)), atol=1e-12)
        assert np.allclose(matrix @ found.T, found.T * values, atol=1e-11 * size)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [1, None, 3, 4, 5, 6], "x"), (902, [1, 2], "x"), (903, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, whitened string").repartition(3)
    model = fit_whitening(table, components=4)
    found = whiten(table, model)
    assert found.columns == ["vec_id", "embedding", "whitened"] and identity_error(found) < 1e-9
    got = {r["vec_id"]: r["whitened"] for r in found.collect()}
    values, components = np.linalg.eigh(np.cov(vectors.T, bias=True))
    want = (vectors - vectors.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted(got) == list(range(400))
    assert np.allclose(np.abs([got[k] for k in range(400)]), np.abs(want), atol=1e-7)


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0]), (3, [NAN, 1.0]), (4, [INF, 1.0])], "vec_id long, embedding array<float>")
    for rows, count in ((table, 2), (table.limit(1), 1), (table.where("false"), 0)):
        model = fit_whitening(rows)
        assert model.rows == count and not len(model.eigenvalues)
        assert whiten(rows, model).count() == count


def test_whitened_table(spark, scratch):
    vectors = np.random.default_rng(2).normal(size=(50, 3)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(99, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    steps = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    away = 50 * steps - steps.sum(axis=0)
    variances = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1]
    found = whitened_embeddings(spark, scratch).collect()
    assert len(found) == 150
    for row in found:
        assert row["n"] == 50 and row["deviation"] == (away[row["vec_id"]] ** 2).sum() and row["identity_error"] < 1e-9
        assert row["explained"] == pytest.approx(variances[row["component"] - 1] / variances.sum())


@pytest.mark.parametrize("largest", [1, 90, 5_000, 1 << 20, negatives.LARGEST - 1])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    anchors, rows = (rng.integers(-largest, largest + 1, (n, 70)) for n in (9, 31))
    assert (negatives.inner_products(anchors, rows) == anchors @ rows.T).all()
    assert (negatives.inner_products(anchors * 0, rows) == 0).all()


def _brute_force(rows: list[tuple], positives: int = 5, most: int = 10) -> list[tuple]:
    found = []
    for anchor, label, vector in (row for row in rows if row[0] % 4 == 0):
        ranked = sorted((-int(np.dot(vector, v)), k, name) for k, name, v in rows if k != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:most]
            found += [(anchor, positive, place + 1, k, -score, -own) for place, (own, k, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("block", [10_000, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(8)
    rows = [(k, "abc"[k % 3], rng.integers(-9, 30, 5).tolist()) for k in range(60)]
    # A common vector, a zero vector and one that is far larger than the others.
    rows += [(k, "ab"[k % 2], [3, 1, 4, 1, 5]) for k in range(60, 90)] + [(92, "a", [0] * 5), (96, "b", [40_000_000, 1, 1, 1, 1])]
    odd = [(200, None, [1] * 5), (204, "a", None), (208, "a", [1, None, 1, 1, 1]), (None, "a", [1] * 5), (212, "a", [1 << 40] * 5), (216, "a", [])]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], "vec_id long, label string, embedding array<long>, score string")
    found = negatives.hard_negatives(table, F.col("vec_id") % 4 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _brute_force(rows)
    assert negatives.hard_negatives(table.where("false"), F.col("vec_id") % 4 == 0).count() == 0


def test_hard_negatives_of_a_table(spark, scratch):
    rows = [(100, 1, [1.0, 0.5]), (1, 1, [1.0, 0.25]), (7, 0, [1.0, 0.0]), (2, 2, [0.5, 0.501]), (3, 2, [NAN, 1.0]), (4, 2, [0.1, 0.1])]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = [tuple(r) for r in embedding_hard_negatives(spark, scratch).collect()]
    # Row 7 becomes label 1.  Its score is 256 * 256, that of row 1 is 256 * 256 + 128 * 64.
    assert found == [(100, 1, 1, 2, 73_728, 49_152), (100, 7, 1, 2, 65_536, 49_152)]
