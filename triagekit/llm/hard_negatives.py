"""Hard negatives: rows of another label that score high, but clearly below a positive.

Scores are exact inner products of vectors of whole numbers.  Several candidates share
one multiplication: their components are biased to be positive and packed into separate
fields of one wide integer, each field wide enough for a whole inner product.  The packed
numbers are multiplied once per component of the anchor, and the fields of the sums are
the scores.  The integers travel in doubles, which hold 53 bits exactly and which every
processor multiplies fastest.  Components too large for one field are multiplied in parts.

The anchors are a stated set of queries against all rows.  Both are dealt into blocks that
fit a task, and every block of anchors meets every block of rows, first for the positives,
then for the negatives that lie between two shares of each positive's score.

Rows without a label or id take no part, nor do vectors that are NULL or hold NULL, NaN,
infinity or numbers of ``LARGEST`` and more.  Vectors of different length never meet.  Rows
that repeat an id are candidates of their own; an anchor that is repeated counts once, with
its smallest label and vector.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.llm.whitening import usable_vector
from triagekit.session import materialize

BLOCK_ROWS = 10_000
BLOCK_ANCHORS = 10_000
# Anchors scored at a time against a block of rows.
ANCHORS_AT_ONCE = 200
# Inner products of smaller components fit 64 bits for up to 2,048 dimensions.
LARGEST = 1 << 26
# Bits of whole numbers that a double holds.
EXACT_BITS = 53


def _field_sums(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of vectors without negative components, several rows a multiplication."""
    width = max(1, (anchors.shape[1] * int(anchors.max()) * int(rows.max())).bit_length())
    if width > EXACT_BITS:
        half = int(anchors.max()).bit_length() // 2
        return (_field_sums(anchors >> half, rows) << half) + _field_sums(anchors & ((1 << half) - 1), rows)
    fields = EXACT_BITS // width
    padded = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]))
    padded[:len(rows)] = rows
    places = width * np.arange(fields)
    packed = (padded.reshape(-1, fields, rows.shape[1]) * 2.0 ** places[:, None]).sum(axis=1)
    sums = (anchors.astype(float) @ packed.T).astype(np.int64)
    return ((sums[:, :, None] >> places) & ((1 << width) - 1)).reshape(len(anchors), -1)[:, :len(rows)]


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all ``anchors`` with all ``rows``, both of whole numbers."""
    low_anchor, low_row = anchors.min(), rows.min()
    biased = anchors - low_anchor
    return (_field_sums(biased, rows - low_row) + low_row * biased.sum(axis=1)[:, None]
            + low_anchor * rows.sum(axis=1)[None, :])


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, earlier places first among equals."""
    if len(scores) <= k:
        return np.arange(len(scores))
    last = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > last)
    return np.concatenate([above, np.flatnonzero(scores == last)[:k - len(above)]])


def _vectors(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks()
    return np.asarray(values.flatten()).reshape(len(values), -1)


def _meet(points: DataFrame, anchors: DataFrame, parts: int, groups: int, kept: Callable, schema: str) -> DataFrame:
    """Score every block of ``anchors`` against every block of ``points``.

    ``kept(anchor, same, other, scores)`` is told which places of a block have the anchor's label
    and which another one; it gives further columns and the places chosen for them."""

    def score(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(asked):
            rows = rows.sort_by("id")
            ids, labels = rows.column("id").to_numpy(), np.array(rows.column("label").to_pylist(), dtype=object)
            vectors, own = _vectors(rows), _vectors(asked)
            asked = asked.drop_columns(["vector"]).to_pylist()
            for start in range(0, len(asked), ANCHORS_AT_ONCE):
                scores = inner_products(own[start:start + ANCHORS_AT_ONCE], vectors)
                for anchor, line in zip(asked[start:start + ANCHORS_AT_ONCE], scores):
                    other = ids != anchor["id"]
                    for columns, places in kept(anchor, (labels == anchor["label"]) & other, labels != anchor["label"], line):
                        found += [(anchor["id"], *columns, int(ids[k]), int(line[k])) for k in places]
        names = [field.split()[0] for field in schema.split(", ")]
        columns = list(zip(*found)) or [()] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    cell = [F.size("vector").alias("length"), F.col("part"), F.col("group")]
    points = points.select("id", "label", "vector", dealt(parts).alias("part"), every(groups).alias("group"))
    anchors = anchors.withColumn("group", dealt(groups)).withColumn("part", every(parts))
    return points.groupBy(*cell).cogroup(anchors.groupBy(*cell)).applyInArrow(score, schema)


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    vector: str = "embedding",
    label: str = "label",
    key: str = "vec_id",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its highest-scoring other rows of the same label.  For each,
    the highest-scoring rows of other labels follow whose score lies within ``percent`` of
    the positive's.  Equal scores are ordered by id.
    """
    small = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    points = materialize(
        table.where(usable_vector(table[vector]) & (F.size(table[vector]) > 0)).select(
            table[key].cast("long").alias("id"), table[label].alias("label"),
            table[vector].cast("array<double>").alias("vector"), is_anchor.alias("asks"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & small)
        .withColumn("vector", F.col("vector").cast("array<long>")), "labelled-vectors")
    anchors = materialize(
        points.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"), "anchors")
    parts = max(1, -(-points.count() // BLOCK_ROWS))
    groups = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def best_same(anchor: dict, same: np.ndarray, other: np.ndarray, scores: np.ndarray):
        places = np.flatnonzero(same)
        yield (), places[_first(scores[places], positives)]

    best = Window.partitionBy("id").orderBy(F.desc("score"), "positive")
    found = _meet(points, anchors, parts, groups, best_same, "id long, positive long, score long")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    chosen = materialize(found.groupBy("id").agg(F.collect_list(F.struct("positive", "score", "place")).alias("positives")), "positives")

    low, high = percent

    def below_positives(anchor: dict, same: np.ndarray, other: np.ndarray, scores: np.ndarray):
        places = np.flatnonzero(other)
        own = 100 * scores[places]
        for positive in anchor["positives"]:
            fits = places[(low * positive["score"] <= own) & (own <= high * positive["score"])]
            yield (positive["positive"], positive["place"], positive["score"]), fits[_first(scores[fits], negatives)]

    ranked = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = _meet(points, anchors.join(chosen, "id"), parts, groups, below_positives,
                  "anchor_id long, positive_id long, place long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
