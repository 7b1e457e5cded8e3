"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree gives every vector a long string of bits, one per random projection: is it
above the median?  A tree is the sorted array of these strings.  A query descends in
every tree to the longest prefix that it shares with any string, then ascends in all
trees together, one bit at a time, until enough candidates share its prefix somewhere.
Exact distances on the original vectors rank them.

The rows are dealt into blocks that fit a task, each with a forest of its own, and the
stated queries visit every block.  Equal vectors are one point that remembers its
smallest ids, so a vector shared by a third of all rows costs as much as one.

``CANDIDATES`` is the share of a block that a query compares, a thousand at least.  Vectors without any
structure need half of it for nine tenths of the true neighbours; clustered ones can do
with far less.

Vectors that are NULL, zero, or hold NULL, NaN or infinity take no part; vectors of
different length never meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from triagekit.session import materialize

TREES = 32
BITS = 32
CANDIDATES = 0.6
LEAST_CANDIDATES = 1_000
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 20_000


class PrefixForest:
    """Sorted hash strings of the rows of ``vectors``, ``trees`` times."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        self.planes = rng.normal(size=(trees, vectors.shape[1], BITS))
        self.medians = np.stack([np.median(vectors @ planes, axis=0) for planes in self.planes])
        keys = self.strings(vectors)
        self.order = keys.argsort(axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of every vector in every tree, as one integer each."""
        places = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ planes > medians) * places).sum(axis=1, dtype=np.uint64)
                         for planes, medians in zip(self.planes, self.medians)])

    def candidates(self, strings: np.ndarray, wanted: int) -> np.ndarray:
        """Rows that share a prefix with a query's ``strings`` in any tree: the longest
        prefix length that gives at least ``wanted`` of them."""
        found = np.zeros(len(self.vectors), dtype=bool)
        for free in range(BITS + 1):
            low = (strings >> np.uint64(free)) << np.uint64(free)
            high = low + (np.uint64(1) << np.uint64(free))
            first = [np.searchsorted(keys, k) for keys, k in zip(self.keys, low)]
            last = [np.searchsorted(keys, k) for keys, k in zip(self.keys, high)]
            if sum(last) - sum(first) < wanted:
                continue
            for order, start, end in zip(self.order, first, last):
                found[order[start:end]] = True
            if found.sum() >= wanted:
                break
        return np.flatnonzero(found)


def _usable(vector: Column) -> Column:
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _search(key: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not len(rows) or not len(queries):
        return empty
    vectors, asked = (np.stack([np.asarray(v.values) for v in t.column("vector").combine_chunks()]) for t in (rows, queries))
    ids = rows.column("ids").combine_chunks()
    most = max(map(len, ids))
    forest = PrefixForest(vectors)
    strings = forest.strings(asked)
    wanted = min(len(vectors), max(most, LEAST_CANDIDATES, int(CANDIDATES * len(vectors))))
    parts = []
    for number, query in enumerate(queries.column("id").to_pylist()):
        near = forest.candidates(strings[:, number], wanted)
        distance = np.sqrt(((vectors[near] - asked[number]) ** 2).sum(axis=1))
        keep = queries.column("k")[number].as_py() + 1
        if len(near) > keep:
            best = distance <= np.partition(distance, keep - 1)[keep - 1]
            near, distance = near[best], distance[best]
        for row, score in zip(near, distance):
            parts += [(query, other, score) for other in ids[int(row)].as_py() if other != query]
    if not parts:
        return empty
    query, other, score = zip(*parts)
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})


def nearest_vectors(
    table: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row where
    ``is_query`` holds, by Euclidean distance, ties to the smaller id, without itself."""
    rows = materialize(
        table.select(table[key].cast("long").alias("id"), table[vector].cast("array<double>").alias("vector"),
                     is_query.alias("asks")).where(_usable(F.col("vector"))), "vectors")
    parts = max(1, -(-rows.count() // BLOCK_VECTORS))

    def smallest(ids: Column) -> Column:
        return F.slice(F.sort_array(ids), 1, k + 1)

    points = (rows.groupBy("vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
              .agg(smallest(F.collect_list("id")).alias("ids"))
              .groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")))
    asked = rows.where("asks")
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))

    def block(own: Column, other: Column) -> list[Column]:
        return [F.size("vector").alias("length"), own, other]

    every_group, every_part = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, parts))
    points = points.withColumn("group", every_group).withColumn("part", F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int"))
    asked = (asked.withColumn("part", every_part).withColumn("k", F.lit(k))
             .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")))
    near = (points.groupBy(*block(F.col("group"), F.col("part")))
            .cogroup(asked.groupBy(*block(F.col("group"), F.col("part"))))
            .applyInArrow(_search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
