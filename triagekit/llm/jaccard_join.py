"""Exact Jaccard similarity join of documents on word shingles, in metric space.

The Jaccard distance is a metric, so a pivot tells which documents may be near each
other: two within distance e differ by at most e in their distance to any pivot.
Documents are dealt into regions and joined region by region, in three steps.

1. *Rare shingles.*  Unrelated texts all lie at distance 1, where no pivot document can
   part them.  A set with more shingles of its own than two linked sets may differ in has
   no partner and leaves.  Of the others, two linked sets share one of their rarest
   shingles, in any order that all sets agree on: those that do are the first regions.
   Common passages come last in that order and connect nothing.
2. *Voronoi regions.*  Connected regions that are still large are divided: pivots are
   drawn, each document goes to its nearest pivot and, where the triangle inequality
   allows a partner on the other side, to that region too.  This repeats on what is
   still large.  A region that pivots don't shrink is joined block against block.
3. *Region join.*  Inside a region, documents take turns as pivots; sizes and the
   distances to earlier pivots rule out most pairs, set intersections decide the rest.

Documents with equal sets are one point, represented by the smallest id, so thousands
of copies cost as much as one.  No step samples, caps or drops candidates.

NULL texts and texts without words have an empty set and link with nothing, and neither
do rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.llm.settings import TEXT_BATCHES, settings
from triagekit.llm.text_hash import byte_blocks, mix, shingle_sets
from triagekit.operators.components import connected_components
from triagekit.session import materialize

# Documents in a region that one task joins, and pivots that divide a larger one.
REGION_DOCUMENTS = 4_000
PIVOTS = 16
# Shingles that one task holds to find those of a single document.
PART_SHINGLES = 1_000_000


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _describe(text: Column, width: int) -> Column:
    @F.arrow_udf("n_shingles long, set_hash long")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [found for block in byte_blocks(texts) for found in map(_size_and_hash, shingle_sets(block, width))]
        sizes, hashes = zip(*sets) if sets else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(np.array(hashes, np.uint64).view(np.int64))],
            names=["n_shingles", "set_hash"])

    return describe(text)


def _size_and_hash(found: np.ndarray) -> tuple[int, np.uint64]:
    return len(found), np.add.reduce(mix(found))


def _shingles(text: Column, width: int) -> Column:
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return _lists([found for block in byte_blocks(texts) for found in shingle_sets(block, width)])

    return shingles(text)


def _own_shingles(texts: DataFrame, width: int, sixteenths: int, parts: int) -> DataFrame:
    """``id, own``: how many shingles of each of ``texts (id, text)`` no other text has.

    Only the given sixteenths of all shingles are looked at.  They travel packed, by
    hash; one that a block of texts repeats is sent twice, so frequent ones stay few."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("id").to_numpy(), 0
            for block in byte_blocks(batch.column("text")):
                sets = [found[:np.searchsorted(found, np.uint64(sixteenths << 60))] if sixteenths < 16 else found
                        for found in shingle_sets(block, width)]
                owner = np.repeat(ids[done:done + len(block)], [len(found) for found in sets])
                done += len(block)
                shingle = np.concatenate(sets)
                order = np.argsort(shingle, kind="stable")
                shingle, owner = shingle[order], owner[order]
                sent = np.append(np.ones(min(2, len(shingle)), bool), shingle[2:] != shingle[:-2])
                shingle, owner = shingle[sent], owner[sent]
                part = (shingle % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((owner, part))
                used, first = np.unique(part[order], return_index=True)
                packed = (shingle >> np.uint64(28)).astype(np.uint32)[order]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(used, pa.int64()),
                    "shingles": pa.array([x.tobytes() for x in np.split(packed, first[1:])][:len(used)], pa.binary()),
                    "owners": pa.array([x.tobytes() for x in np.split(owner[order], first[1:])][:len(used)], pa.binary())})

    def single(table: pa.Table) -> pa.Table:
        shingle = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint32)
        owner = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
        _, first, count = np.unique(shingle, return_index=True, return_counts=True)
        return pa.table({"id": owner[first[count == 1]]})

    dealt = texts.mapInArrow(deal, "part long, shingles binary, owners binary")
    return dealt.groupBy("part").applyInArrow(single, "id long").groupBy("id").agg(F.count("*").alias("own"))


def _rarest_shingles(members: DataFrame, threshold: float) -> DataFrame:
    """``id, shingle``: enough of each set's rarest shingles that linked sets share one.

    Sets with n shingles that link have at least threshold * n in common, so the rarest
    (1 - threshold) * n + 1 of either can't all be missing from the other's.  Shingles of a
    single set come first in the order and are left out."""
    every = members.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = every.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = every.join(counts, "shingle").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    most = F.floor(F.col("n") * (1 - threshold) + 1e-6) + 1 - (F.col("n") - F.size("shared"))
    return shared.select("id", F.explode(F.slice("shared", 1, F.greatest(most, F.lit(0)).cast("int"))).alias("rare")).select(
        "id", F.col("rare.shingle").alias("shingle"))


def _region_links(
    ids: np.ndarray, sets: list[np.ndarray], threshold: float, sides: np.ndarray | None = None
) -> np.ndarray:
    """The smallest linked id of each document in one region.

    Components are enough: a pair that is already connected isn't compared again.
    With ``sides``, only pairs with one document on either side are compared."""
    order = np.lexsort((ids, [len(s) for s in sets]))
    ids, sets = ids[order], [sets[k] for k in order]
    size = np.array([len(s) for s in sets])
    ends = np.cumsum(size)
    starts = ends - size
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(codes.max() + 1, dtype=bool)
    root = ids.copy()
    distances: list[np.ndarray] = []
    far = 1 - threshold + 1e-9
    for k in range(len(ids) - 1):
        last = np.searchsorted(size, size[k] / threshold + 1e-6, side="right")
        if last <= k + 1:
            continue
        near = root[k + 1:last] != root[k]
        if sides is not None:
            near &= sides[order[k + 1:last]] != sides[order[k]]
        for known in distances:
            near &= np.abs(known[k + 1:last] - known[k]) <= far
        if not near.any():
            continue
        whole = len(distances) < 4
        low, high = (0, len(ids)) if whole else (k + 1, last)
        marked[codes[starts[k]:ends[k]]] = True
        common = np.add.reduceat(marked[codes[starts[low]:ends[high - 1]]], starts[low:high] - starts[low], dtype=int)
        marked[codes[starts[k]:ends[k]]] = False
        union = size[k] + size[low:high] - common
        if whole:
            distances.append(1 - common / union)
        linked = (100 * common >= round(100 * threshold) * union)[k + 1 - low:last - low] & near
        for other in np.unique(root[k + 1:last][linked]):
            root[root == max(other, root[k])] = min(other, root[k])
    back = np.empty_like(root)
    back[order] = root
    return back


def _join_regions(members: DataFrame, threshold: float) -> DataFrame:
    """Edges ``(a, b)`` from ``members (region, side, id, shingles)``."""

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [np.asarray(s.values) for s in table.column("shingles").combine_chunks()]
        sides = table.column("side").to_numpy()
        apart = sides if sides.max() > 0 else None
        return pa.table({"a": ids, "b": _region_links(ids, sets, threshold, apart)})

    return members.groupBy("region").applyInArrow(join, "a long, b long").where("a <> b")


def _near_pivots(threshold: float):
    """Indexes of the pivots whose region a document belongs to or may link into."""

    @F.arrow_udf("array<int>")
    def near(shingles: pa.Array, pivots: pa.Array) -> pa.Array:
        found = []
        for own, centres in zip(shingles, pivots):
            own = np.asarray(own.values)
            away = []
            for centre in centres.values:
                common = np.isin(own, np.asarray(centre.values), assume_unique=True).sum()
                away.append(1 - common / (len(own) + len(centre.values) - common))
            away = np.array(away)
            found.append(np.flatnonzero(away <= away.min() + 2 * (1 - threshold) + 1e-9))
        return pa.array(found, pa.list_(pa.int32()))

    return near


def _divide(members: DataFrame, threshold: float) -> DataFrame:
    """Divide regions until each fits a task; see the module's second step."""
    done = []
    while True:
        sizes = members.groupBy("region").agg(F.count("*").alias("documents"))
        large = materialize(sizes.where(F.col("documents") > REGION_DOCUMENTS), "large-regions")
        if large.isEmpty():
            return _union([*done, members])
        done.append(members.join(F.broadcast(large), "region", "left_anti"))
        rest = members.join(F.broadcast(large), "region")
        drawn = rest.where(F.pmod(F.xxhash64("region", "id"), F.col("documents")) < 2 * PIVOTS)
        pivots = drawn.groupBy("region").agg(F.slice(F.collect_list("shingles"), 1, PIVOTS).alias("pivots"))
        split = materialize(
            rest.join(pivots, "region", "left")
            .withColumn("near", _near_pivots(threshold)("shingles", F.coalesce("pivots", F.array("shingles"))))
            .select("region", "documents", "side", "id", "shingles", F.explode("near").alias("near")), "regions")
        grown = split.groupBy("region", "near").agg(F.count("*").alias("now"))
        stuck = materialize(
            grown.join(F.broadcast(large), "region").groupBy("region")
            .agg(F.max(F.col("now") / F.col("documents")).alias("kept")).where("kept > 0.7").select("region"), "undivided")
        members = split.join(F.broadcast(stuck), "region", "left_anti").select(
            F.xxhash64("region", "near").alias("region"), "side", "id", "shingles")
        blocks = rest.join(F.broadcast(stuck), "region").withColumn(
            "blocks", F.ceil(2 * F.col("documents") / REGION_DOCUMENTS).cast("int"))
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        done.append(
            blocks.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"),
                    F.when(F.col("own") > F.col("other"), 2).when(F.col("own") < F.col("other"), 1)
                    .otherwise(0).alias("side"), "id", "shingles"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0].select("region", "side", "id", "shingles")
    for part in parts[1:]:
        whole = whole.union(part.select("region", "side", "id", "shingles"))
    return whole


def similar_documents(
    docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when the Jaccard similarity of their ``width``-word shingle sets
    reaches ``threshold`` (whole percents); a component is named by its smallest id.
    """
    with settings(docs.sparkSession, TEXT_BATCHES):
        return _similar_documents(docs, text, key, width, threshold)


def _similar_documents(docs: DataFrame, text: str, key: str, width: int, threshold: float) -> DataFrame:
    points = materialize(
        docs.select(docs[key].cast("long").alias("id"), _describe(docs[text], width).alias("set"))
        .select("id", "set.*"), "shingle-sets")
    equal = materialize(
        points.where("n_shingles > 0 AND id IS NOT NULL").groupBy("n_shingles", "set_hash")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "equal-sets")
    copies = points.select("id", "n_shingles", "set_hash").join(
        broadcast_if_small(equal), ["n_shingles", "set_hash"]).select("id", "first")
    copies = materialize(copies.where("id <> first"), "set-copies")

    # A part of all shingles that unrelated sets fill well beyond what linked ones may differ in.
    sixteenths = min(16, ceil(40 * (1 - threshold)))
    total = points.agg(F.sum("n_shingles")).first()[0] or 0
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text")).where("id IS NOT NULL").join(
        broadcast_if_small(copies.select("id")), "id", "left_anti")
    own = _own_shingles(texts, width, sixteenths, 1 + total * sixteenths // (16 * PART_SHINGLES))
    apart = materialize(
        points.join(own, "id").where(F.col("own") > F.col("n_shingles") * (1 - threshold) + 1e-6).select("id"), "unrelated")
    sets = materialize(
        texts.join(broadcast_if_small(apart), "id", "left_anti")
        .select("id", _shingles(F.col("text"), width).alias("shingles")).where(F.size("shingles") > 0), "sets")

    rare = materialize(_rarest_shingles(sets, threshold), "rare-shingles")
    shared = materialize(
        rare.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
        .where("n > 1"), "shared-shingles")
    pairs = shared.select(F.col("low").alias("a"), F.col("high").alias("b"))
    more = broadcast_if_small(shared.where("n > 2").select("shingle", "low"))
    near = connected_components(pairs.union(rare.join(more, "shingle").select("low", "id")).where("a <> b"))

    near = near.select("id", F.col("root").alias("region"))
    members = materialize(
        sets.join(broadcast_if_small(near), "id").select("region", F.lit(0).alias("side"), "id", "shingles"), "members")
    links = _join_regions(_divide(members, threshold), threshold)
    groups = connected_components(links.union(copies.toDF("a", "b")))
    return points.select("id", "n_shingles").join(broadcast_if_small(groups), "id", "left").select(
        "id", "n_shingles", F.coalesce("root", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id."""
    dropped = similar_documents(docs, text, key).where("component_id <> id").select(F.col("id").alias("_dropped"))
    return docs.join(broadcast_if_small(dropped), docs[key] == F.col("_dropped"), "left_anti")
