"""Near-copies of documents by a chosen-path set similarity join.

A document is its set of word shingles.  Random functions pick a smallest shingle, a
minwise token, from every set; two sets of similarity s have the same one with
probability s.  A tree branches documents by such tokens: those with the same token
share a node.

* A *small* node is compared exhaustively: by short sketches of 64 tokens first, and
  whatever is alike, on the full sets.
* A *large* node branches again, by two further tokens that its path selects, so that a
  linked pair is expected to meet in more than one child.
* A large node that hardly shrinks holds near-copies of one text.  Its documents are
  compared with a few of their own kind on the full sets; that joins most of them.  The
  others then meet everything in the node, in blocks that fit a task.

Independent trees repeat this.  A pair of similarity 0.8 is missed by one tree with
probability of about a quarter, and by six of them less than once in a thousand times;
similar documents in a group find each other by many ways.  No candidate is dropped or
capped, and every link is confirmed on the full sets.

Equal sets are one point, so thousands of copies cost as much as one.  Sets are known by a
64-bit hash.  NULL texts and texts without words have an empty set and link with nothing.
Rows that share an id are separate texts with that id; a NULL id counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.llm.text_hash import byte_blocks, mix, shingle_sets
from triagekit.operators.components import connected_components
from triagekit.session import materialize

TREES = 6
TOKENS = 64
BRANCHES = 2
# Documents of a node, or a block of one, that a task compares.
LEAF = 2_000
# A child with more than this share of its parent's documents holds near-copies.
HARDLY_SHRUNK = 0.75
# Equal tokens of two sketches, of 64, from which the full sets are compared: five standard
# deviations below what a similarity of 0.8 is expected to give.
ALIKE = 35
PIVOTS = 4

_FACTORS = np.random.default_rng(12).integers(1 << 63, size=TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _set_key(shingles: np.ndarray) -> np.uint64:
    return np.add.reduce(mix(shingles)) + np.uint64(len(shingles))


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """``TOKENS`` smallest hashes for each of ``sets``, none of which is empty."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), TOKENS), np.uint32)
    for k, factor in enumerate(_FACTORS):
        found[:, k] = np.minimum.reduceat((every * factor) >> np.uint64(32), starts)
    return found


def _describe(text: Column, width: int) -> Column:
    """``struct<n_shingles, set, tokens, sketch>`` of each whole text."""

    @F.arrow_udf("n_shingles long, set long, tokens array<int>, sketch binary")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, keys, tokens = [np.empty(0, int)], [np.empty(0, np.uint64)], [np.empty((0, TOKENS), np.uint32)]
        for block in byte_blocks(texts):
            sets = shingle_sets(block, width)
            size = np.array([len(s) for s in sets])
            found = np.zeros((len(sets), TOKENS), np.uint32)
            if size.any():
                found[size > 0] = minwise_tokens([s for s in sets if len(s)])
            sizes.append(size)
            keys.append(np.array([_set_key(s) for s in sets], np.uint64))
            tokens.append(found)
        tokens = np.concatenate(tokens)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(keys).view(np.int64)),
             pa.array(list(tokens.view(np.int32)), pa.list_(pa.int32())),
             pa.array([row.tobytes() for row in tokens.astype(np.uint8)], pa.binary())],
            names=["n_shingles", "set", "tokens", "sketch"])

    return describe(text)


def _full_sets(text: Column, width: int) -> Column:
    @F.arrow_udf("set long, shingles array<long>")
    def full(texts: pa.Array) -> pa.Array:
        sets = [found for block in byte_blocks(texts) for found in shingle_sets(block, width)]
        keys = np.array([_set_key(s) for s in sets], np.uint64)
        return pa.StructArray.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
            names=["set", "shingles"])

    return full(text)


def _merge(root: np.ndarray, k: int, linked: np.ndarray) -> None:
    """Join the group of ``k`` with those of all ``linked`` places behind it."""
    for other in np.unique(root[k + 1:][linked]):
        root[root == max(other, root[k])] = min(other, root[k])


def _alike(sketches: np.ndarray) -> np.ndarray:
    """The first place that each sketch is connected to by sketches that are alike."""
    root = np.arange(len(sketches))
    for k in range(len(sketches) - 1):
        apart = root[k + 1:] != root[k]
        if apart.any():
            _merge(root, k, apart & ((sketches[k + 1:] == sketches[k]).sum(axis=1) >= ALIKE))
    return root


def _compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents with similar sketches, from rows ``node, set, sketch`` in order of node.

    A group is named by its members, so that the same one found in several trees is one."""

    def groups(rows: pa.Table) -> pa.RecordBatch:
        nodes, sets = rows.column("node").to_numpy(), rows.column("set").to_numpy()
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(rows), TOKENS)
        edges = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]]))
        names, members = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                root = _alike(sketches[start:end])
                for first in np.flatnonzero(np.bincount(root) > 1):
                    own = np.unique(sets[start:end][root == first])
                    names.append(np.full(len(own), np.add.reduce(mix(own.view(np.uint64)))))
                    members.append(own)
        return pa.RecordBatch.from_pydict({"group": np.concatenate(names).view(np.int64), "set": np.concatenate(members)})

    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if kept is None else pa.concat_tables([kept, rows])
        if len(rows):
            nodes = rows.column("node").to_numpy()
            last = int(np.flatnonzero(nodes == nodes[-1])[0])
            kept = rows.slice(last)
            if last:
                yield groups(rows.slice(0, last))
    if kept is not None:
        yield groups(kept)


def _branch(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All trees over ``sets (set, tokens, sketch)``: the documents of small nodes as
    ``node, set``, and those of nodes that stay large as ``group, set``."""
    level = sets.select("set", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")).select(
        F.xxhash64("tree", "token").alias("node"), "set", F.lit(float("inf")).alias("before"))
    small, stuck = [], []
    while True:
        large = materialize(
            level.groupBy("node").agg(F.count("*").alias("documents"), F.max("before").alias("before"))
            .where(F.col("documents") > LEAF), "large-nodes")
        small.append(level.join(broadcast_if_small(large), "node", "left_anti").select("node", "set"))
        if large.isEmpty():
            break
        rest = level.drop("before").join(broadcast_if_small(large), "node")
        copies = F.col("documents") > HARDLY_SHRUNK * F.col("before")
        stuck.append(rest.where(copies).select(F.col("node").alias("group"), "set"))
        branches = F.transform(F.sequence(F.lit(1), F.lit(BRANCHES)), lambda k: F.pmod(F.xxhash64("node", k), F.lit(TOKENS)).cast("int"))
        level = materialize(
            rest.where(~copies).join(sets.select("set", "tokens"), "set")
            .withColumn("place", F.explode(F.array_distinct(branches)))
            .select(F.xxhash64("node", "place", F.col("tokens")[F.col("place")]).alias("node"), "set",
                    F.col("documents").alias("before")), "branches")
    none = sets.where("false").select(F.col("set").alias("group"), "set")
    return reduce(DataFrame.union, small), reduce(DataFrame.union, stuck, none)


def _pivot_links(groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` of every document in ``groups`` with a few documents of one of its groups."""
    home = groups.groupBy("set").agg(F.min("group").alias("group"))
    drawn = [F.min(F.struct(F.xxhash64("set", F.lit(k)), "set"))["set"] for k in range(PIVOTS)]
    pivots = home.groupBy("group").agg(F.array(*drawn).alias("pivots")).select("group", F.explode(F.array_distinct("pivots")).alias("pivot"))
    pivots = materialize(pivots.join(full.select(F.col("set").alias("pivot"), F.col("shingles").alias("other")), "pivot"), "pivots")
    common = F.size(F.array_intersect("shingles", "other"))
    linked = 100 * common >= percent * (F.size("shingles") + F.size("other") - common)
    met = home.join(full, "set").join(broadcast_if_small(pivots, LEAF), "group")
    return met.where((F.col("set") != F.col("pivot")) & linked).select(F.col("set").alias("a"), F.col("pivot").alias("b"))


def _cells(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """``cell, set, root``: blocks of documents in which every unconnected pair of a group meets.

    Documents outside a group's largest connected part visit all of its blocks; pairs
    inside that part are connected already."""
    rooted = groups.join(broadcast_if_small(roots.select(F.col("id").alias("set"), "root")), "set", "left").select(
        "group", "set", F.coalesce("root", "set").alias("root"))
    parts = rooted.groupBy("group", "root").agg(F.count("*").alias("n"))
    sizes = materialize(
        parts.groupBy("group").agg(F.sum("n").alias("documents"), F.max("n").alias("most"), F.max_by("root", F.struct("n", "root")).alias("home"))
        .where("documents > most"), "unconnected-groups")

    def blocks(n: Column) -> Column:
        return F.ceil(2 * n / LEAF).cast("int")

    def every(n: Column) -> Column:
        return F.sequence(F.lit(0), n - 1)

    met = (rooted.join(broadcast_if_small(sizes), "group")
           .withColumn("blocks", F.when(F.col("documents") <= LEAF, 1).otherwise(blocks(F.col("documents"))))
           .withColumn("guests", F.when(F.col("blocks") == 1, 1).otherwise(blocks(F.col("documents") - F.col("most"))))
           .withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
           .withColumn("guest", F.pmod(F.xxhash64("set", F.lit(1)), "guests").cast("int")))
    lives = F.transform(every(F.col("guests")), lambda guest: F.struct(guest.alias("guest"), F.col("block").alias("block")))
    visits = F.transform(every(F.col("blocks")), lambda block: F.struct(F.col("guest").alias("guest"), block.alias("block")))
    cells = F.when(F.col("root") == F.col("home"), lives).otherwise(F.array_union(lives, visits))
    return met.select("group", "set", "root", F.explode(cells).alias("cell")).select(
        F.xxhash64("group", "cell").alias("cell"), "set", "root")


def link_sets(keys: np.ndarray, sets: list[np.ndarray], root: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all linked documents of one cell, given the known parts ``root``."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    keys, sets = keys[order], [sets[k] for k in order]
    root = np.unique(root[order], return_inverse=True)[1]
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1, dtype=bool)
    found = []
    for k in range(len(sets) - 1):
        apart = (root[k + 1:] != root[k]) & (percent * size[k + 1:] <= 100 * size[k])
        if not apart.any():
            continue
        last = k + 2 + np.flatnonzero(apart)[-1]
        marked[codes[starts[k]:starts[k + 1]]] = True
        common = np.add.reduceat(marked[codes[starts[k + 1]:starts[last]]], starts[k + 1:last] - starts[k + 1], dtype=int)
        marked[codes[starts[k]:starts[k + 1]]] = False
        linked = np.zeros(len(apart), dtype=bool)
        linked[:len(common)] = 100 * common >= percent * (size[k] + size[k + 1:last] - common)
        linked &= apart
        found += [(keys[k], other) for other in keys[k + 1:][linked]]
        _merge(root, k, linked)
    links = np.array(found, dtype=np.int64).reshape(-1, 2)
    return links[:, 0], links[:, 1]


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their ``width``-word shingles in common are at least
    ``percent`` of all they have; a component is named by its smallest id."""
    points = materialize(
        docs.select(docs[key].cast("long").alias("id"), _describe(docs[text], width).alias("found")).select("id", "found.*"), "points")
    sets = materialize(points.where("n_shingles > 0").select("set", "tokens", "sketch").dropDuplicates(["set"]), "distinct-sets")
    small, stuck = _branch(sets)
    leaves = small.join(sets.select("set", "sketch"), "set").repartition("node").sortWithinPartitions("node")
    alike = leaves.mapInArrow(_compare_leaves, "group long, set long").distinct()
    groups = materialize(alike.withColumn("large", F.lit(False)).union(stuck.withColumn("large", F.lit(True))), "groups")

    wanted = points.join(broadcast_if_small(groups.select("set").distinct()), "set", "left_semi").groupBy("set").agg(F.min("id").alias("wanted"))
    wanted = broadcast_if_small(wanted.select("wanted").distinct())
    texts = docs.join(wanted, docs[key].cast("long").eqNullSafe(wanted["wanted"]), "left_semi")
    full = materialize(
        texts.select(_full_sets(docs[text], width).alias("found")).select("found.*")
        .where(F.size("shingles") > 0).dropDuplicates(["set"]), "full-sets")

    links = materialize(_pivot_links(groups.where("large"), full, percent), "pivot-links")
    cells = _cells(groups.select("group", "set"), connected_components(links))

    def compare(table: pa.Table) -> pa.Table:
        found = [np.asarray(s.values) for s in table.column("shingles").combine_chunks()]
        a, b = link_sets(table.column("set").to_numpy(), found, table.column("root").to_numpy(), percent)
        return pa.table({"a": a, "b": b})

    links = links.union(cells.join(full, "set").groupBy("cell").applyInArrow(compare, "a long, b long"))
    parts = connected_components(links).select(F.col("id").alias("set"), "root")
    rooted = points.select("id", "n_shingles", "set").join(broadcast_if_small(parts), "set", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set")).alias("root"))
    names = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    names = materialize(names.where("rows > 1").drop("rows"), "component-names")
    return rooted.join(broadcast_if_small(names), "root", "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("component_id"))
