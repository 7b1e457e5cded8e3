"""Families of near-identical messages, and splits that keep each family together.

Two messages are linked when they have equally many words and differ in at most one;
words that hold a digit all count as equal.  A family is everything linked, directly or
through others.

No two messages are compared.  A message is reduced to one hash per word and their
exclusive-or; leaving out one word in turn gives a key that exactly the messages differing
there share.  Keys are made once per distinct message pattern, so a message that fills a
third of the table costs as much as one.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.functions.text import words
from triagekit.operators.components import connected_components
from triagekit.session import materialize

SPLIT_PERCENT = {"train": 90, "validation": 5, "test": 5}
# Families of one size that a task puts in order.
SLICE_FAMILIES = 100_000


def _word_hashes(message: str | Column) -> Column:
    """One hash per word and place; words with a digit are alike."""
    return F.transform(words(message), lambda word, place: F.xxhash64(place, F.when(~word.rlike("[0-9]"), word)))


def message_families(df: DataFrame, message: str, key: str) -> DataFrame:
    """``df`` with ``family``, the smallest ``key`` in the row's family.

    A message without words is linked with all others that have none."""
    hashes = F.col("_hashes")
    whole = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))
    hashed = df.withColumn("_hashes", _word_hashes(message)).withColumn("_pattern", F.xxhash64(F.size(hashes), whole))
    rows = materialize(hashed.drop("_hashes", message), "message-patterns")
    keys = materialize(
        hashed.groupBy("_pattern").agg(F.first("_hashes").alias("_hashes")).select(
            F.col("_pattern").alias("pattern"),
            F.explode(F.transform(hashes, lambda h, place: F.xxhash64(F.size(hashes), place, whole.bitwiseXOR(h)))).alias("key")),
        "pattern-keys")
    shared = keys.groupBy("key").agg(F.min("pattern").alias("first"), F.count("*").alias("patterns")).where("patterns > 1")
    links = keys.join(broadcast_if_small(materialize(shared.select("key", "first"), "shared-keys")), "key")
    roots = connected_components(links.select(F.col("pattern").alias("a"), F.col("first").alias("b"))).select(
        F.col("id").alias("_pattern"), "root")
    rooted = rows.join(broadcast_if_small(roots), "_pattern", "left").withColumn("_root", F.coalesce("root", "_pattern"))
    names = materialize(rooted.groupBy("_root").agg(F.min(key).alias("family")), "families")
    return rooted.join(broadcast_if_small(names), "_root").select(*[rows[c] for c in rows.columns if c != "_pattern"], "family")


def divide_sizes(sizes: Mapping[int, int], percent: Mapping[str, int]) -> dict[int, list[int]]:
    """How many families of each size every split gets, from ``sizes`` (size -> families).

    Large families are dealt first, in proportion to what the splits still lack.  Then
    single families move for as long as that brings the shares of rows closer to ``percent``."""
    size = np.array(sorted(sizes, reverse=True), dtype=object)
    every = sum(int(s) * sizes[s] for s in size)
    # Rows times 100, so that all differences are whole numbers.
    lack = np.array([share * every for share in percent.values()], dtype=object)
    dealt = np.zeros((len(size), len(lack)), dtype=object)
    for k, s in enumerate(size):
        left, wanted = sizes[s], [max(int(x), 0) for x in lack]
        for split, want in enumerate(wanted):
            dealt[k, split] = sizes[s] * want // max(sum(wanted), 1)
        lack = lack - 100 * int(s) * dealt[k]
        for _ in range(left - sum(dealt[k])):
            split = max(range(len(lack)), key=lambda j: lack[j])
            dealt[k, split] += 1
            lack[split] -= 100 * int(s)
    while True:
        best = (0, 0, 0, 0)
        for a in range(len(lack)):
            for b in range(len(lack)):
                if a != b:
                    gain = abs(lack[a]) + abs(lack[b]) - abs(lack[a] + 100 * size) - abs(lack[b] - 100 * size)
                    gain = np.where(dealt[:, a] > 0, gain, 0)
                    k = int(gain.argmax()) if len(gain) else 0
                    best = max(best, (gain[k] if len(gain) else 0, k, a, b))
        gain, k, a, b = best
        if gain <= 0:
            return {int(s): [int(n) for n in row] for s, row in zip(size, dealt)}
        dealt[k, a], dealt[k, b] = dealt[k, a] - 1, dealt[k, b] + 1
        lack[a], lack[b] = lack[a] + 100 * size[k], lack[b] - 100 * size[k]


def split_families(df: DataFrame, percent: Mapping[str, int] = SPLIT_PERCENT, salt: str = "families:3") -> DataFrame:
    """``df`` with ``split``: all rows of a ``family`` share one, and no family could move to
    another split without taking the shares of rows further from ``percent``.

    Which families of a size go where is decided by a keyed hash."""
    families = materialize(
        df.groupBy("family").agg(F.count("*").alias("size")).withColumn("draw", F.xxhash64(F.lit(salt), "family")), "family-sizes")
    # A table of n rows has at most sqrt(2n) different family sizes.
    sizes = {row["size"]: row["count"] for row in families.groupBy("size").count().collect()}
    names = list(percent)
    bounds = [(size, [sum(counts[:k + 1]) for k in range(len(names))]) for size, counts in divide_sizes(sizes, percent).items()]
    bounds = df.sparkSession.createDataFrame(bounds, "size long, bounds array<long>")

    part = F.pmod("draw", F.lit(max(1, -(-sum(sizes.values()) // SLICE_FAMILIES)))).alias("part")
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = families.groupBy("size", part).count().select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("size", "part").orderBy("draw", "family")) + F.col("start")
    ranked = families.withColumn("part", part).join(broadcast_if_small(parts), ["size", "part"]).withColumn("place", place)
    chosen = F.element_at(F.array(*map(F.lit, names)), F.size(F.filter("bounds", lambda last: last < F.col("place"))) + 1)
    splits = materialize(ranked.join(broadcast_if_small(bounds), "size").select("family", chosen.alias("split")), "family-splits")
    return df.join(broadcast_if_small(splits), "family").select(*[df[c] for c in df.columns if c != "split"], "split")
