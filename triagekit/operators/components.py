"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``edges (a, b)``: the smallest id it can reach.

    Each round points every node's larger neighbours, then its smaller ones, at the
    smallest neighbour.  The edges become stars around the roots after a number of
    rounds that grows with the logarithm of the longest path.  Every round is
    written to the shared checkpoint folder, so a lost executor costs one round.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
        .where("id <> root").distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.union(links.select("root", "id"))
        lowest = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("low"))
        large = (both.where("root > id").join(lowest, "id")
                 .select(F.col("root").alias("id"), F.col("low").alias("root")).distinct())
        least = large.groupBy("id").agg(F.min("root").alias("low"))
        links = materialize(
            large.join(least, "id")
            .select(F.when(F.col("root") == F.col("low"), F.col("id")).otherwise(F.col("root")).alias("id"),
                    F.col("low").alias("root"))
            .where("id <> root").distinct(), "links")
        now = _fingerprint(links)
        if now == state:
            return links.union(links.select("root", "root").distinct())
        state = now
