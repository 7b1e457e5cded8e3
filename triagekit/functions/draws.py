"""Keyed uniform draws: reproducible randomness that does not depend on layout.

``rand(seed)`` gives different numbers when the partitioning changes or a lost
task is recomputed, so a split or cap drawn with it is not stable.  Instead each
row's number is derived from its key: the first 13 hex digits (52 bits) of
``md5(salt || ':' || key)`` divided by 2^52, a value in [0, 1).  The same rows
get the same numbers on every run, in every engine that has md5, and under any
repartitioning, so recomputation after an executor loss is consistent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def key_text(*keys: str | Column) -> Column:
    """Encode one or more key columns as text, unambiguously.

    A single key is its plain string form (an integer key in decimal).  Several
    keys, or a NULL, are encoded as JSON of a struct so that no two distinct
    tuples share a text.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if len(cols) == 1:
        return F.coalesce(cols[0].cast("string"), F.lit("\u0000null"))
    return F.to_json(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)]))


def keyed_uniform(salt: str, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) drawn from ``salt`` and the row's key."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key_text(*keys)))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def keyed_uniform_sql(salt: str, key_sql: str) -> str:
    """The same draw written for DuckDB, for use in reference SQL."""
    return (
        f"(('0x' || substr(md5('{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
        " / 4503599627370496.0)"
    )
