"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "soc_events", "legacy_events", "triage_examples", "chat_turns", "vocab", "label_answers",
    "events", "documents", "labels", "conversations", "model_answers",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return _norm(float(value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_df, con, sql: str, label: str = "") -> None:
    """Same column names and the same multiset of rows (floats to 1e-9)."""
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (
        label, spark_df.columns, rel.columns)
    got, want = bag(spark_df.collect()), bag(rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:3]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())}; "
                             f"extra {extra!r:.1500}; missing {missing!r:.1500}")
