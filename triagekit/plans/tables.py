"""Load the named Parquet tables of a data folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.functions.parallel import spread

# Id column of each table, used to spread a table that arrives in too few splits.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "soc_events": ("event_id",),
    "legacy_events": ("event_id",),
    "triage_examples": ("example_id",),
    "chat_turns": ("conv_id",),
    "model_answers": ("example_id",),
    "documents": ("doc_id",),
    "events": ("event_id",),
    "labels": ("doc_id",),
    "conversations": ("conv_id",),
}

# Small fixed tables that are never spread.
FIXED_TABLES = ("vocab", "label_answers")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if name in FIXED_TABLES:
        return df
    return spread(df, TABLE_KEYS.get(name, ()))
