"""Splits of the clean events in which no message family sits on two sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import KEY_COL, LABEL_COL, MESSAGE_COL
from triagekit.operators.families import message_families, split_families
from triagekit.plans.events import clean_soc_events
from triagekit.session import fresh_dir, materialize
from triagekit.sources import files


def split_events_by_family(events: DataFrame, reports: str) -> DataFrame:
    """``event_id, label_binary, family, split`` for every row of the clean ``events``.

    Rows and families per split and label are written to ``reports/family_splits``."""
    rows = materialize(message_families(events.select(KEY_COL, LABEL_COL, MESSAGE_COL), MESSAGE_COL, KEY_COL), "event-families")
    found = split_families(rows).select(KEY_COL, LABEL_COL, "family", "split")
    report = found.groupBy("split", LABEL_COL, "family").agg(F.count("*").alias("rows")).groupBy("split", LABEL_COL).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("families"))
    files.write_report(report.orderBy("split", LABEL_COL).coalesce(1), f"{reports}/family_splits")
    return found


def split_by_message_family(spark: SparkSession, root: str) -> DataFrame:
    """The collector's clean events, split so that test messages are new to the model."""
    return split_events_by_family(clean_soc_events(spark, root), fresh_dir(spark, "family-reports"))
