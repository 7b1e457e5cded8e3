"""Data-quality profiles of the raw exports, run before the dataset is prepared.

They answer the questions a data team asks of a new collector export: how many
rows are redeliveries, how late events arrive, and whether a single source
dominates a label before the cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import LABEL_COL, LABELS
from triagekit.operators import clean
from triagekit.plans.tables import read_table
from triagekit.session import materialize

# An event counts as late when it reaches the collector more than this many seconds after it happened.
LATE_AFTER_SECONDS = 3600


def redelivered_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export: rows, distinct event ids, ids delivered more than once, and extra rows.

    One aggregation per export keyed on the id (map-side combined), then a
    second, tiny one over the per-id counts.
    """
    frames = []
    for name in ("soc_events", "legacy_events"):
        per_id = read_table(spark, root, name).groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_id.agg(
            F.lit(name).alias("source"),
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("event_ids"),
            F.count_if(F.col("n") > 1).alias("redelivered_ids"),
            (F.sum("n") - F.count(F.lit(1))).alias("extra_rows"),
        ))
    return frames[0].unionByName(frames[1])


def ingest_delay_profile(spark: SparkSession, root: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per clean label: rows, late rows and their share, and delay percentiles in seconds.

    Percentiles are approximate (rank error at most 1/10000 of the rows); the
    maximum is exact.  Rows without an event time are not timed.
    """
    events = clean.select_usable(clean.conform_schema(read_table(spark, root, "soc_events"), keep=("event_id", "ingested_at")))
    # Both columns are local (no time zone) timestamps; their difference needs none.
    delay = F.expr("timestampdiff(MICROSECOND, `timestamp`, ingested_at)") / F.lit(1_000_000.0)
    timed = events.select(LABEL_COL, delay.alias("delay"))
    pct = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10_000)
    agg = timed.groupBy(LABEL_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay").alias("timed"),
        F.count_if(F.col("delay") > late_after).alias("late"),
        pct.alias("p"),
        F.max("delay").alias("max_delay"),
    )
    return agg.select(
        LABEL_COL, "rows", "timed", "late",
        F.when(F.col("timed") > 0, F.col("late") / F.col("timed")).alias("late_share"),
        F.col("p")[0].alias("p50_delay"), F.col("p")[1].alias("p90_delay"), F.col("p")[2].alias("p99_delay"),
        "max_delay",
    )


def source_share_report(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` source addresses by clean events, with their share and per-label counts.

    A partial aggregate per source, then a top-k (each task keeps its best
    ``top`` rows); the total for the share is summed over the written aggregate, so
    the events are read once.
    """
    events = clean.select_usable(clean.conform_schema(read_table(spark, root, "soc_events")))
    per_source = materialize(events.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col(LABEL_COL) == lab).alias(lab) for lab in LABELS],
    ), "events-per-source")
    total = per_source.agg(F.sum("events")).first()[0]
    ranked = per_source.orderBy(F.col("events").desc(), F.col("src_ip").asc_nulls_last()).limit(top)
    share = F.col("events") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ranked.select("src_ip", "events", share.alias("share"), *LABELS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

# Redeliveries per export.
REDELIVERED_EVENT_REPORT_SQL = """
SELECT source, sum(n) AS rows, count(*) AS event_ids, count(*) FILTER (WHERE n > 1) AS redelivered_ids,
       sum(n) - count(*) AS extra_rows
FROM (SELECT 'soc_events' AS source, event_id, count(*) AS n FROM soc_events GROUP BY event_id
      UNION ALL
      SELECT 'legacy_events', event_id, count(*) FROM legacy_events GROUP BY event_id)
GROUP BY source
"""

# The top twenty sources of clean events.
SOURCE_SHARE_REPORT_SQL = """
WITH e AS (
  SELECT src_ip, lower(label_binary) AS lab FROM soc_events
  WHERE lower(label_binary) IN ('benign', 'suspicious', 'malicious')
    AND message_sanitized IS NOT NULL AND length(message_sanitized) >= 20
)
SELECT src_ip, count(*) AS events, count(*) / (SELECT count(*) FROM e) AS share,
       count(*) FILTER (WHERE lab = 'benign') AS benign,
       count(*) FILTER (WHERE lab = 'suspicious') AS suspicious,
       count(*) FILTER (WHERE lab = 'malicious') AS malicious
FROM e GROUP BY src_ip ORDER BY events DESC, src_ip NULLS LAST LIMIT 20
"""
