"""Incidents: bursts of suspicious and malicious events from one source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.functions.presets import LABEL_COL
from triagekit.plans.events import clean_soc_events
from triagekit.session import materialize

GAP_SECONDS = 1_800


def _slot(time: Column, seconds: int) -> Column:
    """Number of the fixed time slot that ``time`` falls in, whatever the session's time zone."""
    of_day = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.floor((F.unix_date(F.to_date(time)) * F.lit(86_400).cast("long") + of_day) / seconds)


def group_incidents(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per incident: a source's events with no pause longer than the gap.

    Events in one time slot as long as the gap always belong together, so events are
    first summed up by source, slot and target.  Only slots are put in time order: a
    source has as many as its time span holds, however many events it sends.
    """
    parts = materialize(
        events.where("src_ip IS NOT NULL AND timestamp IS NOT NULL").dropDuplicates(["event_id"])
        .groupBy("src_ip", _slot(F.col("timestamp"), gap_seconds).alias("slot"), "dst_ip")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("events"),
             F.count_if(F.col(LABEL_COL) == "malicious").alias("malicious"),
             F.collect_set("matched_rules").alias("rules")), "incident-parts")
    slots = parts.groupBy("src_ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("src_ip").orderBy("slot")
    pause_ends = F.lag("last").over(in_order) + F.make_dt_interval(secs=F.lit(gap_seconds))
    opens = F.when(F.coalesce(F.col("first") > F.col("pause_ends"), F.lit(True)), F.col("first"))
    incidents = slots.withColumn("pause_ends", pause_ends).withColumn("opens", opens).select(
        "src_ip", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("first_seen"))
    by_target = parts.join(incidents, ["src_ip", "slot"]).groupBy("src_ip", "first_seen", "dst_ip").agg(
        F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("malicious").alias("malicious"),
        F.array_distinct(F.flatten(F.collect_set("rules"))).alias("rules"))
    names = F.flatten(F.transform(F.flatten(F.collect_set("rules")), lambda text: F.split(text, ",")))
    return by_target.groupBy("src_ip", "first_seen").agg(
        F.max("last").alias("last_seen"), F.sum("events").alias("events"), F.sum("malicious").alias("malicious"),
        F.count("dst_ip").alias("targets"),
        F.array_sort(F.array_distinct(F.filter(names, lambda name: name != ""))).alias("rules"))


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents among the clean events labelled suspicious or malicious."""
    events = clean_soc_events(spark, root).where(F.col(LABEL_COL).isin("suspicious", "malicious"))
    return group_incidents(events)


# Reference SQL (DuckDB): every event in time order, a new incident after each longer pause.
ALERT_INCIDENTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, src_ip, dst_ip, "timestamp" AS t, lower(label_binary) AS label, matched_rules
  FROM soc_events
  WHERE lower(label_binary) IN ('suspicious', 'malicious') AND length(message_sanitized) >= 20
    AND src_ip IS NOT NULL AND "timestamp" IS NOT NULL
), m AS (
  SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM e WINDOW w AS (PARTITION BY src_ip ORDER BY t, event_id)
), n AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY src_ip ORDER BY t, event_id) AS k FROM m
)
SELECT src_ip, min(t) AS first_seen, max(t) AS last_seen, count(*) AS events,
       count(*) FILTER (WHERE label = 'malicious') AS malicious, count(DISTINCT dst_ip) AS targets,
       list_sort(list_distinct(list_filter(flatten(list(string_split(coalesce(matched_rules, ''), ','))), lambda x: x <> ''))) AS rules
FROM n GROUP BY src_ip, k
"""
