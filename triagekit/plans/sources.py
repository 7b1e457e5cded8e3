"""What a source address did over time: attack sequences and the events around an alert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import LABEL_COL
from triagekit.operators.timeline import MICROSECOND, SECOND, latest_before, microseconds, running_sums
from triagekit.plans.events import CLEAN_SQL, clean_soc_events
from triagekit.session import materialize

ATTACK_STAGES = ("initial_access", "lateral_movement", "exfiltration")
ATTACK_DAYS = 7
AROUND_SECONDS = 3_600
NETWORK_TYPES = ("firewall", "dns", "proxy", "vpn")


def attack_sequences(events: DataFrame, stages: Sequence[str] = ATTACK_STAGES, days: int = ATTACK_DAYS) -> DataFrame:
    """One row per event of the third stage that ends a sequence: ``event_id, src_ip,
    entered_at, moved_at, left_at``.

    Going back from that event, the latest earlier one of the second stage counts, and from
    there the latest earlier one of the first; the whole may take at most ``days``."""
    entry, move, leave = stages
    steps = materialize(
        events.where(F.col("lifecycle_stage").isin(list(stages)) & F.col("src_ip").isNotNull() & F.col("timestamp").isNotNull())
        .select("event_id", "src_ip", F.col("timestamp").alias("time"), microseconds("timestamp").alias("at"), F.col("lifecycle_stage").alias("stage"))
        .dropDuplicates(["event_id"]), "attack-steps")
    entries = steps.where(F.col("stage") != leave).withColumn("entered_at", F.when(F.col("stage") == entry, F.col("time")))
    moves = latest_before(entries, "src_ip", "at", ["entered_at"]).where(F.col("stage") == move)
    moves = moves.withColumn("move", F.struct(F.col("time").alias("moved_at"), "entered_at"))
    ends = steps.where(F.col("stage") == leave).withColumn("move", F.lit(None).cast(moves.schema["move"].dataType))
    found = latest_before(moves.drop("entered_at").unionByName(ends), "src_ip", "at", ["move"]).where(F.col("stage") == leave)
    in_time = F.col("time") <= F.col("move.entered_at") + F.make_dt_interval(days=F.lit(days))
    return found.where(in_time).select("event_id", "src_ip", "move.entered_at", "move.moved_at", F.col("time").alias("left_at"))


def events_around(events: DataFrame, seconds: int = AROUND_SECONDS) -> DataFrame:
    """How many other events the source of each suspicious event had within ``seconds`` of it:
    ``event_id, related, auth_events, endpoint_events, network_events, malicious_events``.

    The count between two times is the difference of two running counts, so the work grows
    with the number of events, not with the number of pairs."""
    kind = F.coalesce("message_type", F.lit(""))
    counted = {
        "related": F.lit(1), "auth_events": (kind == "auth").cast("int"), "endpoint_events": (kind == "endpoint").cast("int"),
        "network_events": kind.isin(list(NETWORK_TYPES)).cast("int"), "malicious_events": (F.col(LABEL_COL) == "malicious").cast("int")}
    rows = materialize(
        events.where("src_ip IS NOT NULL AND timestamp IS NOT NULL").dropDuplicates(["event_id"]).select(
            "event_id", "src_ip", microseconds("timestamp").alias("at"), (F.col(LABEL_COL) == "suspicious").alias("asks"),
            *[count.cast("long").alias(name) for name, count in counted.items()]), "source-events")
    width = seconds * SECOND
    edges = F.array(F.struct((F.col("at") + width).alias("edge"), F.lit(1).alias("sign")),
                    F.struct((F.col("at") - width - MICROSECOND).alias("edge"), F.lit(-1).alias("sign")))
    own = F.struct(*counted).alias("own")
    asked = rows.where("asks").select("event_id", "src_ip", own, F.inline(edges)).select(
        "event_id", "src_ip", F.col("edge").alias("at"), "sign", "own", *[F.lit(0).cast("long").alias(name) for name in counted])
    points = rows.select("event_id", "src_ip", "at", F.lit(0).alias("sign"), F.lit(None).cast(asked.schema["own"].dataType).alias("own"), *counted)
    found = running_sums(points.unionByName(asked), "src_ip", "at", list(counted)).where("sign <> 0")
    return found.groupBy("event_id").agg(
        *[(F.sum(F.col("sign") * F.col(name)) - F.max(f"own.{name}")).alias(name) for name in counted])


def attack_stage_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sources that entered, moved on and sent data out, in this order within a week."""
    events = clean_soc_events(spark, root)
    return attack_sequences(events.where(F.col(LABEL_COL).isin("suspicious", "malicious")))


def correlate_suspicious_events(spark: SparkSession, root: str) -> DataFrame:
    """What the source of each suspicious event did in the hour before and after it."""
    return events_around(clean_soc_events(spark, root))


# Reference SQL (DuckDB): for each last step, the latest earlier steps by comparison with all.
ATTACK_STAGE_SEQUENCES_SQL = f"""
WITH e AS (
  SELECT DISTINCT event_id, src_ip, "timestamp" AS t, lifecycle_stage AS stage FROM ({CLEAN_SQL})
  WHERE label_binary <> 'benign' AND src_ip IS NOT NULL AND "timestamp" IS NOT NULL
), moved AS (
  SELECT o.event_id, o.src_ip, o.t AS left_at, max(m.t) AS moved_at
  FROM e o JOIN e m ON m.src_ip = o.src_ip AND m.t < o.t
  WHERE o.stage = 'exfiltration' AND m.stage = 'lateral_movement' GROUP BY ALL
), entered AS (
  SELECT o.event_id, o.src_ip, max(i.t) AS entered_at, o.moved_at, o.left_at
  FROM moved o JOIN e i ON i.src_ip = o.src_ip AND i.t < o.moved_at AND i.stage = 'initial_access'
  GROUP BY o.event_id, o.src_ip, o.moved_at, o.left_at
)
SELECT * FROM entered WHERE left_at <= entered_at + INTERVAL 7 DAY
"""

# Reference SQL: each suspicious event compared with all others of its source.
CORRELATE_SUSPICIOUS_EVENTS_SQL = f"""
WITH e AS (
  SELECT DISTINCT event_id, src_ip, "timestamp" AS t, message_type AS kind, label_binary AS label FROM ({CLEAN_SQL})
  WHERE src_ip IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT s.event_id, count(o.event_id) AS related, count(*) FILTER (WHERE o.kind = 'auth') AS auth_events,
       count(*) FILTER (WHERE o.kind = 'endpoint') AS endpoint_events,
       count(*) FILTER (WHERE o.kind IN ('firewall', 'dns', 'proxy', 'vpn')) AS network_events,
       count(*) FILTER (WHERE o.label = 'malicious') AS malicious_events
FROM e s LEFT JOIN e o ON o.src_ip = s.src_ip AND o.event_id <> s.event_id
     AND o.t BETWEEN s.t - INTERVAL 1 HOUR AND s.t + INTERVAL 1 HOUR
WHERE s.label = 'suspicious' GROUP BY s.event_id
"""
