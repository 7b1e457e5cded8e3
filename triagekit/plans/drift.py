"""Compare the events of two arrival periods from daily summaries.

A summary has one row per arrival day and label: the number of clean events and sketches of
their sources, suspicion scores and message lengths.  Sketches merge, so any two periods
compare without reading an event again, and a new day costs only its own events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import LABEL_COL, LABELS
from triagekit.functions.text import code_points
from triagekit.operators import clean
from triagekit.plans.events import CLEAN_SQL, soc_events
from triagekit.session import fresh_dir

ARRIVAL_COL = "ingested_at"
JANUARY = (date(2026, 1, 1), date(2026, 1, 31))
MARCH = (date(2026, 3, 1), date(2026, 3, 31))
# Sketch sizes: ranks are off by about 0.2 %, distinct sources by about 1 %.
RANK_SKETCH = 1_600
SOURCE_SKETCH = 14
# Evenly spaced ranks whose values stand for a distribution when two are compared.
STEPS = 400


def write_day_summaries(events: DataFrame, path: str) -> None:
    """Summarise the arrival days of ``events`` below ``path``, one folder per day.

    Give it all events of the days that are new: their folders are replaced, those of other
    days stay as they are."""
    usable = clean.clean_events(clean.conform_schema(events.where(F.col(ARRIVAL_COL).isNotNull()), keep=(ARRIVAL_COL,)))
    days = usable.groupBy(F.to_date(ARRIVAL_COL).alias("day"), LABEL_COL).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("src_ip", SOURCE_SKETCH).alias("sources"),
        F.kll_sketch_agg_double(F.col("suspicion_score").cast("double"), RANK_SKETCH).alias("score"),
        F.kll_sketch_agg_double(code_points("message_sanitized").cast("double"), RANK_SKETCH).alias("length"))
    (days.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def _largest_shift(a: str, b: str) -> Column:
    """Largest difference between the shares of two sketches up to any value.

    Each distribution is taken as its values at ``STEPS`` evenly spaced ranks."""
    ranks = F.array(*[F.lit((step + 0.5) / STEPS) for step in range(STEPS)])
    own, other = F.kll_sketch_get_quantile_double(a, ranks), F.kll_sketch_get_quantile_double(b, ranks)

    def share(values: Column, most: Column) -> Column:
        return F.size(F.filter(values, lambda value: value <= most)) / STEPS

    shift = F.array_max(F.transform(F.array_distinct(F.concat(own, other)), lambda v: F.abs(share(own, v) - share(other, v))))
    return F.when((F.kll_sketch_get_n_double(a) > 0) & (F.kll_sketch_get_n_double(b) > 0), shift)


def compare_periods(summaries: DataFrame, a: tuple[date, date], b: tuple[date, date]) -> DataFrame:
    """Both periods per label: ``label_binary, rows_a, rows_b, sources_a, sources_b, score_shift, length_shift``.

    A shift is the largest difference between the shares of events up to any value, NULL if
    a period has none.  First and last day are included."""
    labels = summaries.sparkSession.createDataFrame([(name,) for name in LABELS], f"{LABEL_COL} string")
    for name, (first, last) in (("a", a), ("b", b)):
        period = summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy(LABEL_COL).agg(
            F.sum("events").alias(f"rows_{name}"), F.hll_sketch_estimate(F.hll_union_agg("sources")).alias(f"sources_{name}"),
            F.kll_merge_agg_double("score").alias(f"score_{name}"), F.kll_merge_agg_double("length").alias(f"length_{name}"))
        labels = labels.join(period, LABEL_COL, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_a", "rows_b", "sources_a", "sources_b")]
    return labels.select(LABEL_COL, *counts, _largest_shift("score_a", "score_b").alias("score_shift"),
                         _largest_shift("length_a", "length_b").alias("length_shift"))


def event_drift_between_periods(spark: SparkSession, root: str, a: tuple[date, date] = JANUARY, b: tuple[date, date] = MARCH) -> DataFrame:
    """Summarise all arrival days, then compare January with March."""
    path = fresh_dir(spark, "day-summaries")
    write_day_summaries(soc_events(spark, root), path)
    return compare_periods(spark.read.parquet(path), a, b)


# SQL (DuckDB) for the exact numbers, which the sketches come close to.
EXACT_EVENT_DRIFT_SQL = f"""
WITH e AS (
  SELECT label_binary, src_ip, suspicion_score AS score, length(message_sanitized) AS length,
         ingested_at < TIMESTAMP '2026-02-01' AS early
  FROM ({CLEAN_SQL.replace("SELECT event_id,", "SELECT event_id, ingested_at,", 1)})
  WHERE ingested_at < TIMESTAMP '2026-02-01' OR ingested_at >= TIMESTAMP '2026-03-01' AND ingested_at < TIMESTAMP '2026-04-01'
), s AS (
  SELECT label_binary, max(abs(up_a - up_b)) AS score_shift FROM (
    SELECT label_binary, count(*) FILTER (WHERE early) OVER w / count(*) FILTER (WHERE early) OVER p AS up_a,
           count(*) FILTER (WHERE NOT early) OVER w / count(*) FILTER (WHERE NOT early) OVER p AS up_b
    FROM e WHERE score IS NOT NULL WINDOW w AS (PARTITION BY label_binary ORDER BY score), p AS (PARTITION BY label_binary)) GROUP BY 1
), l AS (
  SELECT label_binary, max(abs(up_a - up_b)) AS length_shift FROM (
    SELECT label_binary, count(*) FILTER (WHERE early) OVER w / count(*) FILTER (WHERE early) OVER p AS up_a,
           count(*) FILTER (WHERE NOT early) OVER w / count(*) FILTER (WHERE NOT early) OVER p AS up_b
    FROM e WINDOW w AS (PARTITION BY label_binary ORDER BY length), p AS (PARTITION BY label_binary)) GROUP BY 1
)
SELECT label_binary, count(*) FILTER (WHERE early) AS rows_a, count(*) FILTER (WHERE NOT early) AS rows_b,
       count(DISTINCT src_ip) FILTER (WHERE early) AS sources_a, count(DISTINCT src_ip) FILTER (WHERE NOT early) AS sources_b,
       any_value(score_shift) AS score_shift, any_value(length_shift) AS length_shift
FROM e LEFT JOIN s USING (label_binary) LEFT JOIN l USING (label_binary) GROUP BY label_binary
"""
