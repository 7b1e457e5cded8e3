"""Keep a prepared dataset up to date without reading old events again.

Every event has a fixed cap draw, so the ``n`` smallest draws of a label among all
arrivals are found among the ``n`` smallest of before and the new arrivals.  Each refresh
therefore stores its capped events as a sample, named by the arrival time that it reaches
to, and the next one merges only what arrived since.  The result equals the preparation
job run over all events.

A stored event keeps the split that it was given, also if the split bounds change later.
A refresh that stopped can be run again: it starts from the same earlier sample and
replaces its own sample and the split folders whole.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions import fs
from triagekit.functions.presets import KEY_COL, LABEL_COL, TARGET_PER_CLASS
from triagekit.operators import clean, render, sampling
from triagekit.plans.events import CLEAN_SQL, _U_CAP, _U_SPLIT, label_answers, render_sql, soc_events
from triagekit.session import fresh_dir
from triagekit.sources import files

ARRIVAL_COL = "ingested_at"
REFRESHED_UNTIL = datetime(2026, 3, 1)
_NAME = "until=%Y%m%dT%H%M%S%f"


def latest_sample(spark: SparkSession, samples: str, before: datetime) -> tuple[DataFrame, datetime] | None:
    """The newest finished sample that ends before ``before``, and the time that it reaches to."""
    names = [name for name in fs.list_names(spark, samples) if name.startswith("until=") and name < before.strftime(_NAME)]
    for name in sorted(names, reverse=True):
        if "_SUCCESS" in fs.list_names(spark, f"{samples}/{name}"):
            return spark.read.parquet(f"{samples}/{name}"), datetime.strptime(name, _NAME)
    return None


def refresh_dataset(
    spark: SparkSession,
    events: DataFrame,
    answers: DataFrame,
    samples: str,
    output: str,
    until: datetime | None = None,
    n: int = TARGET_PER_CLASS,
) -> DataFrame:
    """Bring the split folders in ``output`` up to the events that arrived before ``until``.

    ``samples`` is the folder in which the refreshes keep their capped events; an empty one
    starts a new dataset.  Without ``until``, everything that has arrived is taken.  An event
    without an arrival time belongs to the first dataset.  Returns one row per example:
    ``event_id, label_binary, input, split, earlier_split``, the last being NULL for events
    that the dataset before this refresh didn't hold.
    """
    if until is None:
        latest = events.agg(F.max(ARRIVAL_COL)).first()[0]
        until = (latest or datetime(1970, 1, 1)) + timedelta(microseconds=1)
    earlier = latest_sample(spark, samples, until)
    arrived = F.col(ARRIVAL_COL) < F.lit(until).cast("timestamp_ntz")
    if earlier is None:
        arrived = arrived | F.col(ARRIVAL_COL).isNull()
    else:
        arrived = arrived & (F.col(ARRIVAL_COL) >= F.lit(earlier[1]).cast("timestamp_ntz"))
    pool = clean.select_usable(clean.conform_schema(events.where(arrived), keep=(KEY_COL, ARRIVAL_COL)))
    pool = pool.withColumn("earlier_split", F.lit(None).cast("string"))
    if earlier is not None:
        pool = earlier[0].withColumn("earlier_split", F.col("split")).drop("split").unionByName(pool)
    kept = sampling.assign_split(clean.collapse_whitespace(sampling.cap_via_table(pool, n)))
    kept = kept.withColumn("split", F.coalesce("earlier_split", "split"))
    path = f"{samples}/{until.strftime(_NAME)}"
    kept.write.mode("overwrite").parquet(path)

    examples = render.build_examples(spark.read.parquet(path), answers, keep=(KEY_COL, "split", "earlier_split"))
    files.write_splits(examples, output)
    return examples.select(KEY_COL, LABEL_COL, "input", "split", "earlier_split")


def refresh_triage_dataset(
    spark: SparkSession, root: str, until: datetime = REFRESHED_UNTIL, n: int = TARGET_PER_CLASS
) -> DataFrame:
    """Prepare the events that arrived before ``until``, then refresh the dataset with the later ones."""
    work = fresh_dir(spark, "refresh")
    events, answers = soc_events(spark, root), label_answers(spark, root)
    refresh_dataset(spark, events, answers, f"{work}/samples", f"{work}/dataset", until, n)
    return refresh_dataset(spark, events, answers, f"{work}/samples", f"{work}/dataset", n=n)


# Reference SQL (DuckDB): the cap over all events at once, and over the earlier ones alone.
REFRESH_TRIAGE_DATASET_SQL = f"""
WITH clean AS (
  SELECT * FROM ({CLEAN_SQL.replace("SELECT event_id,", "SELECT event_id, ingested_at < TIMESTAMP '2026-03-01' AS old,", 1)})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label_binary ORDER BY {_U_CAP}, event_id) AS place,
         row_number() OVER (PARTITION BY label_binary, old ORDER BY {_U_CAP}, event_id) AS place_before,
         CASE WHEN {_U_SPLIT} < 0.90 THEN 'train' WHEN {_U_SPLIT} < 0.95 THEN 'validation' ELSE 'test' END AS split
  FROM clean
)
SELECT event_id, label_binary, {render_sql("")} AS input, split,
       CASE WHEN old AND place_before <= {TARGET_PER_CLASS} THEN split END AS earlier_split
FROM ranked WHERE place <= {TARGET_PER_CLASS}
"""
