"""A refreshed dataset equals one prepared from all events at once."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from triagekit.plans.refresh import refresh_dataset

UNTIL = datetime(2026, 3, 1)


def test_a_stored_event_keeps_its_split_and_no_events_give_an_empty_dataset(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    events, answers = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("soc_events", "label_answers"))
    assert refresh_dataset(spark, events.where("false"), answers, f"{scratch}/none", f"{scratch}/out").count() == 0
    first = refresh_dataset(spark, events, answers, f"{scratch}/samples", f"{scratch}/out", UNTIL)
    # As if the first dataset had been made with other bounds: everything is test data.
    moved = spark.read.parquet(f"{scratch}/samples/until=20260301T000000000000").withColumn("split", F.lit("test"))
    moved.write.parquet(f"{scratch}/moved/until=20260301T000000000000")
    again = refresh_dataset(spark, events, answers, f"{scratch}/moved", f"{scratch}/out")
    assert again.where("earlier_split = 'test' AND split = 'test'").count() == first.count()
