"""Naive Bayes over column values: learned from one table of counts, applied by joins.

Every field is a column whose values count as they are; numbers go in as steps.  Learning
is a single aggregation over all rows, combined before its shuffle, and needs no sample.
The table of counts has one row per field and value and is broadcast when it is small.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.joins import fits_broadcast
from triagekit.session import materialize


@dataclass(frozen=True)
class ValueModel:
    """``counts`` holds rows per field, value and label (one column per label)."""

    fields: tuple[str, ...]
    labels: tuple[str, ...]
    counts: DataFrame
    offsets: dict[str, float]


def learn_values(labelled: DataFrame, fields: Sequence[str], label: str, labels: Sequence[str],
                 shares: Mapping[str, float] | None = None) -> ValueModel:
    """Count how often each value of ``fields`` comes with each of ``labels``.

    ``shares`` are the labels' expected shares.  By default all labels are equally likely,
    so that a rare label is recognised as well as a common one."""
    values = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value")) for name in fields])
    counts = materialize(
        labelled.select(label, F.inline(values)).groupBy("field", "value")
        .agg(*[F.count_if(F.col(label) == name).alias(name) for name in labels]), "value-counts")
    # Each field has one value per row, so it sums up to the label's rows; unseen values count as one.
    sums = counts.groupBy("field").agg(F.count("*").alias("values"), *[F.sum(name).alias(name) for name in labels]).collect()
    offsets = {name: math.log((shares or {}).get(name, 1.0)) - sum(math.log(row[name] + row["values"] + 1) for row in sums)
               for name in labels}
    return ValueModel(tuple(fields), tuple(labels), counts, offsets)


def predict_label(df: DataFrame, model: ValueModel, out: str = "predicted") -> DataFrame:
    """``df`` with the likeliest label; of equally likely ones, the last by name."""
    small = fits_broadcast(model.counts)
    scores: dict[str, Column] = {name: F.lit(offset) for name, offset in model.offsets.items()}
    scored = df
    for number, field in enumerate(model.fields):
        own = model.counts.where(F.col("field") == field).select(
            F.col("value").alias(f"_value{number}"), *[F.log(F.col(name) + 1).alias(f"_{name}{number}") for name in model.labels])
        scored = scored.join(F.broadcast(own) if small else own, F.col(field).cast("string").eqNullSafe(F.col(f"_value{number}")), "left")
        for name in model.labels:
            scores[name] = scores[name] + F.coalesce(F.col(f"_{name}{number}"), F.lit(0.0))
    best = F.array_max(F.array(*[F.struct(scores[name].alias("score"), F.lit(name).alias("label")) for name in model.labels]))
    return scored.select(*[F.col(f"`{c}`") for c in df.columns if c != out], best["label"].alias(out))
