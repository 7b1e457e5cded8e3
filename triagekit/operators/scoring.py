"""Score answers against reference answers: per-label precision and recall.

Answers follow the four-line layout (``Classification: ...``, ``Risk level: ...``,
...).  Fields are read from both texts, and one global aggregate of conditional
counts gives every cell of the label comparison, so scoring a test split of any
size costs one pass and a one-row shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.presets import LABELS
from triagekit.functions.text import as_col


def answer_field(text: str | Column, caption: str) -> Column:
    """The value after ``caption: `` up to the end of its line; NULL when absent."""
    col = as_col(text)
    marker = f"{caption}: "
    pos = F.locate(marker, col)
    rest = col.substr(pos + F.lit(len(marker)), F.lit(1 << 30))
    return F.when(pos > 0, F.substring_index(rest, "\n", 1))


def label_scores(df: DataFrame, reference: str = "reference_label", predicted: str = "predicted_label",
                 labels: Sequence[str] = LABELS) -> DataFrame:
    """Per label and overall: examples, predicted, correct, precision, recall.

    ``overall`` counts every row; its precision is the share of answered rows
    that are right, its recall the accuracy over all rows.
    """
    ref, pred = F.col(reference), F.col(predicted)
    cells = []
    for lab in labels:
        cells += [
            F.count_if(ref == lab).alias(f"{lab}__examples"),
            F.count_if(pred == lab).alias(f"{lab}__predicted"),
            F.count_if((ref == lab) & (pred == lab)).alias(f"{lab}__correct"),
        ]
    cells += [
        F.count(F.lit(1)).alias("overall__examples"),
        F.count(pred).alias("overall__predicted"),
        F.count_if(ref.eqNullSafe(pred) & pred.isNotNull()).alias("overall__correct"),
    ]
    wide = df.agg(*cells)
    names = list(labels) + ["overall"]
    stack = ", ".join(f"'{n}', `{n}__examples`, `{n}__predicted`, `{n}__correct`" for n in names)
    long = wide.selectExpr(f"stack({len(names)}, {stack}) AS (label, examples, predicted, correct)")
    return long.select(
        "label", "examples", "predicted", "correct",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
        F.when(F.col("examples") > 0, F.col("correct") / F.col("examples")).alias("recall"),
    )
