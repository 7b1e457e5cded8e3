"""Profiles and reports: label counts, split matrices, histograms, quantiles.

Every report is an aggregate with partial (map-side) aggregation, so the shuffle
carries one row per group per task rather than the events themselves.  Where a
report needs a fixed set of rows (all three splits, all fifty bins) it is filled
from a small literal frame instead of relying on the data to contain every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.functions.presets import LABEL_COL, LABELS
from triagekit.session import materialize

HISTOGRAM_BINS = 50


def label_distribution(df: DataFrame, label: str = LABEL_COL) -> DataFrame:
    """Rows per label, sorted by label; labels with no rows are absent."""
    return df.groupBy(label).count().orderBy(label)


def split_counts(df: DataFrame, label: str = LABEL_COL, split: str = "split") -> DataFrame:
    """Rows per (split, label) pair that occurs, sorted by both."""
    return df.groupBy(split, label).count().orderBy(split, label)


def _count_cols(label: str, labels: Sequence[str], count_col: str | None) -> list[Column]:
    if count_col is None:
        return [F.count_if(F.col(label) == lab).alias(lab) for lab in labels]
    return [
        F.coalesce(F.sum(F.when(F.col(label) == lab, F.col(count_col))), F.lit(0)).cast("bigint").alias(lab)
        for lab in labels
    ]


def split_label_matrix(
    df: DataFrame,
    labels: Sequence[str] = LABELS,
    label: str = LABEL_COL,
    split: str = "split",
    count_col: str | None = None,
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """One row per split and one count column per label, gaps as zero.

    ``df`` holds either one row per example or, with ``count_col``, already
    aggregated counts.  The schema is fixed by ``labels``, whatever occurs.  With
    ``splits`` given every listed split gets a row, even an empty one; otherwise
    only splits that occur appear.
    """
    agg = df.groupBy(split).agg(*_count_cols(label, labels, count_col))
    if splits is None:
        return agg.orderBy(split)
    spark = df.sparkSession
    wanted = spark.createDataFrame([(s, i) for i, s in enumerate(splits)], f"{split} string, _order int")
    filled = F.broadcast(wanted).join(agg, split, "left")
    return filled.select(
        split, *[F.coalesce(F.col(lab), F.lit(0)).cast("bigint").alias(lab) for lab in labels]
    ).orderBy(F.col(split))


def length_histogram(
    df: DataFrame,
    col: str,
    bins: int = HISTOGRAM_BINS,
    with_share: bool = False,
) -> DataFrame:
    """Equal-width histogram of an integer column: ``bin, lower, upper, count``.

    lo and hi are the column's minimum and maximum; a value x falls in
    ``min((x - lo) * bins div (hi - lo), bins - 1)`` in integer arithmetic, so the
    maximum lands in the last bin.  A constant column uses the range lo +/- 0.5 and
    puts every value in the middle bin.  NULLs are left out; no values, no rows.

    The data is first reduced to one row per distinct value (a partial aggregate,
    so bounded by the number of distinct lengths, not the row count) and written
    once as a small table; lo, hi and the row count come back as three numbers
    and the binning runs on that table.  ``with_share`` adds each bin's
    share of all counted rows.
    """
    x = F.col(col).cast("long")
    values = materialize(df.select(x.alias("x")).where(F.col("x").isNotNull()).groupBy("x").count(), "lengths")
    stats = values.agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("count").alias("n")
    ).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint" + (", share double" if with_share else "")
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = int(stats["lo"]), int(stats["hi"])
    if hi == lo:
        edge_lo = lo - 0.5
        bin_expr = F.lit(bins // 2)
    else:
        edge_lo = float(lo)
        bin_expr = F.least(F.expr(f"(x - {lo}) * {bins} div {hi - lo}"), F.lit(bins - 1))
    counted = values.groupBy(bin_expr.cast("int").alias("bin")).agg(F.sum("count").alias("count"))
    span = 1.0 if hi == lo else float(hi - lo)
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    extra = [(count / F.lit(float(stats["n"]))).alias("share")] if with_share else []
    return (
        all_bins.join(F.broadcast(counted), "bin", "left")
        .select(
            "bin",
            (F.lit(edge_lo) + F.col("bin") * F.lit(span) / F.lit(bins)).alias("lower"),
            (F.lit(edge_lo) + (F.col("bin") + 1) * F.lit(span) / F.lit(bins)).alias("upper"),
            count.alias("count"),
            *extra,
        )
        .orderBy("bin")
    )


def length_quantiles(
    df: DataFrame,
    col: str,
    group: str = LABEL_COL,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 1.0),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of ``col`` per group, one row per (group, q).

    ``percentile_approx`` keeps a mergeable sketch per group on each task, so the
    shuffle carries sketches, not rows; rank error is at most n / accuracy.  The
    top quantile 1.0 is the exact maximum.
    """
    qs = [float(q) for q in quantiles]
    approx = F.percentile_approx(F.col(col), qs, accuracy)
    agg = df.groupBy(group).agg(approx.alias("_p"), F.max(col).alias("_max"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_p").alias("v"))
    exploded = agg.select(group, "_max", F.explode(pairs).alias("qv"))
    return exploded.select(
        group,
        F.col("qv.q").alias("q"),
        F.when(F.col("qv.q") >= 1.0, F.col("_max")).otherwise(F.col("qv.v")).cast("int").alias("length"),
    )


def score_profile(df: DataFrame, label: str = LABEL_COL,
                  score: str = "suspicion_score", confidence: str = "label_confidence") -> DataFrame:
    """Per label: rows, then count, min, max and mean of each score over non-NULL values."""
    s, c = F.col(score).cast("double"), F.col(confidence).cast("double")
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(s).alias("score_n"), F.min(s).alias("score_min"),
        F.max(s).alias("score_max"), F.avg(s).alias("score_mean"),
        F.count(c).alias("conf_n"), F.min(c).alias("conf_min"),
        F.max(c).alias("conf_max"), F.avg(c).alias("conf_mean"),
    )


def counts_by(df: DataFrame, columns: Sequence[str], out: str = "events") -> DataFrame:
    """Rows per distinct combination of ``columns``, NULL as its own value."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(out))


def cross_split_duplicates(
    df: DataFrame,
    fields: Sequence[str] = ("instruction", "input", "output"),
    split: str = "split",
) -> DataFrame:
    """Groups of identical examples that occur in at least two splits.

    Phase one shuffles only a 256-bit fingerprint of the fields with the first and
    last split it occurs in, and writes the fingerprints found in two splits as a
    table.  Phase two keeps the rows that have one of these, sent to every task when
    they are few, and groups them by the exact field values, so a fingerprint
    collision can never merge different examples.  NULL equals NULL in both phases.
    """
    fp = F.sha2(F.to_json(F.struct(*[F.col(f).alias(f"f{i}") for i, f in enumerate(fields)])), 256)
    tagged = df.select(*fields, split, fp.alias("_fp"))
    candidates = materialize(
        tagged.groupBy("_fp").agg(F.min(split).alias("_first"), F.max(split).alias("_last"))
        .where(F.col("_first") != F.col("_last")).select("_fp"), "shared-examples")
    exact = (
        tagged.join(broadcast_if_small(candidates), "_fp", "left_semi")
        .groupBy(*fields)
        .agg(F.sort_array(F.collect_set(split)).alias("splits"), F.count(F.lit(1)).alias("rows"))
    )
    return exact.where(F.size("splits") >= 2)


def balanced_distribution(df: DataFrame, n: int, label: str = LABEL_COL, key: Sequence[str] = ("event_id",)) -> DataFrame:
    """Rows per label after an exact cap of ``n`` per label, sorted by label."""
    from triagekit.operators.sampling import cap_per_class

    return label_distribution(cap_per_class(df.select(*key, label), n, label, key), label)
