"""Sampling, exact per-class caps, splits and previews with keyed draws.

Every random choice uses ``keyed_uniform`` (see ``functions.draws``), so results
are the same on rerun, under any repartitioning and after a lost task is
recomputed.  Rows that share a key share a draw: copies of an event move
together, which the cap and split rules allow.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from triagekit.functions.draws import keyed_uniform
from triagekit.session import materialize
from triagekit.functions.presets import (
    CAP_SALT,
    KEY_COL,
    LABEL_COL,
    PREVIEW_ROWS,
    PREVIEW_SALT,
    SAMPLE_SALT,
    SPLIT_BOUNDS,
    SPLIT_SALT,
    SUBSET_SALT,
)

def sample_fraction(df: DataFrame, fraction: float, key: Sequence[str] = (KEY_COL,),
                    salt: str = SAMPLE_SALT) -> DataFrame:
    """Bernoulli sample: each row is kept when its keyed draw is below ``fraction``.

    Copies of an event share its draw, so they are kept or left together.
    """
    return df.where(keyed_uniform(salt, *key) < F.lit(float(fraction)))


def assign_split(df: DataFrame, key: Sequence[str] = (KEY_COL,), bounds=SPLIT_BOUNDS,
                 last: str = "test", salt: str = SPLIT_SALT, out: str = "split",
                 draw: Column | None = None) -> DataFrame:
    """Add ``split``: the first name whose upper bound exceeds the row's draw, else ``last``.

    With the default bounds a draw in [0, .90) is train, [.90, .95) validation and
    the rest test.  Not stratified: per-label shares vary binomially.  ``draw``
    replaces the keyed draw, for callers that bring their own number.
    """
    u = keyed_uniform(salt, *key) if draw is None else draw
    expr = None
    for name, upper in bounds:
        cond = u < F.lit(float(upper))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr.otherwise(F.lit(last)) if expr is not None else F.lit(last))


# Draws are profiled in geometric buckets: bucket b holds draws in (R^-(b+1), R^-b].
BUCKET_RATIO = 1.25
MAX_BUCKET = 200
# The per-class threshold table is broadcast up to this many classes, else shuffle-joined.
MAX_BROADCAST_CLASSES = 100_000


def draw_bucket(u: Column) -> Column:
    """Geometric bucket of a draw in [0, 1): floor(-ln u / ln R), capped; 0 goes last.

    The bucket never increases as the draw grows, so "bucket >= k" always selects
    the rows with the smallest draws.
    """
    raw = F.floor(-F.log(u) / F.lit(math.log(BUCKET_RATIO)))
    return F.when(u > 0, F.least(raw, F.lit(MAX_BUCKET))).otherwise(F.lit(MAX_BUCKET)).cast("int")


def draw_profile(df: DataFrame, label: str, u: Column) -> DataFrame:
    """Rows per (class, draw bucket): ``_cls, _b, count``.

    One aggregation with map-side combining; the result has at most 201 rows per
    class, however many rows the class holds.
    """
    return df.groupBy(F.col(label).alias("_cls"), draw_bucket(u).alias("_b")).count()


def class_sizes(profile: DataFrame) -> DataFrame:
    """Rows per class from a draw profile: ``_cls, count``."""
    return profile.groupBy("_cls").agg(F.sum("count").alias("count"))


def keep_floors(profile: DataFrame, n: int | Mapping) -> DataFrame:
    """Per class the bucket floor k, the rank limit, the rows in deeper buckets
    (smaller draws, all kept) and the size: ``_cls, _k, _n, _sure, _total``.

    k is the largest bucket such that the rows in buckets >= k number at least
    ``_n = min(n, class size)``; those rows are exactly the ones with the
    smallest draws, so ranking only them is the same as ranking the class.
    Classes with nothing to keep are left out.  Runs on the small profile: each
    window partition is one class's (at most 201) buckets.
    """
    spark = profile.sparkSession
    if isinstance(n, Mapping):
        dtype = profile.schema["_cls"].dataType.simpleString()
        sizes = spark.createDataFrame([(k, int(v)) for k, v in n.items()], f"_c {dtype}, _want long")
        prof = profile.join(F.broadcast(sizes), profile["_cls"].eqNullSafe(sizes["_c"])).drop("_c")
    else:
        prof = profile.withColumn("_want", F.lit(int(n)).cast("long"))
    deepest_first = Window.partitionBy("_cls").orderBy(F.col("_b").desc())
    running = F.sum("count").over(deepest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("count").over(Window.partitionBy("_cls"))
    ranked = prof.select("_cls", "_b", "count", "_want", running.alias("_run"), total.alias("_total"))
    need = F.least(F.col("_want"), F.col("_total"))
    hit = (F.col("_run") >= need) & ((F.col("_run") - F.col("count")) < need) & (need > 0)
    return ranked.where(hit).select(
        "_cls", F.col("_b").alias("_k"), need.cast("int").alias("_n"),
        (F.col("_run") - F.col("count")).cast("long").alias("_sure"),
        F.col("_total").cast("long").alias("_total"),
    )


def cap_floors(profile: DataFrame, n: int | Mapping) -> DataFrame:
    """``keep_floors`` fixed once, so the profile scan runs once.

    Up to ``MAX_BROADCAST_CLASSES`` classes the table (a few numbers per class)
    is fetched - what a broadcast would ship anyway - and broadcast as a
    literal frame.  Beyond that it is written as a table below the checkpoint
    folder and shuffle-joined (the profile is then computed a second time).
    Nothing is cached, so a later job over changed input never sees stale
    thresholds.
    """
    floors = keep_floors(profile, n)
    rows = floors.limit(MAX_BROADCAST_CLASSES + 1).collect()
    if len(rows) <= MAX_BROADCAST_CLASSES:
        return F.broadcast(profile.sparkSession.createDataFrame(rows, floors.schema))
    return materialize(floors, "cap-floors")


def mark_survivors(df: DataFrame, floors: DataFrame, label: str, u: Column) -> DataFrame:
    """Add ``_u`` (the draw), ``_n`` (the class's rank limit) and ``_survivor``.

    A row survives when its draw bucket is at or above its class's floor; only
    survivors can be among the class's n smallest draws.  Every row is kept (a
    left join), so callers can combine the mark with other row selections in
    the same pass.  ``_k`` (the floor) and ``_sure`` (the class's rows in deeper
    buckets, all of which are kept) stay for ``cap_from_survivors``.
    """
    drawn = df.withColumn("_u", u)
    joined = drawn.join(floors, drawn[label].eqNullSafe(floors["_cls"]), "left")
    survivor = F.coalesce(draw_bucket(F.col("_u")) >= F.col("_k"), F.lit(False))
    return joined.withColumn("_survivor", survivor).drop("_cls", "_total")


def rank_survivors(survivors: DataFrame, columns: Sequence[str], label: str = LABEL_COL,
                   key: Sequence[str] = (KEY_COL,), rank_col: str = "_rank") -> DataFrame:
    """Rank surviving rows per class by (draw, key) and keep ranks up to ``_n``.

    Identical rows share a key and so a draw.  They are collapsed into one row
    with its multiplicity before the shuffle (map-side), so a group of copies
    holding a third of all rows still reaches the window as a single row, and
    then expanded back into as many copies as fit under the limit.  Map columns
    cannot be grouped or ordered; convert them (for example with ``to_json``) first.
    """
    maps = [f.name for f in survivors.schema.fields if f.name in columns and isinstance(f.dataType, MapType)]
    if maps:
        raise ValueError(f"map columns cannot be capped as they are: {maps}")
    distinct = survivors.groupBy(*[F.col(f"`{c}`") for c in columns], "_u", "_n").agg(
        F.count(F.lit(1)).alias("_m")
    )
    rest = [c for c in columns if c not in key and c != label]
    order = Window.partitionBy(label).orderBy(
        F.col("_u"), *[F.col(f"`{c}`") for c in key], *[F.col(f"`{c}`") for c in rest]
    )
    before = F.sum("_m").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = distinct.withColumn("_before", F.coalesce(before, F.lit(0)))
    placed = placed.where(F.col("_before") < F.col("_n"))
    take = F.least(F.col("_m"), F.col("_n") - F.col("_before")).cast("int")
    copies = placed.select("*", F.posexplode(F.array_repeat(F.lit(0), take)).alias("_i", "_z"))
    ranked = copies.withColumn(rank_col, (F.col("_before") + F.col("_i") + 1).cast("int"))
    return ranked.select(*[F.col(f"`{c}`") for c in columns], rank_col)


def rank_within_class(
    df: DataFrame,
    n: int | Mapping,
    label: str = LABEL_COL,
    key: Sequence[str] = (KEY_COL,),
    salt: str = CAP_SALT,
    profile: DataFrame | None = None,
    rank_col: str = "_rank",
) -> DataFrame:
    """Rows whose rank by (draw, key) within their class is at most that class's n.

    The exact cap at scale.  Every row gets a keyed draw.  One aggregation
    profiles each class's draws in geometric buckets; from that small table each
    class gets the fewest buckets holding at least min(n, class size) rows -
    exactly counted, so no second pass is needed.  Rows outside those buckets are
    dropped before any shuffle, leaving at most about R x n rows per class
    (R = 1.25), and only those are ranked by (draw, key) in one window per class.
    A class holding a third of all rows therefore never shuffles more than
    ~1.25 n rows, and the result equals ranking the whole class.

    The threshold table has one row per class; it is broadcast when a bounded
    count shows at most ``MAX_BROADCAST_CLASSES`` rows and shuffle-joined
    otherwise.  Identical rows are ranked as one row with a multiplicity, so copies
    count as separate occurrences without ever being shuffled one by one.  They
    share their event's draw, so a much repeated event is mostly kept or mostly left.

    ``n`` is one size for every class or a mapping class -> size (absent classes
    are dropped).  ``profile`` may carry an already computed ``draw_profile``
    with the same salt and key.
    """
    u = keyed_uniform(salt, *key)
    profile = profile if profile is not None else draw_profile(df, label, u)
    marked = mark_survivors(df, cap_floors(profile, n), label, u)
    survivors = marked.where(F.col("_survivor")).drop("_survivor", "_k", "_sure")
    return rank_survivors(survivors, df.columns, label, key, rank_col)


def cap_from_survivors(survivors: DataFrame, columns: Sequence[str], label: str = LABEL_COL,
                       key: Sequence[str] = (KEY_COL,)) -> DataFrame:
    """The capped rows from already written survivors (``mark_survivors`` output).

    Rows in buckets deeper than their class's floor are all kept as they are;
    only the floor bucket itself - about a fifth of the limit - is ranked, for
    the ``_n - _sure`` places it still has to fill.  Reading the survivors twice
    is cheap because the caller has written them as a small table.
    """
    bucket = draw_bucket(F.col("_u"))
    sure = survivors.where(bucket > F.col("_k")).select(*[F.col(f"`{c}`") for c in columns])
    edge = survivors.where(bucket == F.col("_k")).withColumn("_n", (F.col("_n") - F.col("_sure")).cast("int"))
    ranked = rank_survivors(edge.drop("_k", "_sure"), columns, label, key).drop("_rank")
    return sure.unionByName(ranked)


def cap_per_class(
    df: DataFrame,
    n: int,
    label: str = LABEL_COL,
    key: Sequence[str] = (KEY_COL,),
    salt: str = CAP_SALT,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Exactly min(n, class size) rows per class, chosen by keyed draw.

    Small classes are kept whole.  Repeated rows count as separate occurrences.
    """
    return rank_within_class(df, n, label, key, salt, profile).drop("_rank")


def cap_via_table(
    df: DataFrame,
    n: int,
    label: str = LABEL_COL,
    key: Sequence[str] = (KEY_COL,),
    salt: str = CAP_SALT,
) -> DataFrame:
    """``cap_per_class`` with its survivors written once as a small table.

    Two raw scans (profile, survivors), then everything reads the written
    survivors: deeper buckets are kept outright and only each class's floor
    bucket is ranked.  The result's lineage stops at that table.
    """
    u = keyed_uniform(salt, *key)
    floors = cap_floors(draw_profile(df, label, u), n)
    marked = mark_survivors(df, floors, label, u)
    survivors = materialize(marked.where(F.col("_survivor")).drop("_survivor"), "cap-survivors")
    return cap_from_survivors(survivors, df.columns, label, key)


def subset_splits(
    df: DataFrame,
    sizes: Mapping[str, Sequence[int]],
    split: str = "split",
    key: Sequence[str] = (KEY_COL,),
    salt: str = SUBSET_SALT,
    size_col: str = "size",
) -> DataFrame:
    """Exact-size subsets per split, each smaller one inside the larger ones.

    One ranking per split by keyed draw serves every size: a row of rank r
    belongs to each subset whose size is at least r, so nesting is automatic.
    Output: one row per (size, chosen row) with the requested size.
    """
    largest = {s: max(v) for s, v in sizes.items() if v}
    ranked = rank_within_class(df, largest, split, key, salt, rank_col="_rank")
    size_rows = [(s, int(v)) for s, vs in sizes.items() for v in vs]
    spark = df.sparkSession
    dtype = df.schema[split].dataType.simpleString()
    size_frame = spark.createDataFrame(size_rows, f"_split {dtype}, {size_col} int")
    joined = ranked.join(F.broadcast(size_frame), ranked[split] == size_frame["_split"])
    return joined.where(F.col("_rank") <= F.col(size_col)).drop("_split", "_rank")


def preview_examples(df: DataFrame, n: int = PREVIEW_ROWS, key: Sequence[str] = (KEY_COL,),
            salt: str = PREVIEW_SALT) -> DataFrame:
    """``n`` rows in keyed-random order, not the first rows of the input.

    Planned as a top-k: every task keeps its n smallest draws, one task merges.
    """
    return df.withColumn("_u", keyed_uniform(salt, *key)).orderBy("_u", *key).limit(n).drop("_u")
