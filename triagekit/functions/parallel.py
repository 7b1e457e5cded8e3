"""Input parallelism for small or unsplittable inputs.

A file with a single Parquet row group (or one gzip file) is read by one task
however many cores there are.  ``spread`` deals such an input round-robin over
all cores - no key, so no hot key can skew it - but only when the scan has fewer
partitions than the session's default parallelism: a large input already arrives
in many splits and is left alone, so the extra shuffle never touches data at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """``df`` dealt over all cores when it arrives in too few partitions.

    ``key`` is accepted for callers that name their id; the deal ignores it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
