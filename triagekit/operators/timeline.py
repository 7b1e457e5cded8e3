"""Totals over everything that came earlier, for each row of a timeline.

A timeline belongs to one source, which may send a third of all events.  It is therefore
cut into slots of equal length: a task orders the rows of one slot, and the totals of all
earlier slots are carried over.  A source has as many slots as its time span holds, however
many events it sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROSECOND = 1
SECOND = 1_000_000
SLOT = 3_600 * SECOND


def microseconds(time: str | Column) -> Column:
    """Microseconds since 1970 of a time without time zone."""
    time = F.col(time) if isinstance(time, str) else time
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time.cast("timestamp_ntz"))


def _carried(df: DataFrame, by: str, at: str, columns: Sequence[str], total, combine, last: int, slot: int) -> DataFrame:
    rows = df.withColumn("_slot", F.floor(F.col(at) / slot))
    slots = rows.groupBy(by, "_slot").agg(*[total(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(by, "_slot", *[total(f"_{c}").over(earlier).alias(f"_{c}") for c in columns])
    within = Window.partitionBy(by, "_slot").orderBy(at).rangeBetween(Window.unboundedPreceding, last)
    found = rows.join(carried, [by, "_slot"]).withColumns({f"_own_{c}": total(c).over(within) for c in columns})
    kept = [F.col(c) for c in df.columns if c not in columns]
    return found.select(*kept, *[combine(F.col(f"_{c}"), F.col(f"_own_{c}")).alias(c) for c in columns])


def latest_before(df: DataFrame, by: str, at: str, columns: Sequence[str], slot: int = SLOT) -> DataFrame:
    """``df`` with each of ``columns`` as its largest value among the rows of the same
    ``by`` with a strictly smaller ``at`` (microseconds); NULL if there is none."""
    return _carried(df, by, at, columns, F.max, F.greatest, -MICROSECOND, slot)


def running_sums(df: DataFrame, by: str, at: str, columns: Sequence[str], slot: int = SLOT) -> DataFrame:
    """``df`` with each of ``columns`` summed over the rows of the same ``by`` up to and
    including its own ``at`` (microseconds)."""
    def add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return _carried(df, by, at, columns, F.sum, add, 0, slot)
