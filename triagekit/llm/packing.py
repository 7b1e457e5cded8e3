"""Pack documents into batches of similar length with as little padding as possible.

A training batch is padded to one length.  The global length histogram decides which
lengths: dynamic programming finds the bucket boundaries with the fewest padding
tokens overall.  Inside a bucket every row costs the bucket's length, so a batch takes
as many documents as fit the token budget.

The histogram has at most a few thousand rows however large the corpus is: lengths
above 512 are counted in steps of less than half a percent.  Documents get consecutive
numbers per bucket from counts of hashed slices, so no task holds a whole bucket.

Texts without words, NULL included, go to the shortest bucket.  A document longer than
the budget is a batch of its own; no text is cut or dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.llm.mixing import count_words
from triagekit.session import materialize

BUCKETS = 12
BATCH_TOKENS = 65_536
# Documents numbered by one task, on average.
SLICE_DOCUMENTS = 10_000


def length_class(length: Column) -> Column:
    """The length, rounded up to at most nine significant bits; 1 at least."""
    length = F.greatest(length, F.lit(1))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(length)) - 8, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths`` that minimise the padded total."""
    if not lengths:
        return []
    size, before = np.array(lengths, float), np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost, cuts = before[1:] * size, []
    for _ in range(min(buckets, len(lengths)) - 1):
        best, cut = cost.copy(), np.full(len(size), -1)
        for last in range(1, len(size)):
            total = cost[:last] + (before[last + 1] - before[1:last + 1]) * size[last]
            k = int(total.argmin())
            if total[k] < best[last]:
                best[last], cut[last] = total[k], k
        cost = best
        cuts.append(cut)
    found, last = [], len(size) - 1
    for cut in reversed([None, *cuts]):
        if cut is None or cut[last] < 0:
            if cut is None:
                found.append(lengths[last])
            continue
        found.append(lengths[last])
        last = int(cut[last])
    return found[::-1]


def pack_batches(
    docs: DataFrame, text: str = "text", key: str = "doc_id", length: Column | None = None,
    buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """``docs`` with ``n_tokens, bucket_tokens, batch, slot``.

    ``length`` counts a document's tokens, its words by default.  ``batch`` counts from
    0 within each bucket, ``slot`` within each batch."""
    size = count_words(docs[text]) if length is None else length
    added = ("n_tokens", "bucket_tokens", "batch", "slot")
    kept = [docs[c] for c in docs.columns if c not in added]
    # Repeated documents stay together in the numbering but are told apart by their order.
    lengths = materialize(docs.select(F.xxhash64(docs[key]).alias("hash"), size.alias("n_tokens")), "lengths")
    histogram = lengths.groupBy(length_class(F.col("n_tokens")).alias("length")).count().orderBy("length").collect()
    bounds = best_boundaries([r["length"] for r in histogram], [r["count"] for r in histogram], buckets)
    slices = max(1, -(-sum(r["count"] for r in histogram) // SLICE_DOCUMENTS))
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= b, b) for b in bounds or [1]]).cast("long")
    part = F.pmod(F.col("hash"), F.lit(slices))
    counts = lengths.groupBy(bucket.alias("bucket_tokens"), part.alias("part")).count()
    earlier = Window.partitionBy("bucket_tokens").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(counts.select("bucket_tokens", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")), "starts")

    rows = (docs.select(F.struct(*kept).alias("doc"), F.xxhash64(docs[key]).alias("hash"), size.alias("n_tokens"))
            .withColumn("bucket_tokens", bucket).withColumn("part", part)
            .join(broadcast_if_small(starts), ["bucket_tokens", "part"]))
    within = Window.partitionBy("bucket_tokens", "part").orderBy("hash", "n_tokens")
    number = F.col("start") + F.row_number().over(within) - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    return rows.withColumn("number", number).select(
        "doc.*", "n_tokens", "bucket_tokens", F.floor(F.col("number") / room).alias("batch"),
        (F.col("number") % room).alias("slot"))
