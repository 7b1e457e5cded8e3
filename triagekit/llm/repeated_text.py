"""Remove passages that occur more than once, by sorting suffixes bucket by bucket.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts anywhere else,
in the same document or another.  A suffix array of the corpus would show these strings
as neighbours, but neither its suffixes nor their texts fit one machine or one shuffle.

1. *Cover.*  A small sample of positions is chosen such that every string of ``LENGTH``
   bytes holds one, and equal strings hold it in the same place: of each run of
   consecutive ``CORE``-byte pieces, the one with the smallest fingerprint.  This is a
   difference cover that follows the content, so it needs no common alignment.
2. *Ranks.*  Sampled pieces are ranked by their fingerprint.  A piece that occurs once
   cannot be part of a repeat and leaves here, with nearly all of the corpus.
3. *Buckets.*  Suffixes around one repeated piece form a bucket.  Buckets arrive sorted
   and are resolved a few thousand suffixes at a time: for each start, sorting the ranks
   of the next ``LENGTH`` bytes brings equal strings together.
4. *Large buckets.*  A piece that very many documents share has its bucket divided at
   random into parts of about ``BUCKET`` suffixes.  Each part passes on every different
   string once, by its rank, and strings that come from two parts are repeated too.

Equal documents are one text in all of this; each of their bytes repeats anyway.
Texts are UTF-8 bytes, NULL is empty, and texts shorter than ``LENGTH`` stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.llm.text_hash import byte_blocks, mix
from triagekit.session import materialize, short_lived_shuffles

LENGTH = 200
CORE = 68
# Consecutive pieces inside one string, and bytes around a piece that its strings reach.
STARTS = LENGTH - CORE + 1
AROUND = LENGTH - CORE
# Suffixes that are sorted at once; larger buckets are divided.
BUCKET = 20_000
# Places or ranges that are sent to every task at most, 24 bytes each; beyond, texts move.
BROADCAST_ITEMS = 500_000

_RADIX = 0x2545F4914F6CDD1D
_BYTE = np.random.default_rng(3).integers(1 << 63, size=256, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, dtype=np.uint64))


def _sliding(values: np.ndarray, best: np.ufunc, fill: int) -> np.ndarray:
    """``best`` of every ``STARTS`` consecutive values, from running bests of blocks."""
    size = len(values)
    blocks = np.full((-(-size // STARTS) + 1, STARTS), fill, dtype=np.uint64)
    blocks.ravel()[:size] = values
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:size], ahead[STARTS - 1:size + STARTS - 1])


def cover_positions(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, position and fingerprint of every sampled piece."""
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), dtype=np.uint8)
    size = len(data) - LENGTH
    ends = np.cumsum([len(t) for t in texts])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_RADIX, len(data)))])
    pieces = mix((sums[CORE:size + CORE] - sums[:size]) * _powers(pow(_RADIX, -1, 1 << 64), size))
    lowest = _sliding(pieces, np.minimum, (1 << 64) - 1)
    for end, text in zip(ends, texts):  # strings that would leave their document
        lowest[max(end - LENGTH + 1, end - len(text)):end] = 0
    # A piece is sampled if it is the lowest of any string around it.
    highest = _sliding(np.concatenate([np.zeros(STARTS - 1, np.uint64), lowest]), np.maximum, 0)[:size]
    at = np.flatnonzero((highest == pieces) & (highest > 0))
    owner = np.searchsorted(ends, at, side="right")
    return owner, at - (ends - [len(t) for t in texts])[owner] if len(at) else at, pieces[at]


_SAMPLE = "n_bytes long, content string, pieces array<struct<rank: long, at: int>>"


def _sample(text: Column) -> Column:
    @F.arrow_udf(_SAMPLE)
    def sample(texts: pa.Array) -> pa.Array:
        sizes, contents, counts, ranks, places = [], [], [], [], []
        for block in byte_blocks(texts):
            owner, at, rank = cover_positions(block)
            sizes += map(len, block)
            contents += [hashlib.sha256(t).hexdigest() for t in block]
            counts.append(np.bincount(owner, minlength=len(block)))
            ranks.append(rank.view(np.int64))
            places.append(at.astype(np.int32))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts or [[]]))]).astype(np.int32)
        pieces = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(ranks or [[]]), pa.int64()), pa.array(np.concatenate(places or [[]]), pa.int32())],
            names=["rank", "at"])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(contents, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), pieces)],
            names=["n_bytes", "content", "pieces"])

    return sample(text)


def _surroundings(text: Column, places: Column) -> Column:
    """For each place, the piece there with ``AROUND`` bytes on both sides.

    Where a document says the same again, ``repeated`` is set and only the first place
    keeps its bytes, so periodic text doesn't fill a bucket."""

    @F.arrow_udf("array<struct<at: int, before: int, after: int, repeated: boolean, around: binary>>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.cast(pa.binary()), places):
            data, seen, row = text.as_py(), {}, []
            for at in own.as_py():
                before = min(at, AROUND)
                around = data[at - before:at + LENGTH]
                first = seen.setdefault((before, around), len(row))
                again = first < len(row)
                if again:
                    row[first]["repeated"] = True
                row.append({"at": at, "before": before, "after": len(around) - before, "repeated": again,
                            "around": None if again else around})
            rows.append(row)
        kind = pa.struct([("at", pa.int32()), ("before", pa.int32()), ("after", pa.int32()),
                          ("repeated", pa.bool_()), ("around", pa.binary())])
        return pa.array(rows, pa.list_(kind))

    return cut(text, places)


def _repeats(bucket: np.ndarray, before: np.ndarray, after: np.ndarray, around: list[bytes],
             divided: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """How far the repeated strings around each suffix's piece reach to the left of the
    piece's start and to its right; 0 and 0 if none is repeated.  Then, for each start,
    one suffix and the rank of every different string in ``divided`` buckets."""
    width = AROUND + LENGTH
    data = np.frombuffer(b"".join(t.rjust(AROUND - b + len(t), b"\0").ljust(width, b"\0")
                                  for b, t in zip(before, around)), dtype=np.uint8).reshape(-1, width)
    power = _powers(_RADIX, width)
    sums = np.zeros(len(data), dtype=np.uint64)
    for column in range(AROUND, width):
        sums += _BYTE[data[:, column]] * power[column]
    left, right, different = np.zeros(len(data), int), np.zeros(len(data), int), []
    for shift in range(AROUND + 1):  # strings that start ``shift`` bytes before the piece
        if shift:
            start = AROUND - shift
            sums += _BYTE[data[:, start]] * power[start] - _BYTE[data[:, start + LENGTH]] * power[start + LENGTH]
        rows = np.flatnonzero((before >= shift) & (after >= LENGTH - shift))
        ranks = mix(sums[rows]) ^ bucket[rows]
        order = ranks.argsort()
        same = ranks[order[1:]] == ranks[order[:-1]]
        found = rows[order[np.append(same, False) | np.append(False, same)]] if len(rows) > 1 else rows[:0]
        left[found] = shift
        right[found] = np.maximum(right[found], LENGTH - shift)
        if divided.any():
            first = order[np.append(True, ~same)[:len(order)]]
            first = first[divided[rows[first]]]
            different.append((shift, rows[first], ranks[first]))
    return left, right, different


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans from suffixes that arrive sorted by bucket and part; those with a
    ``string`` are repeated only if another part has it too."""
    held = None

    def numbers(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
        return table.column(name).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(name).to_numpy()

    def spans(table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        hit, at = right > 0, numbers(table, "at").astype(np.int64)
        none = pa.nulls(int(hit.sum()), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers(table, "id")[hit]), pa.array((at - left)[hit]), pa.array((at + right)[hit]), none, none],
            names=["id", "start", "end", "rank", "string"])

    def sort_buckets(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, at, rank, part = (numbers(table, name) for name in ("id", "at", "rank", "part"))
        # Parts of one bucket may meet in a task: they are sorted as one.
        left, right, different = _repeats(rank.view(np.uint64), numbers(table, "before"), numbers(table, "after"),
                                          table.column("around").to_pylist(), part >= 0)
        yield spans(table, left, right)
        for shift, rows, strings in different:
            start = at[rows].astype(np.int64) - shift
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(start), pa.array(start + LENGTH), pa.array(rank[rows]),
                 pa.array(strings.view(np.int64))], names=["id", "start", "end", "rank", "string"])

    for batch in batches:
        before, after = numbers(batch, "before"), numbers(batch, "after")
        known = numbers(batch, "repeated").astype(bool) & (before + after >= LENGTH)
        yield spans(batch, before, np.where(known, after, 0))
        table = pa.Table.from_batches([batch.filter(batch.column("around").is_valid())])
        held = table if held is None else pa.concat_tables([held, table])
        ranks, parts = numbers(held, "rank"), numbers(held, "part")
        open_ = np.flatnonzero((ranks != ranks[-1]) | (parts != parts[-1])) if len(ranks) else []
        if len(open_):  # the last bucket may go on in the next batch
            yield from sort_buckets(held.slice(0, int(open_[-1]) + 1))
            held = held.slice(int(open_[-1]) + 1)
    if held is not None and len(held):
        yield from sort_buckets(held)


def _shared_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of spans that arrive sorted by string and rank, those whose string comes twice."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        strings, ranks = (table.column(name).to_numpy() for name in ("string", "rank"))
        same = (strings[1:] == strings[:-1]) & (ranks[1:] == ranks[:-1])
        last = batch.slice(len(batch) - 1)  # the next batch may go on with its string
        found = table.select(["id", "start", "end"]).filter(pa.array(np.append(same, False) | np.append(False, same)))
        yield from found.to_batches()


def _with_items(texts: DataFrame, items: DataFrame, column: str, how: str) -> DataFrame:
    """Join each document with its array ``column``; small arrays go to the texts."""
    total = items.agg(F.sum(F.size(column))).first()[0] or 0
    return texts.join(F.broadcast(items) if total <= BROADCAST_ITEMS else items, "id", how)


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, spans`` of every document with repeats: ascending, disjoint byte ranges
    ``struct<start long, end long>`` that do not touch."""
    sampled = materialize(docs.select(docs[key].cast("long").alias("id"), _sample(docs[text]).alias("s")).select("id", "s.*"), "cover")
    equal = materialize(sampled.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "equal-texts")
    copies = materialize(sampled.select("id", "content", "n_bytes").join(broadcast_if_small(equal), "content"), "copies")
    single = sampled.join(broadcast_if_small(copies.where("id <> first").select("id")), "id", "left_anti")
    pieces = single.select("id", F.inline("pieces"))
    # As a table of its own it can go to every task or, when large, join by a plain shuffle,
    # in which Spark divides a rank that very many pieces have.
    repeated = materialize(pieces.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1"), "repeated-ranks")
    # Small buckets are whole and have part -1.
    part = F.when(F.col("n") > BUCKET, F.pmod(F.xxhash64("id", "at"), F.ceil(F.col("n") / BUCKET))).otherwise(-1).cast("int")
    places = materialize(pieces.join(broadcast_if_small(repeated), "rank").withColumn("part", part).groupBy("id").agg(
        F.collect_list(F.struct("at", "rank", "part")).alias("places"), F.max("part").alias("most")), "places")
    divided = not places.where("most >= 0").isEmpty()
    places = places.drop("most")
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text")).join(
        broadcast_if_small(places.select("id")), "id", "left_semi")
    texts = _with_items(texts, places, "places", "inner")
    suffixes = texts.select("id", F.explode(F.arrays_zip(
        "places", _surroundings(F.col("text"), F.col("places.at")).alias("cut"))).alias("s")).select(
        "id", "s.places.rank", "s.places.part", "s.cut.*")
    found = (suffixes.repartition("rank", "part").sortWithinPartitions("rank", "part")
             .mapInArrow(_resolve, "id long, start long, end long, rank long, string long"))
    if divided:
        found = materialize(found, "strings")
        shared = (found.where("string IS NOT NULL").repartition("string", "rank").sortWithinPartitions("string", "rank")
                  .mapInArrow(_shared_strings, "id long, start long, end long"))
        found = found.where("string IS NULL").select("id", "start", "end").union(shared)
    found = found.select("id", "start", "end")
    whole = copies.where(F.col("n_bytes") >= LENGTH).select("id", F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))
    every = F.collect_list(F.struct("start", "end"))
    return found.union(whole).groupBy("id").agg(every.alias("all")).select("id", _merged(F.col("all")).alias("spans"))


def _merged(spans: Column) -> Column:
    """The ranges in ascending order, with those that overlap or touch made one."""

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def merge(rows: pa.Array) -> pa.Array:
        starts, ends, counts = [], [], [0]
        for row in rows:
            first, last = (row.values.field(name).to_numpy() for name in ("start", "end"))
            order = first.argsort()
            first, reach = first[order], np.maximum.accumulate(last[order])
            gap = first[1:] > reach[:-1]
            starts.append(first[np.append(True, gap)])
            ends.append(reach[np.append(gap, True)])
            counts.append(len(starts[-1]))
        merged = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(side or [[]]), pa.int64()) for side in (starts, ends)], names=["start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), merged)

    return merge(spans)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row: ``kept`` is what is left
    of the text, as bytes, since a cut may fall inside a character."""
    with short_lived_shuffles(docs.sparkSession):
        spans = materialize(repeated_spans(docs, text, key), "repeats")

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.cast(pa.binary()), spans):
            data, last, parts = text.as_py() or b"", 0, []
            for span in own.as_py() or ():
                parts.append(data[last:span["start"]])
                last = span["end"]
            rows.append(b"".join([*parts, data[last:]]))
        return pa.array(rows, pa.binary())

    rows = _with_items(docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text")), spans, "spans", "left")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rows.select(
        "id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.when(F.col("spans").isNotNull(), F.size("spans")), F.lit(0)).cast("long").alias("n_spans"),
        cut("text", "spans").alias("kept"))
