"""Mix sources to target weights by pivotal dependent rounding.

Every source has a weight.  Weights share the corpus size in words; a source gets at
most ``MOST_COPIES`` times its own size, and what it leaves is shared among the others.
Target over size is the expected number of copies of each of its documents: a whole
part that every document gets, and a fraction that must become 0 or 1.

Documents settle that fraction in pairs.  Words move at random from one to the other
until one of the two is taken or left, which keeps the pair's expected words as they
were; the undecided one meets the next.  Blocks of documents do this side by side and
each passes one undecided document up, level by level, so a source of any size is
spread over as many blocks as it needs.  The last few of each source meet a reserve of
documents that waited for them.  Taken from the largest to the smallest, these bring
the source to its target but for about half of its smallest reserve document.

Draws are hashes of document ids: reruns and recomputed tasks agree.  Everything is
DataFrame operations.  NULL sources form a source of their own, sorted last.  NULL
texts have size 0 and are never repeated.  Rows that repeat an id are one document to
``take_mix`` and settle separately in ``plan_mix``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.session import materialize

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Undecided documents that settle in one block, on average.
BLOCK = 64

_ITEM = "struct<size: bigint, id: bigint, part: double>"


def count_words(text: str | Column) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, number, source_size, documents, target`` from ``sizes (source, size)``.

    Sources in code-point order, NULL last, take the ``weights`` in turn.  The windows
    run over one row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .withColumn("number", F.row_number().over(order))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
               .withColumn("most", most * F.col("source_size")))
    # Filled up in the order in which sources reach their limit, the level per weight is
    # highest where the next source stays below its own.
    full = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "number", "source_size", "documents", "target"))


def _draw(salt: str, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.pmod(F.xxhash64(F.lit(salt), *keys), F.lit(1 << 40)) / float(1 << 40)


def _item(id_: Column, size: Column, part: Column) -> Column:
    return F.struct(size.alias("size"), id_.alias("id"), part.alias("part"))


def _settle(state: Column, item: Column) -> Column:
    """One pair: the decided document joins ``done``, the other is held for the next."""
    held = state["held"]
    up = F.least((1 - held["part"]) * held["size"], item["part"] * item["size"])
    down = F.least(held["part"] * held["size"], (1 - item["part"]) * item["size"])
    rises = _draw("pair", held["id"], item["id"]) * (up + down) < down
    held_done = F.when(rises, (1 - held["part"]) * held["size"] <= item["part"] * item["size"]).otherwise(
        held["part"] * held["size"] <= (1 - item["part"]) * item["size"])
    move = F.when(rises, up).otherwise(-down)
    done = F.when(held_done, _item(held["id"], held["size"], rises.cast("double"))).otherwise(
        _item(item["id"], item["size"], (~rises).cast("double")))
    rest = F.when(held_done, _item(item["id"], item["size"], item["part"] - move / item["size"])).otherwise(
        _item(held["id"], held["size"], held["part"] + move / held["size"]))
    return F.struct(F.concat(state["done"], F.array(done)).alias("done"), rest.alias("held"))


def _round_block(items: Column) -> Column:
    """All documents of a block decided but one."""
    start = F.struct(F.array().cast(f"array<{_ITEM}>").alias("done"), F.element_at(items, 1).alias("held"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, _settle,
                       lambda state: F.concat(state["done"], F.array(state["held"])))


def _finish_source(items: Column) -> Column:
    """All documents decided: each is taken with the share that is still owed of all
    words still to come, unless the rest could no longer make up for it."""

    def total(value) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda sum_, item: sum_ + value(item))

    def decide(state: Column, item: Column) -> Column:
        left = state["room"] - item["size"]
        draw = _draw("last", item["id"]) * state["room"] < state["owed"]
        taken = F.when(state["owed"] < item["size"] / 2, False).when(
            state["owed"] > left + item["size"] / 2, True).otherwise(draw)
        return F.struct(
            F.concat(state["done"], F.array(_item(item["id"], item["size"], taken.cast("double")))).alias("done"),
            (state["owed"] - F.when(taken, item["size"]).otherwise(0)).alias("owed"), left.alias("room"))

    start = F.struct(F.array().cast(f"array<{_ITEM}>").alias("done"),
                     total(lambda item: item["part"] * item["size"]).alias("owed"),
                     total(lambda item: item["size"].cast("double")).alias("room"))
    return F.aggregate(items, start, decide, lambda state: state["done"])


def _gather(rows: DataFrame, *group: str | Column) -> DataFrame:
    """Each group's documents as one array, largest first."""
    items = F.collect_list(_item(F.col("id"), F.col("size"), F.col("part")))
    return rows.groupBy(*group).agg(F.sort_array(items, asc=False).alias("items"))


def plan_mix(
    docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
    weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
) -> DataFrame:
    """``id, size, source_size, target, copies`` for every row of ``docs``."""
    sizes = materialize(docs.select(docs[key].cast("long").alias("id"), docs[source].cast("string").alias("source"),
                                    count_words(docs[text]).alias("size")), "sizes")
    targets = materialize(source_targets(sizes, weights, most), "targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(expected)).withColumn("part", expected - F.floor(expected))
    rows = sizes.alias("s").join(broadcast_if_small(targets).alias("t"), F.expr("s.source <=> t.source")).select(
        "id", "size", "number", "documents", F.when(F.col("size") > 0, F.col("part")).otherwise(0.0).alias("part"))

    fraction = (F.col("part") > 0) & (F.col("part") < 1)
    waits = _draw("reserve", F.col("id")) * F.col("documents") < BLOCK
    decided, reserve, open_ = [rows.where(~fraction)], rows.where(fraction & waits), rows.where(fraction & ~waits)
    largest = targets.agg(F.max("documents")).first()[0] or 0
    while largest > BLOCK:
        blocks = F.ceil(F.col("documents") / BLOCK)
        block = F.pmod(F.xxhash64(F.lit(len(decided)), "id"), blocks)
        settled = materialize(
            _gather(open_, "number", blocks.alias("documents"), block.alias("block"))
            .select("number", "documents", F.inline(_round_block(F.col("items")))), "settled")
        decided.append(settled.where(~fraction))
        open_, largest = settled.where(fraction), -(-largest // BLOCK)
    last = _gather(open_.unionByName(reserve), "number")
    decided.append(last.select("number", F.inline(_finish_source(F.col("items")))))
    result = decided[0].select("number", "size", "id", "part")
    for rows in decided[1:]:
        result = result.union(rows.select("number", "size", "id", "part"))
    return result.join(broadcast_if_small(targets.drop("documents", "part")), "number").select(
        "id", "size", "source_size", "target", (F.col("whole") + F.col("part").cast("int")).alias("copies"))


def take_mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it was chosen."""
    copies = (plan_mix(docs, text, key, source).where("copies > 0").groupBy(F.col("id").alias("_id"))
              .agg(F.max("copies").cast("int").alias("_copies")))
    chosen = docs.join(broadcast_if_small(copies), docs[key].eqNullSafe(F.col("_id")))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[docs[c] for c in docs.columns])
