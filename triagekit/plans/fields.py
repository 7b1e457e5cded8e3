"""What the columns of an event say about its label: rule combinations and single fields."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import EVENT_CAPTIONS, KEY_COL, LABEL_COL, LABELS
from triagekit.plans.events import CLEAN_SQL, clean_soc_events
from triagekit.session import materialize

ONE_IN = 10_000


def _each_event_once(rows: DataFrame) -> DataFrame:
    """One row per event of ``rows``, whose copies are equal.

    Copies are first dropped in parts of even, bounded size, so no task has to sort a whole
    input file's rows, and an event with very many copies doesn't fill one task."""
    return rows.hint("rebalance").dropDuplicates([KEY_COL])


def rule_sets(events: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Rules that fire together: ``rules, label_binary, events, lift`` per set and label.

    Events are first summed up by their whole combination of rules.  Sets then grow by one
    rule at a time, and only those that are frequent enough grow on: a set is never more
    frequent than its parts.  A set counts from two events and one in ``one_in`` events."""
    names = F.array_sort(F.array_distinct(F.filter(F.split(F.coalesce("matched_rules", F.lit("")), ","), lambda name: name != "")))
    combinations = materialize(
        _each_event_once(events.select(KEY_COL, LABEL_COL, names.alias("all")))
        .groupBy("all").agg(*[F.count_if(F.col(LABEL_COL) == name).alias(name) for name in LABELS]), "rule-combinations")
    totals = combinations.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in LABELS]).first().asDict()
    every = sum(totals.values())
    count = reduce(lambda a, b: a + b, map(F.col, LABELS))

    def longer(sets: DataFrame) -> DataFrame:
        """Each set with one more of its combination's rules, of those that come later."""
        return sets.select("all", *LABELS, "rules", "last", F.posexplode("all").alias("place", "name")).where("place > last").select(
            "all", *LABELS, F.concat("rules", F.array("name")).alias("rules"), F.col("place").alias("last"))

    single = longer(combinations.where(F.size("all") > 1).select("all", *LABELS, F.array().cast("array<string>").alias("rules"), F.lit(-1).alias("last")))
    grown, found = materialize(longer(single), "rule-sets"), []
    while True:
        frequent = materialize(
            grown.groupBy("rules").agg(*[F.sum(name).alias(name) for name in LABELS])
            .where((count >= 2) & (count * one_in >= every)), "frequent-rule-sets")
        found.append(frequent)
        if frequent.isEmpty():
            break
        grown = materialize(longer(grown.join(frequent.select("rules"), "rules", "left_semi")), "rule-sets")
    shares = F.create_map(*[F.lit(x) for name in LABELS for x in (name, totals[name] / every if every else 0.0)])
    per_label = F.array(*[F.struct(F.lit(name).alias(LABEL_COL), F.col(name).alias("events")) for name in LABELS])
    rows = reduce(DataFrame.union, found).select("rules", count.alias("with_set"), F.inline(per_label)).where("events > 0")
    return rows.select("rules", LABEL_COL, "events", (F.col("events") / F.col("with_set") / shares[F.col(LABEL_COL)]).alias("lift"))


def label_information(events: DataFrame, fields: tuple[str, ...] = tuple(name for _, name in EVENT_CAPTIONS)) -> DataFrame:
    """Bits that each field's value gives away about the label: ``field, distinct_values, bits, by_chance``.

    Values are compared by the digest of the text that an example shows; NULL is a value of
    its own.  ``by_chance`` is about what an unrelated field with few values would show."""
    shown = F.array(*[F.unhex(F.md5(F.col(name).cast("string"))) for name in fields])
    counts = materialize(
        _each_event_once(events.select(KEY_COL, LABEL_COL, shown.alias("shown")))
        .select(LABEL_COL, F.posexplode("shown").alias("place", "value")).groupBy("place", "value").agg(*[F.count_if(F.col(LABEL_COL) == name).alias(name) for name in LABELS]), "field-values")
    totals = counts.where("place = 0").agg(*[F.sum(name).alias(name) for name in LABELS]).first().asDict()
    totals = {name: n for name, n in totals.items() if n}
    every = sum(totals.values())
    names = counts.sparkSession.createDataFrame([(name,) for name in fields], "field string")
    if not every:
        return names.select("field", F.lit(0).cast("long").alias("distinct_values"), *[F.lit(None).cast("double").alias(c) for c in ("bits", "by_chance")])
    with_value = reduce(lambda a, b: a + b, map(F.col, LABELS))
    terms = [F.when(F.col(name) > 0, F.col(name) / every * F.log2(F.col(name) * F.lit(every) / (with_value * F.lit(n)))).otherwise(0.0)
             for name, n in totals.items()]
    field = F.array(*map(F.lit, fields))[F.col("place")]
    found = counts.groupBy(field.alias("field")).agg(F.count("*").alias("distinct_values"), F.sum(reduce(lambda a, b: a + b, terms)).alias("bits"))
    by_chance = (F.col("distinct_values") - 1) * (len(totals) - 1) / (2 * every * math.log(2))
    return found.select("field", "distinct_values", F.greatest("bits", F.lit(0.0)).alias("bits"), by_chance.alias("by_chance"))


def rule_sets_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Detection rules that fire together, and the label that each combination points to."""
    return rule_sets(clean_soc_events(spark, root))


def label_information_by_field(spark: SparkSession, root: str) -> DataFrame:
    """How much each field shown in an example's input gives the label away."""
    return label_information(clean_soc_events(spark, root))


# Reference SQL (DuckDB): pairs and triples by comparing every event's rules; events have at most three.
RULE_SETS_BY_LABEL_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, label_binary, matched_rules FROM ({CLEAN_SQL})),
r AS (SELECT DISTINCT event_id, label_binary, unnest(string_split(matched_rules, ',')) AS rule FROM e),
s AS (
  SELECT a.event_id, a.label_binary, [a.rule, b.rule] AS rules FROM r a JOIN r b USING (event_id) WHERE a.rule < b.rule AND a.rule <> ''
  UNION ALL
  SELECT a.event_id, a.label_binary, [a.rule, b.rule, c.rule] FROM r a JOIN r b USING (event_id) JOIN r c USING (event_id)
  WHERE a.rule < b.rule AND b.rule < c.rule AND a.rule <> ''
), n AS (SELECT rules, label_binary, count(*) AS events, sum(count(*)) OVER (PARTITION BY rules) AS with_set FROM s GROUP BY rules, label_binary),
t AS (SELECT label_binary, count(*) AS of_label, sum(count(*)) OVER () AS every FROM e GROUP BY label_binary)
SELECT rules, label_binary, events, (events / with_set) / (of_label / every) AS lift
FROM n JOIN t USING (label_binary) WHERE with_set >= 2 AND with_set * {ONE_IN} >= every
"""


def _field_sql(name: str) -> str:
    return f"SELECT event_id, label_binary AS l, '{name}' AS field, CAST(\"{name}\" AS VARCHAR) AS v FROM e"


# Reference SQL: the mutual information of every rendered field and the label.
LABEL_INFORMATION_BY_FIELD_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({CLEAN_SQL})), x AS ({" UNION ALL ".join(_field_sql(name) for _, name in EVENT_CAPTIONS)}),
vl AS (SELECT field, v, l, count(*) AS n FROM x GROUP BY ALL),
v AS (SELECT *, sum(n) OVER (PARTITION BY field, v) AS nv, sum(n) OVER (PARTITION BY field, l) AS nl, sum(n) OVER (PARTITION BY field) AS every FROM vl)
SELECT field, count(DISTINCT coalesce('v' || v, 'null')) AS distinct_values, greatest(sum(n / every * log2(n * every / (nv * nl))), 0.0) AS bits,
       (count(DISTINCT coalesce('v' || v, 'null')) - 1) * (count(DISTINCT l) - 1) / (2 * max(every) * ln(2)) AS by_chance
FROM v GROUP BY field
"""
