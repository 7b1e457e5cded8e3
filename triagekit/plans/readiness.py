"""Check instruction examples before a training run and set unfit ones aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import LABELS
from triagekit.operators import prompts, tokens
from triagekit.plans.examples import answer_label, triage_examples
from triagekit.plans.tokens import _TEXT_A, _WORDS
from triagekit.session import fresh_dir, materialize
from triagekit.sources import files


def find_unfit(examples: DataFrame, max_length: int = tokens.MAX_LENGTH) -> DataFrame:
    """``examples`` with the first ``reason`` that speaks against each row, else ``ok``.

    missing_field: a field is NULL.  no_label: the answer states no known label.
    answer_cut: the training text is longer than the trainer reads.  seen_in_train: a
    validation or test row asks what a train row asks.  Questions are compared by
    fingerprint, so no text is shuffled for it.
    """
    asked = F.sha2(F.concat(F.length("instruction").cast("string"), F.lit(":"), "instruction", "input"), 256)
    rows = examples.withColumn("_asked", asked)
    held_out = F.col("split").isin("validation", "test")
    trained = rows.where((F.col("split") == "train") & F.col("_asked").isNotNull()).select(
        "_asked", F.lit(True).alias("_seen")).distinct()
    checked = rows.where(held_out).join(trained, "_asked", "left").unionByName(
        rows.where(~held_out).withColumn("_seen", F.lit(False)))
    reason = (
        F.when(F.isnull("instruction") | F.isnull("input") | F.isnull("output"), "missing_field")
        .when(~F.coalesce(answer_label().isin(*LABELS), F.lit(False)), "no_label")
        .when(tokens.uncut_length(prompts.training_text()) > max_length, "answer_cut")
        .when(F.col("_seen"), "seen_in_train")
        .otherwise("ok"))
    return checked.withColumn("reason", reason).select(*examples.columns, "reason")


def write_checked(examples: DataFrame, out: str) -> DataFrame:
    """Write fit rows as split folders and the others, with their reason, to ``quarantine``."""
    checked = materialize(find_unfit(examples), "checked-examples")
    files.write_splits(checked.where("reason = 'ok'"), out)
    checked.where("reason <> 'ok'").write.mode("overwrite").json(f"{out.rstrip('/')}/quarantine")
    return checked


def training_readiness_check(spark: SparkSession, root: str) -> DataFrame:
    """Every example row with its reason; the folders are written on the way."""
    checked = write_checked(triage_examples(spark, root), fresh_dir(spark, "ready-examples"))
    return checked.select("example_id", "split", "reason")


# Reference SQL (DuckDB): the first reason that applies to each example row.
TRAINING_READINESS_CHECK_SQL = f"""
SELECT example_id, split, CASE
  WHEN instruction IS NULL OR input IS NULL OR output IS NULL THEN 'missing_field'
  WHEN strpos(output, 'Classification: ') = 0
    OR split_part(substr(output, strpos(output, 'Classification: ') + 16), chr(10), 1)
       NOT IN ('benign', 'suspicious', 'malicious') THEN 'no_label'
  WHEN 1 + len({_WORDS.format(t=_TEXT_A)}) > 1024 THEN 'answer_cut'
  WHEN split IN ('validation', 'test') AND (instruction, input) IN (
    SELECT (instruction, input) FROM triage_examples WHERE split = 'train' AND instruction IS NOT NULL AND input IS NOT NULL)
  THEN 'seen_in_train' ELSE 'ok' END AS reason
FROM triage_examples
"""
