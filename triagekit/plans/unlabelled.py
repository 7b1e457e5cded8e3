"""Triage of events that analysts left without a known label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.draws import keyed_uniform
from triagekit.functions.presets import KEY_COL, LABEL_COL, LABELS
from triagekit.operators import bayes, clean, render
from triagekit.plans.events import label_answers, soc_events
from triagekit.session import fresh_dir, materialize
from triagekit.sources import files

HELD_BACK = 0.1
HELD_BACK_SALT = "held-back:5"

# What the classifier looks at.  Scores count in steps; addresses, ports and message texts
# have too many values to say something about new events.
EVENT_FACTS: dict[str, str] = {
    "message_type": "message_type",
    "vendor_name": "vendor_name",
    "action": "lower(action)",
    "severity": "severity",
    "suspicion_step": "floor(suspicion_score / 4)",
    "confidence_step": "floor(label_confidence * 10)",
    "lifecycle_stage": "lifecycle_stage",
    "rules": "size(split(matched_rules, ','))",
}


def triage_events(events: DataFrame, answers: DataFrame, reports: str) -> DataFrame:
    """``event_id, label_binary, predicted, output`` for every event without a known label
    and for a tenth of the labelled ones, which are held back from learning.

    The share of held-back events predicted right is written per label to
    ``reports/held_back_accuracy``.  Copies of an event count once."""
    usable = clean.require_text(clean.normalize_label(clean.conform_schema(events)))
    known = F.when(F.col(LABEL_COL).isin(list(LABELS)), F.col(LABEL_COL)).alias(LABEL_COL)
    facts = materialize(
        usable.select(KEY_COL, known, *[F.expr(fact).alias(name) for name, fact in EVENT_FACTS.items()])
        .dropDuplicates([KEY_COL]), "event-facts")
    labelled, held_back = F.col(LABEL_COL).isNotNull(), keyed_uniform(HELD_BACK_SALT, KEY_COL) < HELD_BACK
    model = bayes.learn_values(facts.where(labelled & ~held_back), list(EVENT_FACTS), LABEL_COL, LABELS)
    found = bayes.predict_label(facts.where(~labelled | held_back), model).select(KEY_COL, LABEL_COL, "predicted")

    right = F.count_if(F.col("predicted") == F.col(LABEL_COL))
    report = found.where(labelled).groupBy(LABEL_COL).agg(
        F.count("*").alias("events"), right.alias("predicted_right"), (right / F.count("*")).alias("share"))
    files.write_report(report.orderBy(LABEL_COL).coalesce(1), f"{reports}/held_back_accuracy")
    return render.label_response(found, answers, label="predicted").select(KEY_COL, LABEL_COL, "predicted", "output")


def triage_unlabelled_events(spark: SparkSession, root: str) -> DataFrame:
    """Predicted triage of the collector's events that have no known label."""
    return triage_events(soc_events(spark, root), label_answers(spark, root), fresh_dir(spark, "triage-reports"))
