"""Score triage models' answers on the held-out test split.

Answers come as a table ``example_id, model, answer``.  Each answer's label is compared
with that of the example's reference answer, per model and label.

``score_answers_on_test`` scores a one-feature baseline instead when it gets no answers:
the suspicion score printed in each event's input, assigned to the label whose train
median is nearest.  That is the bar a trained model has to clear, and it shows how much
the rendered score leaks the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import LABELS
from triagekit.operators import scoring
from triagekit.plans.examples import triage_examples
from triagekit.plans.tables import read_table


def _score(col: str = "input") -> Column:
    return scoring.answer_field(col, "Suspicion score").try_cast("double")


def fit_median_baseline(examples: DataFrame) -> dict:
    """Median suspicion score per label over the train split: at most one number per label."""
    train = examples.where(F.col("split") == "train").select(
        scoring.answer_field("output", "Classification").alias("label"), _score().alias("score")
    ).where(F.col("label").isin(list(LABELS)) & F.col("score").isNotNull())
    rows = train.groupBy("label").agg(F.percentile_approx("score", 0.5, 10_000).alias("median")).collect()
    return {r["label"]: float(r["median"]) for r in rows}


def nearest_median_label(score: Column, medians: dict) -> Column:
    """The label whose median is closest to ``score`` (ties to the label first in order)."""
    if not medians:
        return F.lit(None).cast("string")
    labels = [lab for lab in LABELS if lab in medians]
    dist = {lab: F.abs(score - F.lit(medians[lab])) for lab in labels}
    best = F.least(*dist.values()) if len(dist) > 1 else next(iter(dist.values()))
    out = None
    for lab in labels:
        cond = dist[lab] == best
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out


def score_answers_on_test(examples: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Per-label precision and recall of model answers (or the baseline) on the test split."""
    test = examples.where(F.col("split") == "test")
    reference = scoring.answer_field("output", "Classification").alias("reference_label")
    if answers is None:
        medians = fit_median_baseline(examples)
        scored = test.select(reference, nearest_median_label(_score(), medians).alias("predicted_label"))
    else:
        model = answers.select("example_id", scoring.answer_field("answer", "Classification").alias("predicted_label"))
        scored = test.join(model, "example_id", "left").select(reference, "predicted_label")
    return scoring.label_scores(scored)


def stated_label(text: str) -> Column:
    """The known label that a free answer gives after its first ``classification:``, else NULL."""
    found = F.lower(F.regexp_extract(text, r"(?i)classification:[ \t\n\x0B\f\r]*([a-z]*)", 1))
    return F.when(found.isin(*LABELS), found)


def score_models(examples: DataFrame, answers: DataFrame) -> DataFrame:
    """Per model and label: counts, precision, recall and F1 on the labelled test examples.

    Repeated rows count once.  Examples that a model left unanswered count against its
    recall; answers to other examples don't count.
    """
    test = examples.where("split = 'test'").select(
        "example_id", "output", stated_label("output").alias("reference")).where("reference IS NOT NULL").distinct()
    sizes = test.groupBy(F.col("reference").alias("label_binary")).agg(F.count("*").alias("examples"))
    given = answers.select("example_id", "model", "answer").distinct().join(test, "example_id", "left")
    own, known = F.col("label_binary"), F.col("reference").isNotNull()
    right = (F.col("given") == own) & (F.col("reference") == own)
    counts = (
        given.withColumn("given", stated_label("answer"))
        .withColumn("label_binary", F.explode(F.array(*map(F.lit, LABELS))))
        .groupBy("model", "label_binary")
        .agg(F.count_if(known & (F.col("given") == own)).alias("predicted"), F.count_if(right).alias("correct"),
             F.count_if(right & (F.col("answer") == F.col("output"))).alias("verbatim")))
    scored = counts.join(F.broadcast(sizes), "label_binary", "left").withColumn(
        "examples", F.coalesce("examples", F.lit(0).cast("long")))
    return scored.select(
        "model", "label_binary", "examples", "predicted", "correct", "verbatim",
        F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "examples").alias("recall"),
        F.try_divide(2 * F.col("correct"), F.col("predicted") + F.col("examples")).alias("f1"))


def score_triage_model_on_test(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every model in ``model_answers``."""
    return score_models(triage_examples(spark, root), read_table(spark, root, "model_answers"))


_LABEL_SQL = "lower(regexp_extract({t}, '(?i)classification:[ \\t\\n\\x0B\\f\\r]*([a-z]*)', 1))"

# Reference SQL (DuckDB): per model and label, counts over the labelled test examples.
SCORE_TRIAGE_MODEL_ON_TEST_SQL = f"""
WITH l AS (SELECT unnest(['benign', 'suspicious', 'malicious']) AS label_binary),
t AS (SELECT DISTINCT example_id, output, {_LABEL_SQL.format(t='output')} AS r FROM triage_examples WHERE split = 'test'),
a AS (SELECT DISTINCT example_id, model, answer, {_LABEL_SQL.format(t='answer')} AS p FROM model_answers),
c AS (
  SELECT m.model, l.label_binary, (SELECT count(*) FROM t WHERE r = l.label_binary) AS examples,
    (SELECT count(*) FROM a JOIN t USING (example_id) WHERE a.model = m.model AND p = l.label_binary
       AND r IN (SELECT label_binary FROM l)) AS predicted,
    (SELECT count(*) FROM a JOIN t USING (example_id) WHERE a.model = m.model AND p = l.label_binary AND r = p) AS correct,
    (SELECT count(*) FROM a JOIN t USING (example_id) WHERE a.model = m.model AND p = l.label_binary AND r = p
       AND answer = output) AS verbatim
  FROM (SELECT DISTINCT model FROM model_answers) m, l
)
SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(examples, 0) AS recall,
       2 * correct / nullif(predicted + examples, 0) AS f1 FROM c
"""
