"""The same operators run on other labelled text: documents and their quality labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import SPLIT_NAMES, TARGET_PER_CLASS
from triagekit.functions.text import code_points
from triagekit.operators import profile, sampling
from triagekit.plans.tables import read_table


def document_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins of document length in code points (NULL text left out)."""
    docs = read_table(spark, root, "documents").select(code_points("text").alias("x"))
    return profile.length_histogram(docs, "x")


def cap_documents_per_language(spark: SparkSession, root: str, n: int = TARGET_PER_CLASS) -> DataFrame:
    """At most n keyed-random documents per language; NULL language is its own class."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang")
    return sampling.cap_per_class(docs, n, label="lang", key=("doc_id",))


def quality_label_split_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Quality labels split by keyed draw on doc_id, counted per split and class."""
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    split = sampling.assign_split(labels, key=("doc_id",))
    cls = F.when(F.col("quality") == 0, "q0").when(F.col("quality") == 1, "q1").otherwise("other")
    return profile.split_label_matrix(
        split.withColumn("_cls", cls), ("q0", "q1", "other"), label="_cls", splits=SPLIT_NAMES
    )


def _histogram_sql():
    from triagekit.plans.events import histogram_sql

    return histogram_sql("SELECT length(text) AS x FROM documents", "x")


# Reference SQL (DuckDB): fifty bins of document length.
DOCUMENT_LENGTH_HISTOGRAM_SQL = _histogram_sql()

_U_DOC = "(('0x' || substr(md5('{salt}:' || CAST(doc_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"

# Reference SQL: at most 50000 keyed-random documents per language.
CAP_DOCUMENTS_PER_LANGUAGE_SQL = f"""
SELECT doc_id, lang FROM (
  SELECT doc_id, lang, row_number() OVER (PARTITION BY lang ORDER BY {_U_DOC.format(salt='cap:42')}, doc_id) AS rk
  FROM documents
) WHERE rk <= 50000
"""

# Reference SQL: quality classes per keyed split.
QUALITY_LABEL_SPLIT_MATRIX_SQL = f"""
WITH s AS (
  SELECT quality, CASE WHEN {_U_DOC.format(salt='split:123')} < 0.90 THEN 'train'
                       WHEN {_U_DOC.format(salt='split:123')} < 0.95 THEN 'validation' ELSE 'test' END AS split
  FROM labels
)
SELECT sp.split,
       count(s.split) FILTER (WHERE s.quality = 0) AS q0,
       count(s.split) FILTER (WHERE s.quality = 1) AS q1,
       count(s.split) FILTER (WHERE s.quality IS NULL OR s.quality NOT IN (0, 1)) AS other
FROM (VALUES ('train'), ('validation'), ('test')) AS sp(split) LEFT JOIN s ON s.split = sp.split
GROUP BY sp.split
"""
