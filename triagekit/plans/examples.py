"""Table-level jobs over instruction examples as a trainer reads them
(``triage_examples``: example_id, split, instruction, input, output)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.presets import LABELS
from triagekit.operators import profile, prompts, sampling
from triagekit.plans.tables import read_table
from triagekit.session import fresh_dir, materialize
from triagekit.sources import files

# Subset sizes per split: a quick run and a full run.
SUBSET_SIZES: dict[str, tuple[int, ...]] = {"train": (10_000, 50_000), "validation": (1_000, 5_000)}
SUBSETS: dict[str, dict[str, int]] = {
    "small": {"train": 10_000, "validation": 1_000},
    "large": {"train": 50_000, "validation": 5_000},
}


def triage_examples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "triage_examples")


def training_text_layout_a(spark: SparkSession, root: str) -> DataFrame:
    """Instruction, event and answer joined under the training section headers."""
    return triage_examples(spark, root).select("example_id", prompts.training_text().alias("text"))


def inference_prompt_text(spark: SparkSession, root: str) -> DataFrame:
    """Each example as a prompt in layout B and in layout C."""
    return prompts.prompts_in_layouts(triage_examples(spark, root))


def smoke_test_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Layout-C prompts for the held-out test examples."""
    test = triage_examples(spark, root).where(F.col("split") == "test")
    return test.select("example_id", prompts.inference_prompt(event_header=False).alias("prompt"))


def answer_label(output: str = "output"):
    """The label an answer states: text after ``Classification: `` up to the newline."""
    col = F.col(output)
    pos = F.locate("Classification: ", col)
    after = F.expr(f"substr({output}, locate('Classification: ', {output}) + 16)")
    return F.when(pos > 0, F.substring_index(after, "\n", 1))


def labelled_examples(spark: SparkSession, root: str) -> DataFrame:
    return triage_examples(spark, root).withColumn("label_binary", answer_label())


def split_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split and stated label, written as the split_counts CSV report and read back."""
    report = profile.split_counts(labelled_examples(spark, root))
    path = files.write_report(report, fresh_dir(spark, "split_counts"))
    schema = "split string, label_binary string, count bigint"
    return files.read_report(spark, path, schema)


def split_label_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Split counts pivoted to one row per split and a fixed column per label."""
    counts = profile.split_counts(labelled_examples(spark, root))
    return profile.split_label_matrix(counts, LABELS, count_col="count")


def cross_split_duplicate_examples(spark: SparkSession, root: str) -> DataFrame:
    """Identical examples that sit in more than one split."""
    return profile.cross_split_duplicates(triage_examples(spark, root))


def training_subsets(spark: SparkSession, root: str,
                     sizes: Mapping[str, Sequence[int]] = SUBSET_SIZES) -> DataFrame:
    """Exact-size nested keyed-random subsets of each split: ``size, split, example_id``."""
    df = triage_examples(spark, root).select("example_id", "split")
    picked = sampling.subset_splits(df, sizes, key=("example_id",))
    return picked.select("size", "split", "example_id")


def write_training_subsets(df: DataFrame, out: str,
                           subsets: Mapping[str, Mapping[str, int]] = SUBSETS) -> DataFrame:
    """Pick the subsets and write each (subset, split) as a JSONL folder of the example fields.

    ``subsets`` gives each subset's name the size of each of its splits.  A smaller
    subset lies inside every larger one of the same split.

    Returns the chosen rows as ``subset, split, example_id, instruction, input, output``.
    """
    wanted = [(split, size, name) for name, sizes in subsets.items() for split, size in sizes.items()]
    sizes = {split: sorted({n for s, n, _ in wanted if s == split}) for split, _, _ in wanted}
    picked = sampling.subset_splits(df, sizes, key=("example_id",))
    spark = df.sparkSession
    name_frame = spark.createDataFrame(wanted, "_s string, size int, subset string")
    named = picked.join(F.broadcast(name_frame), (picked["split"] == name_frame["_s"]) & (picked["size"] == name_frame["size"]))
    chosen = named.select("subset", "split", "example_id", "instruction", "input", "output")
    chosen = materialize(chosen, "training-subsets")
    for split, _size, name in wanted:
        part = chosen.where((F.col("subset") == name) & (F.col("split") == split))
        part.select(*files.EXAMPLE_FIELDS).write.mode("overwrite").json(f"{out.rstrip('/')}/{name}/{split}")
    return chosen


def training_subset_files(spark: SparkSession, root: str) -> DataFrame:
    """The fixed-size training subsets, written as JSONL folders per subset and split."""
    return write_training_subsets(triage_examples(spark, root), fresh_dir(spark, "training_subsets"))


def write_split_files(spark: SparkSession, root: str) -> DataFrame:
    """Examples written as bounded JSONL split folders, then read back by split."""
    out = fresh_dir(spark, "splits")
    paths = files.write_splits(triage_examples(spark, root), out)
    return files.read_splits(spark, paths)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_NL = "chr(10)"
_LAYOUT_A = (f"'### Instruction:' || {_NL} || instruction || {_NL} || {_NL} || '### Cybersecurity Event:' || {_NL}"
             f" || input || {_NL} || {_NL} || '### Response:' || {_NL} || output")
_LAYOUT_B = (f"'### Instruction:' || {_NL} || instruction || {_NL} || {_NL} || '### Cybersecurity Event:' || {_NL}"
             f" || input || {_NL} || {_NL} || '### Response:' || {_NL}")
_LAYOUT_C = (f"'### Instruction:' || {_NL} || instruction || {_NL} || {_NL}"
             f" || input || {_NL} || {_NL} || '### Response:' || {_NL}")

# Layout-A training text of every example.
TRAINING_TEXT_LAYOUT_A_SQL = f"SELECT example_id, {_LAYOUT_A} AS text FROM triage_examples"

# Prompts in layouts B and C.
INFERENCE_PROMPT_TEXT_SQL = f"""
SELECT example_id, 'B' AS layout, {_LAYOUT_B} AS prompt FROM triage_examples
UNION ALL
SELECT example_id, 'C' AS layout, {_LAYOUT_C} AS prompt FROM triage_examples
"""

# Layout-C prompts of the test split.
SMOKE_TEST_PROMPTS_SQL = f"SELECT example_id, {_LAYOUT_C} AS prompt FROM triage_examples WHERE split = 'test'"

# The label an answer states.
_ANSWER_LABEL = (
    "CASE WHEN strpos(output, 'Classification: ') > 0 THEN "
    "split_part(substr(output, strpos(output, 'Classification: ') + 16), chr(10), 1) END"
)

# Rows per split and stated label.
SPLIT_LABEL_COUNTS_SQL = f"""
SELECT split, {_ANSWER_LABEL} AS label_binary, count(*) AS count FROM triage_examples GROUP BY 1, 2
"""

# Split counts pivoted to the three label columns.
SPLIT_LABEL_MATRIX_SQL = f"""
SELECT split,
       count(*) FILTER (WHERE lab = 'benign') AS benign,
       count(*) FILTER (WHERE lab = 'suspicious') AS suspicious,
       count(*) FILTER (WHERE lab = 'malicious') AS malicious
FROM (SELECT split, {_ANSWER_LABEL} AS lab FROM triage_examples) GROUP BY split
"""

# Identical examples found in at least two splits.
CROSS_SPLIT_DUPLICATE_EXAMPLES_SQL = """
SELECT instruction, input, output, list_sort(list_distinct(list(split))) AS splits, count(*) AS rows
FROM triage_examples GROUP BY instruction, input, output
HAVING count(DISTINCT split) >= 2
"""

_U_SUBSET = "(('0x' || substr(md5('subset:11:' || CAST(example_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"

# Nested keyed subsets: rank within split, kept for every size at least the rank.
TRAINING_SUBSETS_SQL = f"""
WITH r AS (
  SELECT split, example_id, row_number() OVER (PARTITION BY split ORDER BY {_U_SUBSET}, example_id) AS rk
  FROM triage_examples WHERE split IN ('train', 'validation')
), sizes AS (
  SELECT * FROM (VALUES ('train', 10000), ('train', 50000), ('validation', 1000), ('validation', 5000)) AS t(split, size)
)
SELECT CAST(sizes.size AS INTEGER) AS size, r.split, r.example_id
FROM r JOIN sizes ON sizes.split = r.split AND r.rk <= sizes.size
"""

# The examples as written to, and read back from, the split files.
WRITE_SPLIT_FILES_SQL = "SELECT split, instruction, input, output FROM triage_examples"

# The written subset rows: every (subset, split) pair with its chosen examples.
TRAINING_SUBSET_FILES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY {_U_SUBSET}, example_id) AS rk
  FROM triage_examples WHERE split IN ('train', 'validation')
), names AS (
  SELECT * FROM (VALUES ('train', 10000, 'small'), ('train', 50000, 'large'),
                        ('validation', 1000, 'small'), ('validation', 5000, 'large')) AS t(split, size, subset)
)
SELECT names.subset, r.split, r.example_id, r.instruction, r.input, r.output
FROM r JOIN names ON names.split = r.split AND r.rk <= names.size
"""
