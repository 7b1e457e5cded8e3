"""JSONL split folders and CSV report folders: the job's file formats.

Writers replace their target folder whole (Spark's overwrite mode) so a rerun
never mixes rows of two runs.  Readers read only committed part files: a folder
without Spark's ``_SUCCESS`` marker is an unfinished write and is refused, and
in-progress ``_temporary`` files are never data.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from triagekit.functions import fs
from triagekit.functions.presets import EVAL_FILES, SPLIT_NAMES, TRAIN_FILES

EXAMPLE_FIELDS: tuple[str, ...] = ("instruction", "input", "output")
EXAMPLE_SCHEMA = StructType([StructField(f, StringType()) for f in EXAMPLE_FIELDS])


def write_splits(
    df: DataFrame,
    out: str,
    train_files: int = TRAIN_FILES,
    eval_files: int = EVAL_FILES,
    fields: Sequence[str] = EXAMPLE_FIELDS,
    split: str = "split",
    names: Sequence[str] = SPLIT_NAMES,
) -> dict[str, str]:
    """Write each split as a JSONL folder ``out/<split>/`` holding only ``fields``.

    ``repartition`` (not ``coalesce``) sets the file count, so the bound holds
    exactly whatever the input partitioning; at most ``train_files`` for train and
    ``eval_files`` for every other split.  Returns split -> folder.
    """
    paths = {}
    for name in names:
        files = train_files if name == "train" else eval_files
        path = f"{out.rstrip('/')}/{name}"
        (
            df.where(F.col(split) == name)
            .select(*fields)
            .repartition(files)
            .write.mode("overwrite")
            .json(path)
        )
        paths[name] = path
    return paths


def require_committed(spark: SparkSession, path: str) -> None:
    """Fail unless ``path`` is a finished Spark output folder.

    A finished folder may hold no part files: an empty split is still a split.
    """
    if "_SUCCESS" not in fs.list_names(spark, path):
        raise FileNotFoundError(f"{path} is not a finished output folder (no _SUCCESS marker)")


def read_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    schema: StructType = EXAMPLE_SCHEMA,
    split: str = "split",
    finished: bool = True,
) -> DataFrame:
    """Load JSONL examples, a file or a folder per split, as one frame with a ``split`` column.

    A single file is read as it is.  A folder must carry the marker of a finished
    write, since a stopped one can leave part files behind; ``finished=False`` also
    takes folders without it, such as copies.  A missing path is an error, and so is a
    line that isn't a JSON object.
    """
    frames = []
    for name, path in paths.items():
        if finished and not fs.is_file(spark, path):
            require_committed(spark, path)
        line = F.col("value")
        parsed = F.when(line.rlike(r"(?s)^\s*\{.*\}\s*$"), F.from_json(line, schema, {"mode": "FAILFAST"})).otherwise(
            F.raise_error(F.concat(F.lit(f"not a JSON object in {path}: "), F.substring(line, 1, 100))))
        # The test for NULL makes every action parse every line, also a plain count.
        frame = spark.read.option("lineSep", "\n").text(path).select(parsed.alias("example")).where("example IS NOT NULL")
        frames.append(frame.select(F.lit(name).alias(split), "example.*"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_report(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write a small report as a CSV folder with a header line in every part file.

    Padding, empty texts and NULLs come back from ``read_report`` as they were."""
    if partitions:
        df = df.repartition(partitions)
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report folder whose part files each start with a header line.

    A folder with no part files is an error, not an empty report.  The parser marks a
    NULL by a text that is drawn anew for each reading, so no stored text is taken for one.
    """
    if not fs.data_files(spark, path):
        raise FileNotFoundError(f"no part files in report folder {path}")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("emptyValue", "")
        .option("nullValue", uuid.uuid4().hex)
        .option("pathGlobFilter", "part-*")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_preview(df: DataFrame, path: str) -> str:
    """Write a handful of examples as a single JSONL file."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path
