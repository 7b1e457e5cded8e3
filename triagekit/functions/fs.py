"""File-system checks through Hadoop's FileSystem API, so they work on any store
Spark can read (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def data_files(spark: SparkSession, path: str, prefix: str = "part-") -> list[str]:
    """Part files written by Spark inside ``path`` (markers and hidden files excluded)."""
    return [n for n in list_names(spark, path) if n.startswith(prefix)]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and not fs.getFileStatus(hpath).isDirectory()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the calling job wrote itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
