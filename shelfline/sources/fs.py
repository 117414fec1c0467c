"""Small file-system checks through the Hadoop FileSystem API of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as Spark reports the files below it."""
    fs, p = _path(spark, path)
    return fs.makeQualified(p).toString()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside a folder, sorted; none when the folder does not exist."""
    fs, p = _path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")
