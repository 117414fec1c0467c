"""Cutting long jobs into written steps on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfline.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write a step's rows under the shared folder and return them as read back.

    Later steps then survive a lost executor without running this one again.
    The step's own shuffle files are of no more use and are freed at once, so a
    job of several steps needs the disk of its largest step, not of their sum.
    """
    spark = frame.sparkSession
    path = work_dir(spark, label)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
