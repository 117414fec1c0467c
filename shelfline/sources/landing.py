"""Listing a landing folder: which snapshots have arrived in it.

A snapshot ``{table}_{yyyyMMdd}.csv`` is a file, or a folder of part files,
directly inside the landing folder. Files deeper down, empty files and other
names never count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.schemas import TABLES
from shelfline.sources.fs import exists, qualified

RELATIVE_SNAPSHOT = r"^([a-z_]+)_([0-9]{8})\.csv(/[^/]+)?$"
SNAPSHOTS = "table_name STRING, stamp STRING, size_bytes BIGINT, arrived_at TIMESTAMP"


def landed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty snapshot of a folder: table, stamp, size and arrival time.

    Only names, sizes and times are read, never the files' content.
    """
    if not exists(spark, folder):
        return spark.createDataFrame([], SNAPSHOTS)
    root = qualified(spark, folder).rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .where((F.col("length") > 0) & F.col("path").startswith(root))
             .select(F.substring("path", len(root) + 1, 2**31 - 1).alias("name"),
                     "length", "modificationTime"))
    return (files.where(F.col("name").rlike(RELATIVE_SNAPSHOT))
            .groupBy(F.regexp_extract("name", RELATIVE_SNAPSHOT, 1).alias("table_name"),
                     F.regexp_extract("name", RELATIVE_SNAPSHOT, 2).alias("stamp"))
            .agg(F.sum("length").alias("size_bytes"),
                 F.max("modificationTime").alias("arrived_at")))


def manifest(snapshots: DataFrame, folder: str, run_date: dt.date) -> dict[str, str]:
    """Path per required table that landed for the run date: at most one entry a table."""
    stamp = run_date.strftime("%Y%m%d")
    landed = (snapshots.where((F.col("stamp") == stamp) & F.col("table_name").isin(*TABLES))
              .select("table_name").collect())
    return {r["table_name"]: f"{folder.rstrip('/')}/{r['table_name']}_{stamp}.csv"
            for r in landed}
