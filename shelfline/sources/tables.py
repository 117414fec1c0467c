"""Reading the retail tables from a folder of Parquet tables.

Each table is stored as ``{folder}/retail_{table}.parquet`` (a file or a folder
of part files). Reads are lazy: the queries that use them select only the
columns they need, so Parquet scans prune columns and receive pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas

RETAIL_TABLE_FILES = {
    "sales": "retail_sales",
    "inventory": "retail_inventory",
    "calendar": "retail_calendar",
    "product": "retail_product",
    "store": "retail_store",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder by its stored name (e.g. ``landing_objects``)."""
    return spark.read.parquet(table_path(folder, name))


def read_retail(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the five retail tables, conformed to its declared schema."""
    df = read_table(spark, folder, RETAIL_TABLE_FILES[table])
    return schemas.conform(df, table)


def read_all_retail(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_retail(spark, folder, t) for t in schemas.TABLES}
