"""Typed tables in the session catalog: namespaces, replacement and registration.

A replacement checks the rows first (declared string lengths, NOT NULL
columns) and writes them to a new folder beside the earlier version. Only when
that is complete is the table's entry pointed at it, so a failed check or
write leaves the earlier table as it was. Earlier versions stay on disk.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.operators.validation import LoadError, string_length_violations


def table_ddl(table: str) -> str:
    """Column definitions with the declared VARCHAR(n) lengths."""
    lengths = schemas.STRING_LENGTHS.get(table, {})
    cols = []
    for field in schemas.table_schema(table).fields:
        if field.name in lengths:
            cols.append(f"{field.name} VARCHAR({lengths[field.name]})")
        else:
            cols.append(f"{field.name} {field.dataType.simpleString().upper()}")
    return ", ".join(cols)


def create_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def violations(df: DataFrame, table: str):
    """Rows breaking a declared string length or a NOT NULL column."""
    bad = string_length_violations(df, table)
    for name in schemas.NOT_NULL.get(table, ()):
        bad = bad | F.col(name).isNull()
    return df.where(bad)


def check_rows(df: DataFrame, table: str) -> None:
    """Raise ``LoadError`` when any row does not fit the declared table."""
    if violations(df, table).limit(1).count() > 0:
        raise LoadError(f"rows do not fit the declared {table} table")


def stage_table(spark: SparkSession, df: DataFrame, database: str, table: str) -> str:
    """Write ``df`` as a new version of ``database.table``, not yet visible; return its folder."""
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    path = f"{home}/{table}-{uuid.uuid4().hex[:12]}"
    schemas.conform(df, table).write.parquet(path)
    return path


def swap_table(spark: SparkSession, database: str, table: str, path: str) -> DataFrame:
    """Make ``database.table`` show the version at ``path``; return the table."""
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise LoadError(f"{name} owns its files and would lose them; drop or rename it first")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({table_ddl(table)}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def replace_table(spark: SparkSession, df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace ``database.table`` with ``df`` in the declared types; return the table."""
    rows = schemas.conform(df, table)
    check_rows(rows, table)
    return swap_table(spark, database, table, stage_table(spark, rows, database, table))


def register_partitions(spark: SparkSession, name: str, path: str, ddl: str, column: str,
                        partitions: dict[dt.date, str]) -> None:
    """Register folders of Parquet files as one table partitioned by a date column.

    Safe to repeat: partitions new since the last registration are added.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, {column} DATE) USING parquet "
              f"PARTITIONED BY ({column}) LOCATION '{path}'")
    if partitions:
        added = " ".join(f"PARTITION ({column} = DATE'{day}') LOCATION '{folder}'"
                         for day, folder in partitions.items())
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
    spark.catalog.refreshTable(name)
