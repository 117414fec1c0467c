"""Exporting, publishing and refreshing: the daily jobs of the feed.

Published layout under a root folder::

    {root}/weekly_fact/date=yyyyMMdd/   gzip Parquet, the fact as of that run date
    {root}/calendar/date=yyyyMMdd/      CSV copies of the dimensions
    {root}/store/date=yyyyMMdd/
    {root}/product/date=yyyyMMdd/
    {root}/_alerts/run_date=.../feed_root=.../   missing snapshots of an incomplete feed

Each run date's folders hold all history up to that date, so readers pin one
run date and never sum across them. Writing a run date replaces only its own
folders, so a rerun after a failure gives the same rows and leaves other run
dates as they were.

The fact as of R keeps only weeks whose Saturday inventory row is dated on or
before R, and every sales line of such a week is dated on or before R too. So
the fact as of R is exactly the full fact restricted to weeks ending on or
before R; a backfill computes the fact once and writes each run date as a
filter of it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.operators.weekly import weekly_fact
from shelfline.sources.catalog import register_partitions
from shelfline.sources.csv_files import read_typed_csv, write_csv_snapshot
from shelfline.sources.fact_store import read_fact_table, write_fact_table
from shelfline.sources.fs import child_names, is_complete

DIMENSIONS = ("calendar", "store", "product")
CUT_COLUMNS = {"sales": "trans_dt", "inventory": "cal_dt"}
FACT_TABLE = "weekly_fact"


def stamp(run_date: dt.date) -> str:
    return run_date.strftime("%Y%m%d")


def as_of(df: DataFrame, date_column: str, run_date: dt.date) -> DataFrame:
    """Rows dated on or before the run date; rows without a date are left out."""
    return df.where(F.col(date_column) <= F.lit(run_date).cast("date"))


def cut_tables(tables: dict[str, DataFrame], run_date: dt.date) -> dict[str, DataFrame]:
    """The facts cut at the run date; dimensions whole."""
    return {name: as_of(df, CUT_COLUMNS[name], run_date) if name in CUT_COLUMNS else df
            for name, df in tables.items()}


def partition_path(root: str, name: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/{name}/date={stamp(run_date)}"


def snapshot_export(spark: SparkSession, tables: dict[str, DataFrame], landing_root: str,
                    run_date: dt.date, compression: str = "none") -> DataFrame:
    """Write ``{table}_{yyyyMMdd}.csv`` for the five tables as of the run date.

    Rows written are counted while writing (an observed metric), without a
    second scan. Returns ``table_name`` and ``row_count``.
    """
    counts = []
    for name, df in cut_tables(tables, run_date).items():
        observed = Observation(f"export_{name}")
        rows = schemas.conform(df, name).observe(observed, F.count(F.lit(1)).alias("rows"))
        write_csv_snapshot(rows, f"{landing_root.rstrip('/')}/{name}_{stamp(run_date)}.csv",
                           compression=compression)
        counts.append((name, int(observed.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored_fact(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """The weekly fact, computed once and kept at ``path`` for the run dates taken from it."""
    weekly_fact(tables["sales"], tables["inventory"], tables["calendar"]).write.parquet(path)
    return spark.read.schema(schemas.struct_type(schemas.WEEKLY_FACT_DDL)).parquet(path)


def weekly_fact_as_of(spark: SparkSession, tables: dict[str, DataFrame], run_date: dt.date,
                      checkpoint_path: str) -> DataFrame:
    """The fact as it stood on the run date, proven against the tables cut at that date.

    The full fact's weeks up to the run date are written to ``checkpoint_path``
    and compared with the recomputed rows; any difference is an error.
    """
    full = weekly_fact(tables["sales"], tables["inventory"], tables["calendar"])
    as_of(full, "end_day_of_wk", run_date).write.parquet(checkpoint_path)
    kept = spark.read.parquet(checkpoint_path)
    cut = cut_tables(tables, run_date)
    again = weekly_fact(cut["sales"], cut["inventory"], cut["calendar"])
    both = kept.withColumn("side", F.lit(1)).unionByName(again.withColumn("side", F.lit(-1)))
    odd = both.groupBy(*schemas.WEEKLY_FACT_COLUMNS).agg(F.sum("side").alias("side")).where(
        "side <> 0").first()
    if odd is not None:
        raise RuntimeError(f"the fact as of {run_date} differs from its recomputation at "
                           f"{[odd[k] for k in schemas.WEEKLY_KEY]}")
    return kept.select(F.lit(run_date).alias("run_date"), *schemas.WEEKLY_FACT_COLUMNS)


def write_fact_partition(fact: DataFrame, root: str, run_date: dt.date,
                         num_files: int | None = None) -> str:
    """Write the fact as gzip Parquet to ``date=yyyyMMdd``, replacing that run date only."""
    path = partition_path(root, FACT_TABLE, run_date)
    out = fact.repartition(num_files) if num_files else fact
    out.write.mode("overwrite").option("compression", "gzip").parquet(path)
    return path


def read_published_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every published run date, with ``run_date`` from the folder name."""
    schema = schemas.struct_type(schemas.WEEKLY_FACT_DDL + ", date STRING")
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{FACT_TABLE}")
    return df.select(F.to_date("date", "yyyyMMdd").alias("run_date"),
                     *schemas.WEEKLY_FACT_COLUMNS)


def dimension_publish(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                      run_date: dt.date) -> DataFrame:
    """Publish calendar, store and product unchanged as CSV for the run date.

    Each copy is read back with its declared schema; a failed write fails the run.
    Returns ``table_name`` and ``row_count`` of the copies.
    """
    parts = []
    for name in DIMENSIONS:
        path = partition_path(root, name, run_date)
        write_csv_snapshot(schemas.conform(tables[name], name), path)
        parts.append(read_typed_csv(spark, path, name).groupBy()
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def published_table(root: str) -> str:
    """The catalog name of a published root's fact table: always the same for one root."""
    return "published_weekly_fact_" + hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:10]


def register_published(spark: SparkSession, root: str, table_name: str | None = None) -> str:
    """Register the published facts as one table partitioned by ``run_date``, a date.

    Repeating it adds the run dates published since; none is ever taken away.
    Returns the table's name.
    """
    name = table_name or published_table(root)
    folder = f"{root.rstrip('/')}/{FACT_TABLE}"
    dates = {child.removeprefix("date="): f"{folder}/{child}"
             for child in child_names(spark, folder) if child.startswith("date=")}
    partitions = {dt.datetime.strptime(day, "%Y%m%d").date(): path for day, path in dates.items()}
    register_partitions(spark, name, folder, schemas.WEEKLY_FACT_DDL, "run_date", partitions)
    return name


def verification_query(spark: SparkSession, table_name: str) -> DataFrame:
    """Rows and total sales of every published run date, each partition on its own.

    A run date published without rows reports 0 rows and a null total.
    """
    published = spark.sql(f"SHOW PARTITIONS {table_name}").select(
        F.to_date(F.substring_index("partition", "=", -1)).alias("run_date"))
    per_date = spark.table(table_name).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_sales_amt").alias("total_sales_amt"))
    return (published.join(per_date, "run_date", "left")
            .select("run_date", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
                    F.col("total_sales_amt").cast("decimal(38,2)").alias("total_sales_amt")))


def publish_range(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                  run_dates: list[dt.date], checkpoint_path: str,
                  num_files: int | None = None) -> list[dt.date]:
    """Publish the fact for every run date; finished run dates are kept, not redone.

    The full fact is computed once and written to ``checkpoint_path`` (a new
    folder on shared storage) by week, cutting the lineage; each run date reads
    only its own weeks. Returns the run dates written in this call.
    """
    todo = [d for d in sorted(set(run_dates))
            if not is_complete(spark, partition_path(root, FACT_TABLE, d))]
    if not todo:
        return []
    write_fact_table(weekly_fact(tables["sales"], tables["inventory"], tables["calendar"]),
                     checkpoint_path)
    stored = read_fact_table(spark, checkpoint_path)
    for run_date in todo:
        write_fact_partition(stored.where(F.col("end_day_of_wk") <= F.lit(run_date).cast("date")),
                             root, run_date, num_files)
    return todo
