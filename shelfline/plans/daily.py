"""The daily job: from a landing folder of CSV snapshots to the published table.

For one run date the job lists the landing folder, checks that all five
snapshots arrived, reads them with their declared schemas, computes the weekly
fact as of that date and publishes it, with the dimensions beside it. An
incomplete feed publishes nothing and leaves an alert naming what is missing.
Every output belongs to its run date and replaces only itself, so a date can be
run again at any time, also after a stop half way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import feeds
from shelfline.operators.weekly import weekly_fact
from shelfline.plans import publish
from shelfline.sources import landing
from shelfline.sources.csv_files import read_typed_csv

OUTCOMES = "run_date DATE, ready BOOLEAN, missing ARRAY<STRING>"


def record_alerts(checked: DataFrame, root: str) -> None:
    """Write what each check (feed_root, run_date, missing) found absent under ``_alerts``.

    Each landing root and run date has a folder of its own, replaced by every
    later check. A complete feed leaves a row without a table there, so a
    snapshot that lands late takes its alert back.
    """
    (checked.select(F.explode_outer("missing").alias("table_name"), "run_date", "feed_root")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "feed_root").parquet(f"{root.rstrip('/')}/_alerts"))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The snapshots missing at the latest check of each landing root and run date."""
    return (spark.read.schema("table_name STRING, run_date DATE, feed_root STRING")
            .parquet(f"{root.rstrip('/')}/_alerts").where(F.col("table_name").isNotNull()))


def gate(listing: DataFrame, run_date: dt.date, root: str) -> DataFrame:
    """Check every landing root of a listing and pass on the result.

    Roots that are not ready leave alerts; the manifests of ready roots are
    written to ``launches/date=yyyyMMdd`` for the jobs that load them. Returns
    the check's rows.
    """
    checked = feeds.feed_gate(listing, run_date)
    record_alerts(checked.withColumn("run_date", F.lit(run_date)), root)
    (checked.where("ready").select("feed_root", "manifest")
     .write.mode("overwrite").json(publish.partition_path(root, "launches", run_date)))
    return checked


def publish_snapshots(spark: SparkSession, manifest: dict[str, str], run_date: dt.date,
                      publish_root: str) -> None:
    """Read the snapshots a manifest names (table -> path) and publish the run date."""
    tables = {table: read_typed_csv(spark, path, table) for table, path in manifest.items()}
    cut = publish.cut_tables(tables, run_date)
    fact = weekly_fact(cut["sales"], cut["inventory"], cut["calendar"])
    publish.dimension_publish(spark, tables, publish_root, run_date).collect()
    publish.write_fact_partition(fact, publish_root, run_date)


def refresh(spark: SparkSession, landing_folder: str, run_dates: list[dt.date],
            publish_root: str, table_name: str | None = None) -> DataFrame:
    """Run the daily job for each run date and report what the published table holds.

    One row per run date: whether its feed was ready, the missing tables
    (ascending), and the published rows and sales (0 and null without rows).
    """
    snapshots = landing.landed_snapshots(spark, landing_folder)
    outcomes = []
    for run_date in sorted(set(run_dates)):
        manifest = landing.manifest(snapshots, landing_folder, run_date)
        missing = sorted(set(feeds.REQUIRED_TABLES) - set(manifest))
        if not missing:
            publish_snapshots(spark, manifest, run_date, publish_root)
        record_alerts(spark.createDataFrame(
            [(landing_folder, run_date, missing)],
            "feed_root STRING, run_date DATE, missing ARRAY<STRING>"), publish_root)
        outcomes.append((run_date, not missing, missing))
    name = publish.register_published(spark, publish_root, table_name)
    published = publish.verification_query(spark, name)
    return (spark.createDataFrame(outcomes, OUTCOMES).join(published, "run_date", "left")
            .select("run_date", "ready", "missing",
                    F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
                    "total_sales_amt"))
