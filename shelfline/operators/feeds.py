"""Checks of the daily feed's landing areas.

Every day the export writes five snapshots ``{table}_{yyyyMMdd}.csv`` per
landing root. These operators work on a listing of landed objects
(``object_url``, ``size_bytes``, ``last_modified``) for many roots; one folder
is listed by ``sources.landing``. A snapshot is present
when it has at least one non-empty object, whether it is a single file or a
folder of part files; zero-byte objects and stray names never count.

Grids of roots by run dates or by required tables are generated with
``explode`` over a literal array, never with a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import date_stamp, stamp_to_date
from shelfline.functions.paths import object_root, snapshot_part, snapshot_path
from shelfline.schemas import TABLES

REQUIRED_TABLES = TABLES


def parse_snapshot_paths(listing: DataFrame) -> DataFrame:
    """Objects that belong to a snapshot, with root, table, stamp and snapshot URL."""
    parsed = listing.select(
        "object_url",
        snapshot_part("object_url", 1).alias("feed_root"),
        snapshot_part("object_url", 2).alias("table_name"),
        snapshot_part("object_url", 3).alias("stamp"),
    ).where(F.col("feed_root").isNotNull())
    return parsed.withColumn("snapshot_url",
                             snapshot_path("feed_root", "table_name", "stamp"))


def landing_list(listing: DataFrame, root: str) -> DataFrame:
    """Non-empty objects under ``root`` with their sizes, as the feed check sees them."""
    prefix = root.rstrip("/") + "/"
    return (listing.where(F.col("object_url").startswith(prefix) & (F.col("size_bytes") > 0))
            .select(F.col("object_url").alias("path"), F.col("size_bytes").alias("length")))


def present_snapshots(listing: DataFrame) -> DataFrame:
    """One row per present snapshot: root, table, stamp, total size and arrival time."""
    objects = listing.where(F.col("size_bytes") > 0).select(
        snapshot_part("object_url", 1).alias("feed_root"),
        snapshot_part("object_url", 2).alias("table_name"),
        snapshot_part("object_url", 3).alias("stamp"),
        "size_bytes", "last_modified",
    ).where(F.col("feed_root").isNotNull())
    return objects.groupBy("feed_root", "table_name", "stamp").agg(
        F.sum("size_bytes").alias("size_bytes"),
        F.max("last_modified").alias("arrived_at"))


def landing_roots(listing: DataFrame) -> DataFrame:
    """Roots holding any object, snapshot or not."""
    return (listing.select(object_root("object_url").alias("feed_root"))
            .where(F.col("feed_root").isNotNull()).distinct())


def _date_array(run_dates: Iterable[dt.date]):
    days = sorted(set(run_dates))
    if days and len(days) == (days[-1] - days[0]).days + 1:  # a range needs no list in the plan
        return F.sequence(F.lit(days[0]), F.lit(days[-1]))
    return F.array(*[F.lit(d).cast("date") for d in days]).cast("array<date>")


def _required_present(listing: DataFrame) -> DataFrame:
    return (present_snapshots(listing)
            .where(F.col("table_name").isin(*REQUIRED_TABLES))
            .select("feed_root", "table_name", "stamp"))


def feed_ready(listing: DataFrame, run_dates: Iterable[dt.date]) -> DataFrame:
    """Per root and run date, whether all five required snapshots are present."""
    grid = (landing_roots(listing)
            .withColumn("run_date", F.explode(_date_array(run_dates)))
            .withColumn("stamp", date_stamp("run_date")))
    counts = (_required_present(listing).groupBy("feed_root", "stamp")
              .agg(F.count(F.lit(1)).alias("present")))
    return (grid.join(counts, ["feed_root", "stamp"], "left")
            .select("feed_root", "run_date",
                    (F.coalesce(F.col("present"), F.lit(0)) == len(REQUIRED_TABLES))
                    .alias("ready")))


def feed_missing(listing: DataFrame, run_dates: Iterable[dt.date]) -> DataFrame:
    """Per root and run date, the required snapshots that are absent or empty."""
    grid = (landing_roots(listing)
            .withColumn("run_date", F.explode(_date_array(run_dates)))
            .withColumn("stamp", date_stamp("run_date"))
            .withColumn("table_name", F.explode(F.array(*[F.lit(t) for t in REQUIRED_TABLES]))))
    return (grid.join(_required_present(listing), ["feed_root", "table_name", "stamp"],
                      "left_anti")
            .select("feed_root", "run_date", "table_name"))


def feed_manifest(listing: DataFrame, run_date: dt.date) -> DataFrame:
    """Per root and required table, the present snapshot with the newest stamp up to the run date."""
    eligible = (_required_present(listing)
                .where(stamp_to_date(F.col("stamp")) <= F.lit(run_date).cast("date")))
    return (eligible.groupBy("feed_root", "table_name").agg(F.max("stamp").alias("stamp"))
            .withColumn("path", snapshot_path("feed_root", "table_name", "stamp")))


def manifest_json(manifest: DataFrame) -> DataFrame:
    """Each root's manifest as compact JSON ``{"conf":{table:path,...}}``, tables ascending.

    A root has at most one entry per required table, so each collected list is tiny.
    """
    entries = F.array_sort(F.collect_list(F.struct("table_name", "path")))
    return (manifest.groupBy("feed_root")
            .agg(F.to_json(F.struct(F.map_from_entries(entries).alias("conf"))).alias("manifest")))


def feed_gate(listing: DataFrame, run_date: dt.date) -> DataFrame:
    """Per root: ready, the sorted missing tables, and the launch manifest (null if none)."""
    missing = (feed_missing(listing, [run_date])
               .groupBy("feed_root")
               .agg(F.array_sort(F.collect_list("table_name")).alias("missing")))
    manifests = manifest_json(feed_manifest(listing, run_date))
    return (landing_roots(listing)
            .join(missing, "feed_root", "left")
            .join(manifests, "feed_root", "left")
            .select("feed_root",
                    F.col("missing").isNull().alias("ready"),
                    F.coalesce(F.col("missing"), F.array().cast("array<string>")).alias("missing"),
                    "manifest"))


def snapshot_shrinkage(listing: DataFrame) -> DataFrame:
    """Present snapshots smaller than the previous present snapshot of the same root and table.

    The window holds one row per snapshot of a series, so its partitions stay small.
    """
    series = Window.partitionBy("feed_root", "table_name").orderBy("stamp")
    sized = (present_snapshots(listing)
             .withColumn("prev_stamp", F.lag("stamp").over(series))
             .withColumn("prev_size_bytes", F.lag("size_bytes").over(series)))
    return (sized.where(F.col("size_bytes") < F.col("prev_size_bytes"))
            .select("feed_root", "table_name", "stamp", "size_bytes", "prev_stamp",
                    "prev_size_bytes"))


def feed_arrivals(listing: DataFrame) -> DataFrame:
    """Per root and stamp with all five tables present: first and last arrival."""
    arrivals = (present_snapshots(listing)
                .where(F.col("table_name").isin(*REQUIRED_TABLES))
                .groupBy("feed_root", "stamp")
                .agg(F.count(F.lit(1)).alias("tables"),
                     F.min("arrived_at").alias("first_at"),
                     F.max("arrived_at").alias("complete_at")))
    return (arrivals.where(F.col("tables") == len(REQUIRED_TABLES))
            .select("feed_root", "stamp", "first_at", "complete_at"))
