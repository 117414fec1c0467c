"""Reports over a folder of retail tables: one function per report.

Each function takes a session and the folder holding the stored tables
(``retail_sales.parquet``, ``landing_objects.parquet`` and so on) and returns a
lazy DataFrame. Parameters that a scheduler would pass (run dates, landing
roots, thresholds) are keyword arguments with defaults; the defaults are
derived from the data where a fixed value would not fit every feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.csv_fields import clean_line, is_blank, split_fields
from shelfline.functions.dates import stamp_to_date
from shelfline.functions.paths import object_root
from shelfline.operators import (audits, demand, documented, feeds, planning, reporting, revisions,
                                 substitutes, triggers, validation, weekly)
from shelfline.operators.validation import table_of_file
from shelfline.plans import baskets, corrections, daily, deltas, forecasts, history, loads, merge, publish
from shelfline.session import work_dir
from shelfline.sources import catalog, csv_files
from shelfline.sources.fact_store import write_fact_table
from shelfline.sources.tables import read_all_retail, read_retail, read_table


def _facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_retail(spark, folder, "sales"), read_retail(spark, folder, "inventory"),
            read_retail(spark, folder, "calendar"))


def weekly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly fact of thirteen sales and stock metrics per week end, product and store."""
    return weekly.weekly_fact(*_facts(spark, folder))


def merged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines matched to their calendar day and same-day stock, with flags."""
    return weekly.merged_lines(*_facts(spark, folder))


def week_end_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Closing and on-order stock per week, product and store from the Saturday row."""
    return weekly.week_end_stock(read_retail(spark, folder, "inventory"),
                                 read_retail(spark, folder, "calendar"))


def weekly_fact_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly fact, also keeping groups without a Saturday inventory row."""
    return weekly.weekly_fact(*_facts(spark, folder), keep_groups_without_stock=True)


def weekly_transaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched sales lines and distinct baskets per week, product and store."""
    return weekly.weekly_transaction_counts(*_facts(spark, folder))


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_retail(spark, folder, "product"), read_retail(spark, folder, "store")


def out_of_stock_day_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Documented in-stock metric: share of a week's days a product was out of stock."""
    return documented.out_of_stock_day_ratio(read_retail(spark, folder, "inventory"),
                                             read_retail(spark, folder, "calendar"))


def net_low_stock_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Documented metric 9: low-stock revenue less the value of stock on hand."""
    return documented.net_low_stock_impact(*_facts(spark, folder))


def fractional_weeks_of_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Documented metric 13: closing stock over units sold, to two places."""
    return documented.fractional_weeks_of_supply(*_facts(spark, folder))


def weekly_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly fact labelled with product, store and calendar attributes."""
    product, store = _dims(spark, folder)
    return reporting.weekly_star_view(weekly_fact(spark, folder), product, store,
                                      read_retail(spark, folder, "calendar"))


def category_week_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales and stock-impact totals per product category."""
    return reporting.category_week_rollup(weekly_fact(spark, folder),
                                          read_retail(spark, folder, "product"))


def market_week_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales and stock-impact totals per store market."""
    return reporting.market_week_rollup(weekly_fact(spark, folder),
                                        read_retail(spark, folder, "store"))


def top_low_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, the ten products with the most revenue sold from low stock."""
    return reporting.top_low_stock_products(weekly_fact(spark, folder), k=10)


def weekly_units_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly units per product."""
    return reporting.weekly_units_quantiles(weekly_fact(spark, folder))


def approx_weekly_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products sold per store and week."""
    return reporting.approx_weekly_distinct_products(read_retail(spark, folder, "sales"))


def dropped_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line the weekly fact leaves out, with the first reason."""
    return audits.dropped_sales_audit(*_facts(spark, folder))


def inventory_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory (day, store, product) keys held by several rows."""
    return audits.inventory_duplicate_keys(read_retail(spark, folder, "inventory"))


def sales_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines that repeat exactly, with their number of copies."""
    return audits.sales_duplicate_lines(read_retail(spark, folder, "sales"))


def inventory_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days inside each store and product's inventory history with no row."""
    return audits.inventory_gap_days(read_retail(spark, folder, "inventory"))


def flag_stock_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows whose out-of-stock flag contradicts the quantity on hand."""
    return audits.flag_stock_mismatch(read_retail(spark, folder, "inventory"))


def stockout_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive out-of-stock days per store and product."""
    return audits.stockout_streaks(read_retail(spark, folder, "inventory"))


def store_week_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold as a share of the units available, per week and store."""
    return planning.store_week_sell_through(*_facts(spark, folder))


def lost_sales_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue lost to stock-outs, per week, product and store."""
    return planning.lost_sales_estimate(read_retail(spark, folder, "sales"),
                                        read_retail(spark, folder, "inventory"))


def stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's change in stock: sold, wasted, received, and missing without explanation."""
    return planning.stock_balance(read_retail(spark, folder, "sales"),
                                  read_retail(spark, folder, "inventory"))


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together in one basket, with their lift."""
    return planning.basket_product_pairs(read_retail(spark, folder, "sales"))


def weekly_demand_forecast(spark: SparkSession, folder: str,
                           root: str | None = None) -> DataFrame:
    """Weekly units forecast for the latest four complete weeks, beside what was sold.

    Forecasts for the four weeks after them are written under ``root``.
    """
    return forecasts.weekly_demand_forecast(spark, *_facts(spark, folder),
                                            root or work_dir(spark, "demand-forecast"))


def substitute_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten likeliest substitutes of each product, to offer when it is out of stock."""
    return substitutes.substitute_products(basket_product_pairs(spark, folder))


def price_response(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each product's weekly units respond to its price."""
    return demand.price_response(weekly_fact(spark, folder))


def demand_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a product's demand at a store moved to a lasting new level."""
    return demand.demand_breaks(weekly_fact(spark, folder))


def basket_cube(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Distinct baskets for every mix of week, market and category, subtotals included.

    The sketches that a new day's sales are added to are written under ``root``.
    """
    path = f"{root or work_dir(spark, 'basket-cube')}/sketches"
    baskets.add_sales(*[read_retail(spark, folder, t) for t in ("sales", "product", "store")],
                      path, "first")
    return baskets.basket_cube(spark, path)


def fact_from_deltas(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The published weekly fact after taking back rows that it counted several times.

    The fact as first published stays under ``root``.
    """
    return corrections.repeats_taken_back(spark, *_facts(spark, folder),
                                          root or work_dir(spark, "corrected-fact"))


def attributes_at_sale(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sales lines with the store and product attributes that held on their day.

    The history of both dimensions, from the landed snapshots, is written under ``root``.
    """
    return history.attributes_at_sale(spark, read_table(spark, folder, "feed_lines"),
                                      read_retail(spark, folder, "sales"),
                                      root or work_dir(spark, "dimension-history"))


def stockout_forecast(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Risk that stock ran out before its delivery, beside what happened, for the latest four weeks.

    The risks of the stock that now awaits a delivery are written under ``root``.
    """
    return forecasts.stockout_forecast(spark, *_facts(spark, folder),
                                       root or work_dir(spark, "stockout-forecast"))


def newest_tenth_threshold(sales: DataFrame) -> int:
    """A trans_id threshold leaving the newest tenth of the basket-id range above it.

    Basket ids grow over time, so lines above it stand for a later batch.
    """
    low, high = sales.agg(F.min("trans_id"), F.max("trans_id")).first()
    if low is None:
        return 0
    return low + (high - low) * 9 // 10


def fact_revisions(spark: SparkSession, folder: str, threshold: int | None = None) -> DataFrame:
    """Weekly fact rows that change or appear when the later batch of lines is added."""
    sales, inventory, calendar = _facts(spark, folder)
    t = newest_tenth_threshold(sales) if threshold is None else threshold
    return revisions.fact_revisions(sales, inventory, calendar, t)


def weekly_fact_merge(spark: SparkSession, folder: str, threshold: int | None = None,
                      table_path: str | None = None) -> DataFrame:
    """Publish the fact of the earlier batch, then upsert the weeks the later batch touches."""
    sales, inventory, calendar = _facts(spark, folder)
    t = newest_tenth_threshold(sales) if threshold is None else threshold
    earlier = sales.where(revisions.earlier_batch(F.col("trans_id"), t))
    later = sales.where(~revisions.earlier_batch(F.col("trans_id"), t))
    run = work_dir(spark, "weekly-fact-merge")
    path = table_path or f"{run}/fact"
    write_fact_table(weekly.weekly_fact(earlier, inventory, calendar), path)
    return merge.merge_sales_batch(spark, path, later, sales, inventory, calendar,
                                   staging_path=f"{run}/staging")


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_objects")


def stamp_range(listing: DataFrame) -> list[dt.date]:
    """Every day from the earliest to the latest valid snapshot stamp of a listing.

    Only the two bounds reach the driver.
    """
    dates = feeds.parse_snapshot_paths(listing).select(stamp_to_date("stamp").alias("d"))
    low, high = dates.agg(F.min("d"), F.max("d")).first()
    if low is None:
        return []
    return [low + dt.timedelta(days=i) for i in range((high - low).days + 1)]


def default_run_date(listing: DataFrame) -> dt.date:
    """The day before the latest valid snapshot stamp, so later stamps exist to be ignored."""
    days = stamp_range(listing)
    return days[-1] - dt.timedelta(days=1) if days else dt.date(1970, 1, 1)


def parse_snapshot_path(spark: SparkSession, folder: str) -> DataFrame:
    """Table name and date stamp of each landed snapshot object."""
    return feeds.parse_snapshot_paths(_listing(spark, folder))


def landing_list(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Non-empty files of one landing root (by default the first root listed)."""
    listing = _listing(spark, folder)
    if root is None:
        root = feeds.landing_roots(listing).agg(F.min("feed_root")).first()[0] or ""
    return feeds.landing_list(listing, root)


def feed_ready(spark: SparkSession, folder: str,
               run_dates: list[dt.date] | None = None) -> DataFrame:
    """Per landing root and run date, whether all five snapshots arrived non-empty."""
    listing = _listing(spark, folder)
    return feeds.feed_ready(listing, run_dates or stamp_range(listing))


def feed_missing(spark: SparkSession, folder: str,
                 run_dates: list[dt.date] | None = None) -> DataFrame:
    """Per landing root and run date, the snapshots that are absent or empty."""
    listing = _listing(spark, folder)
    return feeds.feed_missing(listing, run_dates or stamp_range(listing))


def feed_manifest(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Per root and table, the newest present snapshot on or before the run date."""
    listing = _listing(spark, folder)
    return feeds.feed_manifest(listing, run_date or default_run_date(listing))


def manifest_json(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Each root's manifest as the compact JSON the launch request carries."""
    listing = _listing(spark, folder)
    return feeds.manifest_json(feeds.feed_manifest(listing, run_date or default_run_date(listing)))


def feed_gate(spark: SparkSession, folder: str, run_date: dt.date | None = None,
              root: str | None = None) -> DataFrame:
    """Per root: ready, the missing tables and the launch manifest for the run date.

    Alerts of incomplete roots and the manifests of ready ones are written under ``root``.
    """
    listing = _listing(spark, folder)
    return daily.gate(listing, run_date or default_run_date(listing),
                      root or work_dir(spark, "gate"))


def snapshot_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots smaller than the previous snapshot of the same table."""
    return feeds.snapshot_shrinkage(_listing(spark, folder))


def business_date_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each job start's business date stamp in the zone it names."""
    return triggers.business_date_stamps(read_table(spark, folder, "job_triggers"))


def scheduler_date_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduler's requested date as the stamp the transform receives."""
    return triggers.scheduler_date_stamps(read_table(spark, folder, "job_triggers"))


def trigger_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One effective run per landing root and requested date."""
    return triggers.trigger_dedup(read_table(spark, folder, "job_triggers"))


def gate_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Per job start, whether the feed check would have launched the job or raised the alert."""
    return triggers.gate_replay(read_table(spark, folder, "job_triggers"),
                                _listing(spark, folder))


def last_calendar_day(spark: SparkSession, folder: str) -> dt.date:
    """The calendar's last day: the default run date of the publishing jobs."""
    return read_retail(spark, folder, "calendar").agg(F.max("cal_dt")).first()[0]


def as_of_filter(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Sales lines dated on or before the run date, as the daily export selects them."""
    r = run_date or last_calendar_day(spark, folder)
    return publish.as_of(read_retail(spark, folder, "sales"), "trans_dt", r)


def weekly_fact_as_of(spark: SparkSession, folder: str,
                      run_date: dt.date | None = None) -> DataFrame:
    """The weekly fact as it stood on a run date, checked against recomputing it."""
    r = run_date or last_calendar_day(spark, folder)
    return publish.weekly_fact_as_of(spark, read_all_retail(spark, folder), r,
                                     work_dir(spark, "fact-as-of"))


def _first_feed_file(lines: DataFrame, table: str) -> tuple[str, str, str]:
    """Root, stamp and URL of a table's file on the first date of the first landing root."""
    files = (lines.select("file_url").where(F.col("line_no") == 1)
             .select("file_url", object_root("file_url").alias("root"),
                     F.regexp_extract("file_url", r"_([0-9]{8})\.csv$", 1).alias("stamp"),
                     table_of_file("file_url").alias("table_name")))
    first = (files.where(F.col("table_name") == table)
             .orderBy("root", "stamp").select("root", "stamp", "file_url").first())
    return first["root"], first["stamp"], first["file_url"]


def csv_load_typed(spark: SparkSession, folder: str, file_url: str | None = None) -> DataFrame:
    """A landed sales snapshot typed by position; fails on any line that does not fit."""
    lines = read_table(spark, folder, "feed_lines")
    url = file_url or _first_feed_file(lines, "sales")[2]
    return validation.typed_rows(lines, url, "sales")


def feed_validation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every bad landed CSV line with its reason.

    Good rows, the quarantine and counts per file are written under ``root``.
    """
    checked = loads.validate_feed(spark, read_table(spark, folder, "feed_lines"),
                                  root or work_dir(spark, "validated-feed"))
    return checked["quarantine"].select("file_url", "line_no", "reason")


def snapshot_delta(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows that each landed snapshot adds and removes against the one before it.

    The changed rows themselves are written under ``root``.
    """
    return deltas.snapshot_delta(spark, read_table(spark, folder, "feed_lines"),
                                 root or work_dir(spark, "snapshot-delta"))


def csv_scan_inferred(spark: SparkSession, folder: str, file_url: str | None = None) -> DataFrame:
    """A landed snapshot read with header names and inferred types.

    The data lines are written to a new folder on shared storage and
    read back by Spark's CSV reader with type inference; the header line gives
    the column names.
    """
    lines = read_table(spark, folder, "feed_lines")
    url = file_url or _first_feed_file(lines, "sales")[2]
    own = lines.where(F.col("file_url") == url)
    header = own.where(F.col("line_no") == 1).select("line").first()[0]
    names = [n.strip().strip('"') for n in header.lstrip("\ufeff").rstrip("\r").split(",")]
    path = work_dir(spark, "csv-scan") + "/lines"
    # The header sets the width: every line is written with as many fields.
    (own.where((F.col("line_no") > 1) & ~is_blank(F.col("line")))
     .select(split_fields(clean_line(F.col("line")), len(names)).alias("x"))
     .select(*[F.col("x")[f"f{i}"].alias(f"f{i}") for i in range(len(names))])
     .write.options(**csv_files.CSV_OPTIONS).option("header", "false").csv(path))
    return csv_files.read_inferred_csv(spark, path, header=False).toDF(*names)


def table_load(spark: SparkSession, folder: str, root: str | None = None,
               stamp: str | None = None, database: str = "retail_raw") -> DataFrame:
    """Load the five CSV files of one date into typed tables, or change nothing."""
    lines = read_table(spark, folder, "feed_lines")
    if root is None or stamp is None:
        root, stamp, _ = _first_feed_file(lines, "calendar")
    return loads.table_load(spark, lines, root, stamp, database)


def table_replace(spark: SparkSession, folder: str, database: str = "retail_typed") -> DataFrame:
    """Replace the typed store table with all store rows, enforcing declared lengths."""
    catalog.create_namespace(spark, database)
    return catalog.replace_table(spark, read_retail(spark, folder, "store"), database, "store")


def csv_snapshot_write(spark: SparkSession, folder: str, root: str | None = None,
                       run_date: dt.date | None = None) -> DataFrame:
    """Write the store table as a dated CSV snapshot and read it back typed."""
    r = run_date or last_calendar_day(spark, folder)
    path = f"{root or work_dir(spark, 'landing')}/store_{publish.stamp(r)}.csv"
    csv_files.write_csv_snapshot(read_retail(spark, folder, "store"), path)
    return csv_files.read_typed_csv(spark, path, "store")


def snapshot_export(spark: SparkSession, folder: str, root: str | None = None,
                    run_date: dt.date | None = None) -> DataFrame:
    """Export the five tables as dated CSV snapshots; rows written per table."""
    r = run_date or last_calendar_day(spark, folder)
    return publish.snapshot_export(spark, read_all_retail(spark, folder),
                                   root or work_dir(spark, "landing"), r)


def dimension_publish(spark: SparkSession, folder: str, root: str | None = None,
                      run_date: dt.date | None = None) -> DataFrame:
    """Publish calendar, store and product as CSV for a run date; rows read back."""
    r = run_date or last_calendar_day(spark, folder)
    return publish.dimension_publish(spark, read_all_retail(spark, folder),
                                     root or work_dir(spark, "published"), r)


def parquet_snapshot_write(spark: SparkSession, folder: str, root: str | None = None,
                           run_dates: tuple[dt.date, dt.date] | None = None,
                           num_files: int | None = None) -> DataFrame:
    """Publish the fact as of R1, then R2, then R1 again; read back every run date."""
    last = last_calendar_day(spark, folder)
    r1, r2 = run_dates or (last - dt.timedelta(days=28), last)
    out = root or work_dir(spark, "published")
    tables = read_all_retail(spark, folder)
    fact = publish.stored_fact(spark, publish.cut_tables(tables, max(r1, r2)),
                               work_dir(spark, "full-fact"))
    for r in (r1, r2, r1):
        publish.write_fact_partition(publish.as_of(fact, "end_day_of_wk", r), out, r, num_files)
    return publish.read_published_facts(spark, out)


def _backfill(spark: SparkSession, folder: str, run_dates: list[dt.date],
              root: str | None) -> DataFrame:
    out = root or work_dir(spark, "published")
    publish.publish_range(spark, read_all_retail(spark, folder), out, run_dates,
                          checkpoint_path=work_dir(spark, "full-fact"))
    return publish.verification_query(spark, publish.register_published(spark, out))


def weekly_fact_backfill(spark: SparkSession, folder: str, first: dt.date | None = None,
                         last: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Publish every run date of a range (resuming after a stop); rows and sales per date."""
    end = last or last_calendar_day(spark, folder)
    start = first or end - dt.timedelta(days=7)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return _backfill(spark, folder, days, root).where(
        F.col("run_date").between(F.lit(start), F.lit(end)))


def published_catalog(spark: SparkSession, folder: str,
                      run_dates: list[dt.date] | None = None,
                      root: str | None = None) -> DataFrame:
    """Publish run dates into a root's one table and verify every date it holds.

    Without ``root``, a new root is published.
    """
    last = last_calendar_day(spark, folder)
    dates = run_dates or [last - dt.timedelta(days=14), last - dt.timedelta(days=7), last]
    return _backfill(spark, folder, dates, root)


def latest_ready_date(listing: DataFrame, root: str) -> dt.date | None:
    """The latest run date on which a root's feed was complete."""
    days = stamp_range(listing)
    if not days:
        return None
    ready = feeds.feed_ready(listing.where(F.col("object_url").startswith(root + "/")), days)
    return ready.where("ready").agg(F.max("run_date")).first()[0]
