"""The daily job on real snapshot files in a temporary landing folder."""

from __future__ import annotations

import datetime as dt

from helpers import data_dir, normalise
from pyspark.sql import functions as F

from shelfline import reports, schemas
from shelfline.operators.weekly import weekly_fact
from shelfline.plans import daily, publish
from shelfline.sources.tables import read_all_retail

READY, LATE = dt.date(2023, 6, 30), dt.date(2023, 7, 1)


def test_landed_files_to_published_table(spark, scratch):
    tables = read_all_retail(spark, data_dir("sf0.001"))
    landing, out = f"{scratch}/landing", f"{scratch}/published"
    publish.snapshot_export(spark, tables, landing, READY)
    some = {t: df for t, df in tables.items() if t not in ("sales", "store")}
    publish.snapshot_export(spark, some, landing, LATE)

    first = {r.run_date: r for r in daily.refresh(spark, landing, [READY, LATE], out).collect()}
    cut = publish.cut_tables(tables, READY)
    want = weekly_fact(cut["sales"], cut["inventory"], cut["calendar"])
    assert first[READY].ready and first[READY].fact_rows == want.count() > 0
    assert not first[LATE].ready and first[LATE].missing == ["sales", "store"]
    assert (first[LATE].fact_rows, first[LATE].total_sales_amt) == (0, None)
    alerts = daily.read_alerts(spark, out).collect()
    assert {(a.run_date, a.table_name) for a in alerts} == {(LATE, "sales"), (LATE, "store")}

    # The late snapshots arrive; the earlier date stays as it was.
    publish.snapshot_export(spark, {t: tables[t] for t in ("sales", "store")}, landing, LATE)
    again = daily.refresh(spark, landing, [LATE], out).first()
    assert again.ready and again.fact_rows > 0
    assert daily.read_alerts(spark, out).isEmpty()
    table = spark.table(publish.published_table(out)).where(F.col("run_date") == F.lit(READY))
    got = table.select(*schemas.WEEKLY_FACT_COLUMNS)
    assert normalise(map(tuple, got.collect())) == normalise(map(tuple, want.collect()))


def test_gate_alerts_per_root_and_hands_over_ready_ones(spark, scratch):
    # Made-up listing: one complete root and two that lack files on the same day.
    objects = [(f"s3://{root}/{t}_20240106.csv", 5, dt.datetime(2024, 1, 6))
               for root, tables in (("a", schemas.TABLES), ("b", schemas.TABLES[1:]),
                                    ("c", schemas.TABLES[:-1])) for t in tables]
    listing = spark.createDataFrame(
        objects, "object_url string, size_bytes bigint, last_modified timestamp")
    day = dt.date(2024, 1, 6)
    for _ in range(2):  # a repeated check replaces its own output
        daily.gate(listing, day, scratch).collect()
    alerts = {(a.feed_root, a.table_name) for a in daily.read_alerts(spark, scratch).collect()}
    assert alerts == {("s3://b", "calendar"), ("s3://c", "store")}
    launches = spark.read.json(publish.partition_path(scratch, "launches", day)).collect()
    assert [r.feed_root for r in launches] == ["s3://a"]
    assert "sales_20240106.csv" in launches[0].manifest

    late = spark.createDataFrame([("s3://c/store_20240106.csv", 5, dt.datetime(2024, 1, 7))],
                                 listing.schema)
    daily.gate(listing.union(late), day, scratch).collect()
    alerts = {(a.feed_root, a.table_name) for a in daily.read_alerts(spark, scratch).collect()}
    assert alerts == {("s3://b", "calendar")}


def test_mistyped_stamp_does_not_slow_the_check(spark, scratch):
    # Made-up listing with one stamp far in the future.
    listing = spark.createDataFrame(
        [(f"s3://a/sales_{s}.csv", 5, dt.datetime(2024, 1, 6)) for s in ("20240106", "20991231")],
        "object_url string, size_bytes bigint, last_modified timestamp")
    listing.write.parquet(f"{scratch}/landing_objects.parquet")
    assert reports.feed_ready(spark, scratch).count() == 27_754
