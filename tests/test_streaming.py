"""Streaming reports on small made-up batches, with a restart between them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D
from zoneinfo import ZoneInfo

from shelfline import schemas
from shelfline.streaming import feed_deadlines, sales_totals, stockout_alerts

DAY = dt.date(2024, 1, 1)


def _inventory(spark, rows):
    # Made-up inventory rows: (day offset, store, product, flag).
    return spark.createDataFrame(
        [(DAY + dt.timedelta(days=d), s, p, D("0") if f == 1 else D("5"), D("0"), f,
          None, None, None) for d, s, p, f in rows],
        schemas.table_schema("inventory"))


def test_late_row_merges_runs_and_retracts_alert(spark, scratch):
    source, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    days, alerts = f"{scratch}/days", f"{scratch}/alerts"

    def run():
        stream = spark.readStream.schema(schemas.table_schema("inventory")).parquet(source)
        stockout_alerts.start(stream, days, alerts, ckpt).awaitTermination()

    _inventory(spark, [(0, 1, 1, 1), (1, 1, 1, 1), (2, 1, 1, 0), (3, 1, 1, 1),
                       (0, 2, 1, 0), (1, 2, 1, None)]).coalesce(1).write.parquet(source)
    run()
    first = {(r[0], r[1], r[2]) for r in stockout_alerts.current_alerts(spark, alerts).collect()}
    assert first == {(1, 1, DAY), (1, 1, DAY + dt.timedelta(days=3))}
    # A restated day 2, now out of stock, joins the two runs into one.
    _inventory(spark, [(2, 1, 1, 1)]).coalesce(1).write.mode("append").parquet(source)
    run()
    second = {(r[0], r[1], r[2]) for r in stockout_alerts.current_alerts(spark, alerts).collect()}
    assert second == {(1, 1, DAY)}


def test_sales_totals_count_late_lines_once_across_restart(spark, scratch):
    source, ckpt, out = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    calendar = spark.createDataFrame(
        [(DAY + dt.timedelta(days=i), None, None, None, None, None, None, None, None, None, None)
         for i in range(14)], schemas.table_schema("calendar"))

    def sales(rows):
        # Made-up sales lines: (day offset, qty, amount).
        return spark.createDataFrame(
            [(1, 7, 3, DAY + dt.timedelta(days=d), None, D(q), None, D(a), None, D(a), None, None)
             for d, q, a in rows], schemas.table_schema("sales"))

    def run():
        stream = spark.readStream.schema(schemas.table_schema("sales")).parquet(source)
        sales_totals.start(stream, calendar, out, ckpt).awaitTermination()

    sales([(1, "2", "4.00"), (8, "1", "2.50")]).coalesce(1).write.parquet(source)
    run()
    # A late line for the first, long-closed week arrives after the restart.
    sales([(2, "3", "6.00")]).coalesce(1).write.mode("append").parquet(source)
    run()
    run()
    got = {r["end_day_of_wk"]: (r["total_sales_qty"], r["lines"])
           for r in sales_totals.current_totals(spark, out).collect()}
    assert got == {dt.date(2024, 1, 6): (D("5.00"), 2), dt.date(2024, 1, 13): (D("1.00"), 1)}


def _missing_at_deadline(objects, zone):
    """Alerts by plain Python: (root, stamp) -> missing tables."""
    local = lambda day: dt.datetime.combine(day, dt.time(3), zone)
    last, found = max(at for _, _, at in objects), {}
    for root in {url.split("/")[2] for url, _, _ in objects}:
        own = [(url, size, at) for url, size, at in objects if url.split("/")[2] == root]
        first = min(at for _, _, at in own)
        for n in range(-1, (last - first).days + 2):
            day = first.date() + dt.timedelta(days=n)
            if first < local(day) <= last:
                names = {url.rsplit("/", 1)[1] for url, size, at in own if size and at <= local(day)}
                missing = [t for t in sorted(schemas.TABLES) if f"{t}_{day:%Y%m%d}.csv" not in names]
                if missing:
                    found[f"s3://{root}", f"{day:%Y%m%d}"] = (local(day), missing)
    return found


def test_incomplete_feeds_raise_one_alert_each(spark, scratch):
    # Made-up listing around the start of daylight saving; one root falls silent half way.
    rng, utc = random.Random(5), dt.timezone.utc
    start = dt.datetime(2024, 3, 4, 6, tzinfo=utc)
    objects = [("s3://a/notes.txt", 9, start - dt.timedelta(hours=20))]
    for root, days in (("a", 12), ("b", 12), ("silent", 5)):
        for n in range(days):
            day = start + dt.timedelta(days=n)
            objects += [(f"s3://{root}/{t}_{day:%Y%m%d}.csv", int(rng.random() > 0.1),
                         day + dt.timedelta(minutes=rng.choice([20, 40, 70, 130, 1500])))
                        for t in schemas.TABLES if rng.random() > 0.1]
    objects.sort(key=lambda x: x[2])
    source, out = f"{scratch}/in", f"{scratch}/out"
    schema = "object_url string, size_bytes bigint, last_modified timestamp"
    for n in range(0, len(objects), 40):  # every part is a new run from the checkpoint
        (spark.createDataFrame(objects[n:n + 40], schema).repartition(3)
         .write.mode("append").parquet(source))
        feed_deadlines.start(spark.readStream.schema(schema).parquet(source), out,
                             f"{scratch}/ckpt").awaitTermination()
    got = feed_deadlines.raised_alerts(spark, out).selectExpr(
        "feed_root", "stamp", "unix_seconds(deadline_at)", "missing").collect()
    expected = _missing_at_deadline(objects, ZoneInfo("America/Montreal"))
    assert sorted(map(tuple, got)) == sorted(
        (*key, int(at.timestamp()), missing) for key, (at, missing) in expected.items())
    assert any(r.feed_root == "s3://silent" and r.stamp == "20240314" for r in got)
