from __future__ import annotations

import datetime as dt

from helpers import data_dir, normalise
from pyspark.sql import functions as F

from shelfline import reports, schemas
from shelfline.operators import weekly
from shelfline.operators.weekly import weekly_fact
from shelfline.plans import publish
from shelfline.sources.csv_files import read_typed_csv
from shelfline.sources.tables import read_all_retail


def _fact_as_of(tables, r):
    cut = publish.cut_tables(tables, r)
    return weekly_fact(cut["sales"], cut["inventory"], cut["calendar"])


def _rows(df):
    return normalise(map(tuple, df.collect()))


def test_csv_snapshot_round_trip(spark, scratch):
    folder = data_dir("odd")
    back = reports.csv_snapshot_write(spark, folder, root=scratch, run_date=dt.date(2024, 1, 6))
    store = reports.read_retail(spark, folder, "store")
    assert _rows(back) == _rows(store)
    again = reports.csv_snapshot_write(spark, folder, root=scratch, run_date=dt.date(2024, 1, 6))
    assert again.count() == store.count()


def test_snapshot_export_counts_and_contents(spark, scratch):
    folder = data_dir("sf0.001")
    r = dt.date(2023, 6, 30)
    counts = {x["table_name"]: x["row_count"] for x in
              reports.snapshot_export(spark, folder, root=scratch, run_date=r).collect()}
    tables = publish.cut_tables(read_all_retail(spark, folder), r)
    for name, df in tables.items():
        assert counts[name] == df.count(), name
    back = read_typed_csv(spark, f"{scratch}/sales_20230630.csv", "sales")
    assert _rows(back) == _rows(tables["sales"])


def test_dimension_publish_counts(spark, scratch):
    folder = data_dir("odd")
    got = {x["table_name"]: x["row_count"] for x in
           reports.dimension_publish(spark, folder, root=scratch).collect()}
    for name in ("calendar", "store", "product"):
        assert got[name] == reports.read_retail(spark, folder, name).count()
    r = reports.last_calendar_day(spark, folder)
    product = read_typed_csv(spark, publish.partition_path(scratch, "product", r), "product")
    assert _rows(product) == _rows(reports.read_retail(spark, folder, "product"))


def test_parquet_snapshot_write_replaces_only_its_date(spark, scratch):
    folder = data_dir("sf0.001")
    r1, r2 = dt.date(2023, 5, 31), dt.date(2023, 9, 30)
    got = reports.parquet_snapshot_write(spark, folder, root=scratch, run_dates=(r1, r2))
    tables = read_all_retail(spark, folder)
    for r in (r1, r2):
        part = got.where(F.col("run_date") == F.lit(r)).drop("run_date")
        assert _rows(part) == _rows(_fact_as_of(tables, r))


def test_backfill_resumes_and_equals_direct_computation(spark, scratch):
    folder = data_dir("sf0.001")
    tables = read_all_retail(spark, folder)
    days = [dt.date(2023, 10, 1) + dt.timedelta(days=i) for i in range(8)]
    # A first run stops after three dates; the second run completes the range.
    publish.publish_range(spark, tables, scratch, days[:3], checkpoint_path=f"{scratch}/ck1")
    written = publish.publish_range(spark, tables, scratch, days, checkpoint_path=f"{scratch}/ck2")
    assert written == days[3:]
    result = reports.weekly_fact_backfill(spark, folder, days[0], days[-1], root=scratch)
    by_date = {x["run_date"]: x for x in result.collect()}
    for r in (days[0], days[5], days[-1]):
        direct = _fact_as_of(tables, r)
        assert by_date[r]["fact_rows"] == direct.count()
        total = direct.agg(F.sum("total_sales_amt")).first()[0]
        assert by_date[r]["total_sales_amt"] == total


def test_published_table_keeps_every_date(spark, scratch):
    folder = data_dir("sf0.001")
    dates = [dt.date(2023, 3, 4), dt.date(2023, 8, 5), dt.date(1999, 1, 2)]
    for r in dates:  # one call a date: none may hide the others
        published = reports.published_catalog(spark, folder, run_dates=[r], root=scratch)
    got = {x["run_date"]: x for x in published.collect()}
    tables = read_all_retail(spark, folder)
    assert set(got) == set(dates)
    for r in dates:
        assert got[r]["fact_rows"] == _fact_as_of(tables, r).count()
    assert got[dates[2]]["total_sales_amt"] is None
    table = spark.table(publish.published_table(scratch))
    assert dict(table.dtypes)["run_date"] == "date"


def test_fact_as_of_equals_recomputation(spark):
    folder = data_dir("sf0.001")
    saturday = dt.date(2023, 6, 3)
    got = reports.weekly_fact_as_of(spark, folder, saturday)
    assert _rows(got.drop("run_date")) == _rows(_fact_as_of(read_all_retail(spark, folder), saturday))
    assert got.agg(F.max("end_day_of_wk")).first()[0] == saturday


def test_run_dates_share_one_computation_of_the_fact(spark, scratch, monkeypatch):
    calls = []

    def counted(*tables):
        calls.append(tables)
        return weekly_fact(*tables)

    for module in (weekly, publish):
        monkeypatch.setattr(module, "weekly_fact", counted)
    days = (dt.date(2023, 3, 4), dt.date(2023, 6, 30))
    back = reports.parquet_snapshot_write(spark, data_dir("sf0.001"), root=scratch, run_dates=days)
    tables = read_all_retail(spark, data_dir("sf0.001"))
    for r in days:
        assert _rows(back.where(F.col("run_date") == F.lit(r)).drop("run_date")) == _rows(
            _fact_as_of(tables, r))
    assert len(calls) == 1


def test_compressed_snapshot_reads_back_unchanged(spark, scratch):
    store = reports.read_retail(spark, data_dir("odd"), "store")
    r = dt.date(2024, 1, 6)
    publish.snapshot_export(spark, {"store": store}, scratch, r, compression="gzip")
    path = f"{scratch}/store_20240106.csv"
    assert all(f.endswith(".csv.gz") for f in spark.read.text(path).inputFiles())
    assert _rows(read_typed_csv(spark, path, "store")) == _rows(store)
