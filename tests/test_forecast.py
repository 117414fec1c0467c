"""Demand forecasts: better than repeating the last week, and blind to the weeks they forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from shelfline import reports
from shelfline.operators.forecast import complete_weeks
from shelfline.plans.forecasts import weekly_demand_forecast
from shelfline.sources.tables import read_retail


@pytest.fixture(scope="module")
def tables(spark):
    return [read_retail(spark, data_dir("sf0.01"), t) for t in ("sales", "inventory", "calendar")]


def _rows(df):
    return {(r.end_day_of_wk, r.prod_key, r.store_key): r for r in df.collect()}


def test_beats_repeating_the_last_week(spark, tables, tmp_path):
    got = _rows(weekly_demand_forecast(spark, *tables, str(tmp_path)))
    fact = _rows(reports.weekly_fact(spark, data_dir("sf0.01")))
    complete = {r[0] for r in complete_weeks(tables[2]).collect()} & {k[0] for k in fact}
    *_, last, w1, w2, w3, w4 = sorted(complete)
    assert set(got) == {k for k, r in fact.items()
                        if k[0] in (w1, w2, w3, w4) and r.total_sales_qty is not None}
    error = repeated = 0.0
    for (week, prod, store), row in got.items():
        before = fact.get((last, prod, store))
        before = float(before.total_sales_qty or 0) if before else 0.0
        assert row.forecast_qty >= 0
        error += abs(row.forecast_qty - float(row.actual_qty))
        repeated += abs(before - float(row.actual_qty))
    assert error < 0.9 * repeated
    ahead = _rows(spark.read.parquet(f"{tmp_path}/next_weeks"))
    assert {k[0] for k in ahead} == {w4 + dt.timedelta(weeks=i) for i in (1, 2, 3, 4)}


def test_forecasts_ignore_the_weeks_they_are_tested_on(spark, tables, tmp_path):
    sales, inventory, calendar = tables
    before = _rows(weekly_demand_forecast(spark, sales, inventory, calendar, f"{tmp_path}/a"))
    start = min(k[0] for k in before) - dt.timedelta(days=6)
    changed = sales.withColumn("sales_qty", F.when(
        F.col("trans_dt") >= F.lit(start), F.col("sales_qty") * 9).otherwise(F.col("sales_qty"))
        .cast("decimal(38,2)"))
    after = _rows(weekly_demand_forecast(spark, changed, inventory, calendar, f"{tmp_path}/b"))
    assert {k: round(r.forecast_qty, 6) for k, r in before.items()} == {
        k: round(r.forecast_qty, 6) for k, r in after.items()}


def test_new_products_and_short_histories(spark, tables, tmp_path):
    sales, inventory, calendar = tables
    best_seller = sales.groupBy("prod_key").count().orderBy(F.desc("count")).first()[0]
    new_product = F.col("prod_key") == best_seller
    first_day = dt.date(2023, 12, 1)
    late = (~new_product | (F.col("trans_dt") > F.lit(first_day + dt.timedelta(days=10))))
    got = weekly_demand_forecast(spark, sales.where(late), inventory, calendar, f"{tmp_path}/a")
    assert got.where(new_product).count() > 0
    assert got.where("forecast_qty is null").count() == 0
    short = sales.where(F.col("trans_dt") >= F.lit(first_day + dt.timedelta(days=2)))
    assert weekly_demand_forecast(spark, short, inventory, calendar, f"{tmp_path}/b").count() == 0
    assert weekly_demand_forecast(spark, sales.limit(0), inventory, calendar,
                                  f"{tmp_path}/c").count() == 0
