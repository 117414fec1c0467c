"""The risk of running out before a delivery. All stock is made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfline.plans import forecasts

STOCK = ("cal_dt date, store_key long, prod_key long, inventory_on_hand_qty int, "
         "out_of_stock_flg int, next_delivery_dt date")
LAST = 139


def day(n):
    return dt.date(2023, 3, 1) + dt.timedelta(days=n)


def tables(spark, rows):
    """Stock and sales of products that sell two a day, and their calendar."""
    stock = spark.createDataFrame(rows, STOCK)
    sales = stock.select(F.col("cal_dt").alias("trans_dt"), "store_key", "prod_key",
                         F.lit(2).cast("decimal(38,2)").alias("sales_qty"))
    return sales, stock, stock.select("cal_dt").distinct()


def test_low_stock_is_at_risk_and_later_data_changes_nothing(spark, scratch):
    rng = random.Random(2)
    rows = []
    for store in range(1, 41):
        for n in range(0, LAST + 1, 4):  # a delivery every four days
            scarce = rng.random() < 0.5
            out = rng.random() < (0.7 if scarce else 0.1)
            for k in range(4):
                is_out = out and k == 2
                rows.append((day(n + k), store, 1, 0 if is_out else 3 if scarce else 60, int(is_out),
                             day(n + 4) if k == 0 else None))
    got = forecasts.stockout_forecast(spark, *tables(spark, rows), f"{scratch}/all").collect()
    assert len(got) == 40 * 7
    for ran_out_share, risks in ((0.7, [r.risk for r in got if r.risk > 0.4]),
                                 (0.1, [r.risk for r in got if r.risk <= 0.4])):
        assert len(risks) > 80 and abs(sum(risks) / len(risks) - ran_out_share) < 0.1
    assert sum((r.risk - r.ran_out) ** 2 for r in got) / len(got) < 0.2

    # Stock that later turned out differently leaves the risks of earlier days as they were.
    turn = day(LAST - 11)
    changed = [(d, s, p, 0, 1, x) if d > turn else (d, s, p, q, o, x) for d, s, p, q, o, x in rows]
    again = forecasts.stockout_forecast(spark, *tables(spark, changed), f"{scratch}/changed").collect()
    early = lambda found: {(r.cal_dt, r.store_key): round(r.risk, 9) for r in found if r.cal_dt <= turn}
    assert early(again) == early(got) != {}


def test_latest_risks_are_written_riskiest_first(spark, scratch):
    rows = [(day(n), s, 1, 60 if s == 1 else 1, int(s == 2 and n % 5 == 3),
             day(n + 5 - n % 5)) for n in range(LAST + 1) for s in (1, 2)]
    forecasts.stockout_forecast(spark, *tables(spark, [r for r in rows if r[0] <= day(131)]), scratch)
    latest = spark.read.parquet(f"{scratch}/latest").collect()
    assert [r.store_key for r in latest] == [2, 1] and latest[0].risk > latest[1].risk


def test_no_stock(spark, scratch):
    assert forecasts.stockout_forecast(spark, *tables(spark, []), scratch).collect() == []
