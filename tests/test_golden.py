"""Hand-checked weekly fact on a tiny made-up store: every metric edge case in one place."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfline import schemas
from shelfline.operators import documented, weekly

DAY = dt.date.fromisoformat

# Made-up sales lines: (copies, prod, store, date, qty, price, amt, cost).
SALES = [
    (1, 1, 1, "2023-12-31", "2", "10.00", "20.00", "12.00"),   # Sunday opens a week across the year
    (1, 1, 1, "2024-01-03", "5", "10.00", "50.00", "30.00"),   # low stock
    (1, 1, 1, "2024-01-06", "4", "12.50", "50.00", "24.00"),   # Saturday closes its own week
    (2, 1, 1, "2024-01-07", "3", "10.00", "30.00", "18.00"),   # sale equals stock: not low
    (8, 2, 1, "2024-01-02", "1", "5.00", "5.00", "3.00"),      # eight sales on an out-of-stock day
    (1, 3, 1, "2024-01-02", "2", "4.00", "8.00", "5.00"),      # a sale ...
    (1, 3, 1, "2024-01-06", "-2", "4.00", "-8.00", "-5.00"),   # ... and a return: net zero
    (1, 1, 2, "2024-01-02", "1", "10.00", "10.00", "6.00"),    # dropped: no Saturday row
    (1, 1, 1, "2024-01-04", "9", "10.00", "90.00", "54.00"),   # dropped: no same-day stock
    (1, 1, 1, "2024-01-15", "1", "10.00", "10.00", "6.00"),    # dropped: unfinished week
    (1, 1, 1, "2023-12-30", "1", "10.00", "10.00", "6.00"),    # dropped: outside the calendar
    (1, 2, 2, "2024-01-06", "2", "5.00", "10.00", "6.00"),     # null out-of-stock flag
    (1, 3, 2, "2024-01-06", "2", "1.00", "2.01", "1.00"),      # null stock; price on a tie
]

# Made-up inventory rows: (date, prod, store, on_hand, on_order, flag).
INVENTORY = [
    ("2023-12-30", 1, 1, "12", "0", 0), ("2023-12-31", 1, 1, "10", "0", 0),
    ("2024-01-03", 1, 1, "3", "20", 0), ("2024-01-06", 1, 1, "30", "5", 0),
    ("2024-01-07", 1, 1, "3", "5", 0), ("2024-01-13", 1, 1, "5", "8", 0),
    ("2024-01-15", 1, 1, "9", "0", 0), ("2024-01-02", 2, 1, "0", "10", 1),
    ("2024-01-04", 2, 1, "0", "10", 1), ("2024-01-06", 2, 1, "16", "0", 0),
    ("2024-01-02", 3, 1, "7", "0", 0), ("2024-01-06", 3, 1, "9", "0", 0),
    ("2024-01-02", 1, 2, "4", "0", 0), ("2024-01-06", 2, 2, "1", "3", None),
    ("2024-01-06", 3, 2, None, "2", 0),
]

EXPECTED = {
    # key: (qty, amt, cost, avg, pct, no_stock, end_inv, end_order, impact, potential,
    #       no_stock_amt, low_instances, weeks_of_supply)
    ("2024-01-06", 1, 1): ("11.00", "120.00", "66.00", "10.91", 0.0, 0, "30.00", "5.00", 1,
                           "50.00", "0.00", 1, 2),
    ("2024-01-06", 2, 1): ("8.00", "40.00", "24.00", "5.00", 114.29, 8, "16.00", "0.00", 16,
                           "40.00", "40.00", 8, 2),
    ("2024-01-06", 2, 2): ("2.00", "10.00", "6.00", "5.00", None, None, "1.00", "3.00", None,
                           "10.00", "0.00", 1, 0),
    ("2024-01-06", 3, 1): ("0.00", "0.00", "0.00", None, 0.0, 0, "9.00", "0.00", 0,
                           "0.00", "0.00", 0, None),
    ("2024-01-06", 3, 2): ("2.00", "2.01", "1.00", "1.01", 0.0, 0, None, "2.00", 0,
                           "0.00", "0.00", 0, None),
    ("2024-01-13", 1, 1): ("6.00", "60.00", "36.00", "10.00", 0.0, 0, "5.00", "8.00", 0,
                           "0.00", "0.00", 0, 0),
}


def _dec(x):
    return None if x is None else D(x)


@pytest.fixture()
def tables(spark):
    sales = spark.createDataFrame(
        [(None, p, s, DAY(d), None, _dec(q), _dec(pr), _dec(a), None, _dec(c), None, None)
         for n, p, s, d, q, pr, a, c in SALES for _ in range(n)],
        schemas.table_schema("sales"))
    inventory = spark.createDataFrame(
        [(DAY(d), s, p, _dec(h), _dec(o), f, None, None, None)
         for d, p, s, h, o, f in INVENTORY],
        schemas.table_schema("inventory"))
    days = [DAY("2023-12-31") + dt.timedelta(days=i) for i in range(17)]
    calendar = spark.createDataFrame(
        [(d, None, str((d.weekday() + 1) % 7), None, None, None, None, None, None, None, None)
         for d in days], schemas.table_schema("calendar"))
    return sales, inventory, calendar


def _by_key(df):
    return {(r[0].isoformat(), r[1], r[2]): tuple(r[3:]) for r in df.collect()}


def test_weekly_fact_golden(tables):
    got = _by_key(weekly.weekly_fact(*tables))
    assert set(got) == set(EXPECTED)
    for key, want in EXPECTED.items():
        row = got[key]
        decimals = {0, 1, 2, 3, 6, 7, 9, 10}
        expected = tuple(_dec(v) if i in decimals else v for i, v in enumerate(want))
        assert row == expected, key


def test_duplicate_saturday_rows_pick_greatest_stock_then_order(spark, tables):
    sales, inventory, calendar = tables
    extra = spark.createDataFrame([(DAY("2024-01-13"), 1, 1, D("7"), D("1"), 0, None, None, None)],
                                  schemas.table_schema("inventory"))
    got = _by_key(weekly.weekly_fact(sales, inventory.unionByName(extra), calendar))
    row = got[("2024-01-13", 1, 1)]
    assert (row[6], row[7], row[12]) == (D("7.00"), D("1.00"), 1)


def test_documented_variants_golden(tables):
    sales, inventory, calendar = tables
    ratio = _by_key(documented.out_of_stock_day_ratio(inventory, calendar))
    assert ratio == {
        ("2024-01-06", 1, 1): (0, 0.0), ("2024-01-06", 1, 2): (0, 0.0),
        ("2024-01-06", 2, 1): (2, 0.2857), ("2024-01-06", 2, 2): (0, 0.0),
        ("2024-01-06", 3, 1): (0, 0.0), ("2024-01-06", 3, 2): (0, 0.0),
        ("2024-01-13", 1, 1): (0, 0.0), ("2024-01-20", 1, 1): (0, 0.0)}
    net = _by_key(documented.net_low_stock_impact(*tables))
    frac = _by_key(documented.fractional_weeks_of_supply(*tables))
    assert {k: v[0] for k, v in net.items()} == {
        ("2024-01-06", 1, 1): D("20.00"), ("2024-01-06", 2, 1): D("40.00"),
        ("2024-01-06", 2, 2): D("5.00"), ("2024-01-06", 3, 1): D("0.00"),
        ("2024-01-06", 3, 2): D("0.00"), ("2024-01-13", 1, 1): D("0.00")}
    assert {k: v[0] for k, v in frac.items()} == {
        ("2024-01-06", 1, 1): D("2.73"), ("2024-01-06", 2, 1): D("2.00"),
        ("2024-01-06", 2, 2): D("0.50"), ("2024-01-06", 3, 1): None,
        ("2024-01-06", 3, 2): None, ("2024-01-13", 1, 1): D("0.83")}


def test_fact_plan_scans_sales_once_with_pruned_columns(spark):
    from helpers import data_dir

    from shelfline import reports
    plan = reports.weekly_fact(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    sales_scans = [line for line in plan.splitlines()
                   if "FileScan parquet" in line and "retail_sales" in line]
    assert len(sales_scans) == 1
    assert "trans_time" not in sales_scans[0] and "ship_cost" not in sales_scans[0]
