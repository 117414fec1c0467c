from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest
from helpers import assert_same_rows, data_dir, duck_rows
from pyspark.sql import functions as F

from shelfline import reports, schemas
from shelfline.operators import audits_sql, planning_sql, reporting_sql, weekly_sql
from shelfline.operators.audits import sales_duplicate_lines
from shelfline.operators.planning import stock_balance
from shelfline.operators.revisions import earlier_batch, touched_keys
from shelfline.operators.weekly import weekly_fact
from shelfline.plans.merge import merge_sales_batch
from shelfline.sources.fact_store import write_fact_table

CASES = [
    (reports.weekly_fact, weekly_sql.WEEKLY_FACT_SQL),
    (reports.merged_lines, weekly_sql.MERGED_LINES_SQL),
    (reports.week_end_stock, weekly_sql.WEEK_END_STOCK_SQL),
    (reports.weekly_fact_with_gaps, weekly_sql.WEEKLY_FACT_WITH_GAPS_SQL),
    (reports.weekly_transaction_counts, weekly_sql.WEEKLY_TRANSACTION_COUNTS_SQL),
    (reports.out_of_stock_day_ratio, weekly_sql.OUT_OF_STOCK_DAY_RATIO_SQL),
    (reports.net_low_stock_impact, weekly_sql.NET_LOW_STOCK_IMPACT_SQL),
    (reports.fractional_weeks_of_supply, weekly_sql.FRACTIONAL_WEEKS_OF_SUPPLY_SQL),
    (reports.fact_revisions, weekly_sql.FACT_REVISIONS_SQL),
    (reports.weekly_star_view, reporting_sql.WEEKLY_STAR_VIEW_SQL),
    (reports.category_week_rollup, reporting_sql.CATEGORY_WEEK_ROLLUP_SQL),
    (reports.market_week_rollup, reporting_sql.MARKET_WEEK_ROLLUP_SQL),
    (reports.top_low_stock_products, reporting_sql.TOP_LOW_STOCK_PRODUCTS_SQL),
    (reports.dropped_sales_audit, audits_sql.DROPPED_SALES_AUDIT_SQL),
    (reports.inventory_duplicate_keys, audits_sql.INVENTORY_DUPLICATE_KEYS_SQL),
    (reports.sales_duplicate_lines, audits_sql.SALES_DUPLICATE_LINES_SQL),
    (reports.inventory_gap_days, audits_sql.INVENTORY_GAP_DAYS_SQL),
    (reports.flag_stock_mismatch, audits_sql.FLAG_STOCK_MISMATCH_SQL),
    (reports.stockout_streaks, audits_sql.STOCKOUT_STREAKS_SQL),
    (reports.store_week_sell_through, planning_sql.STORE_WEEK_SELL_THROUGH_SQL),
    (reports.lost_sales_estimate, planning_sql.LOST_SALES_ESTIMATE_SQL),
    (reports.stock_balance, planning_sql.STOCK_BALANCE_SQL),
    (reports.basket_product_pairs, planning_sql.BASKET_PRODUCT_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, report, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(report(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_equals_fact_over_all_lines(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(reports.weekly_fact_merge(spark, folder), weekly_sql.WEEKLY_FACT_SQL, folder)


def test_merge_twice_changes_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    sales, inventory, calendar = reports._facts(spark, folder)
    threshold = reports.newest_tenth_threshold(sales)
    later = sales.where(~earlier_batch(F.col("trans_id"), threshold))
    earlier = sales.where(earlier_batch(F.col("trans_id"), threshold))
    table = f"{scratch}/fact"
    write_fact_table(weekly_fact(earlier, inventory, calendar), table)
    for attempt in ("first", "again"):
        merged = merge_sales_batch(spark, table, later, sales, inventory, calendar,
                                   f"{scratch}/{attempt}")
        assert_same_rows(merged, weekly_sql.WEEKLY_FACT_SQL, folder)


def test_distinct_products_within_five_percent(spark):
    folder = data_dir("odd")
    exact_cols, exact = duck_rows(
        "SELECT CAST(trans_dt + CAST(6 - dayofweek(trans_dt) AS INTEGER) AS DATE), store_key, "
        "count(DISTINCT prod_key) FROM retail_sales WHERE prod_key IS NOT NULL "
        "AND store_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY 1, 2", folder)
    want = {(str(w), s): n for w, s, n in exact}
    got = {(str(r[0]), r[1]): r[2]
           for r in reports.approx_weekly_distinct_products(spark, folder).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_units_quantiles_rank_error(spark):
    folder = data_dir("sf0.001")
    _, rows = duck_rows(f"SELECT prod_key, total_sales_qty FROM ({weekly_sql.WEEKLY_FACT_SQL}) f "
                        "WHERE total_sales_qty IS NOT NULL", folder)
    values: dict[int, list] = {}
    for prod, qty in rows:
        values.setdefault(prod, []).append(qty)
    result = {r["prod_key"]: r for r in reports.weekly_units_quantiles(spark, folder).collect()}
    assert set(result) == set(values)
    for prod, vals in values.items():
        vals.sort()
        n = len(vals)
        row = result[prod]
        assert row["weeks"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            exact_rank = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack, (prod, q, got)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_totals_add_no_shuffle(spark):
    lines = _plan(reports.weekly_fact(spark, data_dir("sf0.001"))).splitlines()
    partial = next(i for i, line in enumerate(lines) if "partial_sum(sales_qty" in line)
    assert "HashAggregate" in lines[partial - 1]


def test_touched_keys_are_found_where_lines_meet_stock(spark):
    tables = [reports.read_retail(spark, data_dir("sf0.001"), t)
              for t in ("sales", "inventory", "calendar")]
    assert "Exchange" not in _plan(touched_keys(*tables)).split("Join")[0]


@pytest.mark.parametrize("report", [reports.inventory_duplicate_keys, reports.lost_sales_estimate,
                                    reports.sales_duplicate_lines, reports.stock_balance])
def test_tasks_that_read_files_hold_no_table_of_keys(spark, report):
    assert "Aggregate" not in _plan(report(spark, data_dir("sf0.001"))).split("Exchange")[-1]


def test_repeated_lines_are_equal_in_every_column_nulls_too(spark):
    # Made-up sales lines: three copies full of nulls, two plain ones, and near copies of both.
    line = (1, 7, 3, dt.date(2024, 1, 2), 900, *[D("2.00")] * 7)
    unknown = (1, None, None, None, None, D("2.00"), *[None] * 6)
    rows = [unknown, line, (*line[:11], None), unknown, (2, *unknown[1:]), line, unknown]
    sales = spark.createDataFrame(rows, schemas.table_schema("sales"))
    assert {tuple(r) for r in sales_duplicate_lines(sales).collect()} == {(*line, 2), (*unknown, 3)}
    assert sales_duplicate_lines(sales.limit(0)).count() == 0


def test_stock_balance_with_restated_stock_and_repeated_lines(spark):
    # Made-up rows of one product: (day, on hand, wasted) and (basket, day, units, price).
    day = lambda n: n and dt.date(2024, 1, n)
    stock = [(1, 5, None), (1, 8, None), (1, None, 1), (2, None, 2), (2, 6, None), (3, None, 9),
             (4, 3, None), (5, 4, None), (None, 7, None)]
    lines = [(1, 2, 1, None), (1, 2, 1, None), (1, 2, 1, 3), (2, 2, None, None), (3, 2, -4, None),
             (4, None, 9, None), (5, 3, 9, None), (None, 5, None, None)]
    inventory = spark.createDataFrame(
        [(day(n), 3, 7, *[None if x is None else D(x) for x in (held, 0)], None,
          None if wasted is None else D(wasted), None, None) for n, held, wasted in stock]
        + [(day(2), None, 7, D(1), *[None] * 5)], schemas.table_schema("inventory"))
    sales = spark.createDataFrame(
        [(basket, 7, 3, day(n), None, None if units is None else D(units),
          None if price is None else D(price), *[None] * 5) for basket, n, units, price in lines],
        schemas.table_schema("sales"))
    got = {r["cal_dt"].day: [int(x) for x in r[3:]] for r in stock_balance(sales, inventory).collect()}
    # Opening, sold, wasted, received, missing, closing.
    assert got == {2: [8, -2, 2, 0, 2, 6], 5: [3, 0, 0, 1, 0, 4]}
    assert stock_balance(sales, inventory.limit(0)).count() == 0
