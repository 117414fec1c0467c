"""Metrics as the metrics documentation defines them.

The published weekly fact keeps its established definitions where the
documentation differs. These operators give the documented forms:

* out-of-stock **days** in the week over seven, whether or not anything sold;
* low-stock revenue less the value of the stock on hand;
* weeks of supply as a two-place ratio instead of a truncated integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date
from shelfline.functions.money import round_ratio
from shelfline.operators.weekly import K, merged_lines, week_end_stock, weekly_fact


def out_of_stock_day_ratio(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct out-of-stock days per week, product and store, and their share of seven.

    Inventory rows dated on a calendar day (a semi-join with the calendar)
    with non-null keys; repeated rows of a day count
    once and a null flag counts as in stock. The single distinct aggregate is
    planned with one shuffle on the weekly key.
    """
    days = calendar.select("cal_dt").distinct()
    rows = (inventory
            .where(F.col("prod_key").isNotNull() & F.col("store_key").isNotNull())
            .join(days, "cal_dt", "left_semi")
            .withColumn("end_day_of_wk", week_end_date("cal_dt")))
    out_day = F.when(F.col("out_of_stock_flg") == 1, F.col("cal_dt"))
    return (rows.groupBy(*K)
            .agg(F.count_distinct(out_day).alias("out_of_stock_days"))
            .withColumn("out_of_stock_day_ratio",
                        F.round(F.col("out_of_stock_days") / F.lit(7), 4)))


def net_low_stock_impact(sales: DataFrame, inventory: DataFrame,
                         calendar: DataFrame) -> DataFrame:
    """Low-stock revenue less the value of the stock on hand, per weekly fact row.

    A low-stock line contributes ``sales_amt - on_hand * sales_price``; other
    lines contribute 0; a term with a null operand is skipped.
    """
    merged = merged_lines(sales, inventory, calendar)
    term = F.when(F.col("low_stock_flg") == 1,
                  F.col("sales_amt") - F.col("inventory_on_hand_qty") * F.col("sales_price")
                  ).otherwise(F.lit(0))
    totals = merged.groupBy(*K).agg(F.sum(term).alias("net_term"))
    fact_keys = week_end_stock(inventory, calendar).select(*K)
    return (totals.join(fact_keys, K, "left_semi")
            .select(*K, F.round("net_term", 2).cast("decimal(38,2)").alias("net_low_stock_impact")))


def fractional_weeks_of_supply(sales: DataFrame, inventory: DataFrame,
                               calendar: DataFrame) -> DataFrame:
    """Closing stock over the week's (rounded) units sold, rounded half up to two places."""
    fact = weekly_fact(sales, inventory, calendar)
    return fact.select(*K, round_ratio("end_week_inventory", "total_sales_qty")
                       .alias("fractional_weeks_of_supply"))
