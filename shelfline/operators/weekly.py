"""The weekly fact: thirteen sales and stock metrics per week end, product and store.

Plan (one pass over sales):

1. ``match_lines`` joins each sales line to its calendar day (Spark broadcasts the
   calendar while it is small) and to the same-day inventory row(s). Inner
   joins drop lines outside the calendar or without same-day stock; repeated
   rows repeat matches.
   Both sides meet by K, so that their one shuffle also serves the totals.
2. ``merged_lines`` adds the per-line flags. Flags compare each line with the
   day's stock, so lines are never pre-aggregated by day before this step.
3. ``weekly_totals`` is a single ``groupBy(K).agg`` for all additive metrics,
   computed where the lines already are.
4. ``week_end_stock`` keeps inventory rows dated on a week-end Saturday
   (a semi-join with the calendar's Saturdays) and picks one row
   per key with ``max(struct(on_hand, on_order))``.
5. The totals and the closing stock are both hash-partitioned on K, so the
   final join on K adds no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date
from shelfline.functions.money import round_money, round_ratio, truncated_ratio
from shelfline.schemas import WEEKLY_FACT_COLUMNS, WEEKLY_KEY

K = list(WEEKLY_KEY)

MERGED_COLUMNS = [
    "prod_key", "store_key", "trans_dt", "sales_qty", "sales_price", "sales_amt",
    "sales_cost", "day_of_wk_num", "end_day_of_wk", "inventory_on_hand_qty",
    "inventory_on_order_qty", "out_of_stock_flg", "low_stock_flg", "low_stock_amt",
    "no_stock_amt", "stock_event_score",
]


# Additive weekly totals and the merged-line column each one sums.
ADDITIVE = {
    "sum_qty": "sales_qty",
    "sum_amt": "sales_amt",
    "sum_cost": "sales_cost",
    "no_stock_instance": "out_of_stock_flg",
    "total_low_stock_impact": "stock_event_score",
    "potential_low_stock_impact": "low_stock_amt",
    "no_stock_impact": "no_stock_amt",
    "low_stock_instances": "low_stock_flg",
}


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Calendar rows keyed by ``trans_dt`` for matching sales lines (duplicates kept)."""
    return calendar.select(F.col("cal_dt").alias("trans_dt"), "day_of_wk_num")


def inventory_days(inventory: DataFrame) -> DataFrame:
    """Inventory rows keyed by their week, product and store, with their day as ``stock_dt``."""
    return inventory.select(
        week_end_date("cal_dt").alias("end_day_of_wk"), "prod_key", "store_key",
        F.col("cal_dt").alias("stock_dt"),
        "inventory_on_hand_qty", "inventory_on_order_qty", "out_of_stock_flg")


def match_lines(sales: DataFrame, inventory: DataFrame, calendar: DataFrame,
                extra_sales_columns: tuple[str, ...] = ()) -> DataFrame:
    """Sales lines with their week end, joined to their calendar day and same-day inventory rows.

    Lines meet the few stock rows of their week, and the day is compared there:
    a shuffle by day would have to be followed by another one for weekly totals.
    Inventory is never broadcast, as it is many times larger in memory than stored.
    """
    lines = sales.select(
        *extra_sales_columns, "prod_key", "store_key", "trans_dt",
        "sales_qty", "sales_price", "sales_amt", "sales_cost")
    lines = lines.join(calendar_days(calendar), "trans_dt", "inner")
    return (lines.withColumn("end_day_of_wk", week_end_date("trans_dt"))
            .join(inventory_days(inventory).hint("merge"), K, "inner")
            .where(F.date_diff("trans_dt", "stock_dt") == 0).drop("stock_dt"))


def low_stock_flag(on_hand: Column, qty: Column) -> Column:
    """1 when stock on hand is strictly below the line's quantity, else 0 (nulls too)."""
    return F.when(on_hand < qty, F.lit(1)).otherwise(F.lit(0))


def amount_when(flag: Column, amount: Column) -> Column:
    """The line's amount when ``flag`` is exactly 1, otherwise 0."""
    return F.when(flag == 1, amount).otherwise(F.lit(0)).cast("decimal(38,2)")


def with_line_flags(matched: DataFrame) -> DataFrame:
    low = low_stock_flag(F.col("inventory_on_hand_qty"), F.col("sales_qty"))
    return (matched
            .withColumn("low_stock_flg", low)
            .withColumn("low_stock_amt", amount_when(F.col("low_stock_flg"), F.col("sales_amt")))
            .withColumn("no_stock_amt", amount_when(F.col("out_of_stock_flg"), F.col("sales_amt")))
            .withColumn("stock_event_score", F.col("low_stock_flg") + F.col("out_of_stock_flg")))


def merged_lines(sales: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per match of a sales line with its calendar day and same-day stock."""
    return with_line_flags(match_lines(sales, inventory, calendar)).select(*MERGED_COLUMNS)


def weekly_totals(merged: DataFrame, *extra: Column) -> DataFrame:
    """All additive weekly metrics in one aggregation over the merged lines.

    ``extra`` aggregate columns are computed in the same pass.
    """
    return merged.groupBy(*K).agg(
        *[F.sum(source).alias(name) for name, source in ADDITIVE.items()], *extra)


def week_ends(calendar: DataFrame) -> DataFrame:
    """The distinct Saturdays on or after some calendar date (bounded by the calendar)."""
    return calendar.select(week_end_date("cal_dt").alias("end_day_of_wk")).distinct()


def week_end_stock(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Closing and on-order stock from the inventory row dated on each week's Saturday.

    When several rows share a key, the greatest on-hand wins, then the greatest
    on-order; ``max`` over a struct orders nulls below any value.
    """
    saturday_rows = (inventory
                     .where(F.col("prod_key").isNotNull() & F.col("store_key").isNotNull()
                            & (F.dayofweek("cal_dt") == 7))
                     .select(F.col("cal_dt").alias("end_day_of_wk"), "prod_key", "store_key",
                             "inventory_on_hand_qty", "inventory_on_order_qty"))
    on_week_end = saturday_rows.join(week_ends(calendar),
                                     "end_day_of_wk", "left_semi")
    best = F.max(F.struct("inventory_on_hand_qty", "inventory_on_order_qty")).alias("best")
    return on_week_end.groupBy(*K).agg(best).select(
        *K,
        F.col("best.inventory_on_hand_qty").alias("end_week_inventory"),
        F.col("best.inventory_on_order_qty").alias("end_week_order_qty"),
    )


def metric_columns(prefix: str = "") -> list[Column]:
    """The thirteen metric columns from additive totals named ``{prefix}sum_qty`` etc.

    Closing stock (``end_week_inventory``, ``end_week_order_qty``) is shared.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    qty = round_money(c("sum_qty"))
    return [
        qty.alias("total_sales_qty"),
        round_money(c("sum_amt")).alias("total_sales_amt"),
        round_money(c("sum_cost")).alias("total_sales_cost"),
        round_ratio(c("sum_amt"), c("sum_qty")).alias("avg_sales_price"),
        F.round(c("no_stock_instance") / F.lit(7) * F.lit(100), 2).alias("percentage_store_stock"),
        c("no_stock_instance").alias("no_stock_instance"),
        F.col("end_week_inventory"),
        F.col("end_week_order_qty"),
        c("total_low_stock_impact").alias("total_low_stock_impact"),
        c("potential_low_stock_impact").alias("potential_low_stock_impact"),
        c("no_stock_impact").alias("no_stock_impact"),
        c("low_stock_instances").alias("low_stock_instances"),
        truncated_ratio(F.col("end_week_inventory"), qty).alias("weeks_of_supply"),
    ]


def finish_weekly(totals: DataFrame) -> DataFrame:
    """Rounded and derived columns of the weekly fact, in published column order."""
    return totals.select(
        *K, *metric_columns(),
        *[c for c in totals.columns if c == "has_week_end_stock"],
    )


def weekly_fact(sales: DataFrame, inventory: DataFrame, calendar: DataFrame,
                keep_groups_without_stock: bool = False) -> DataFrame:
    """The weekly fact: one row per (end_day_of_wk, prod_key, store_key).

    Groups without an inventory row dated on their Saturday are dropped, as
    the published fact does; with ``keep_groups_without_stock`` they are kept
    with null closing stock and a ``has_week_end_stock`` column.
    """
    totals = weekly_totals(merged_lines(sales, inventory, calendar))
    stock = week_end_stock(inventory, calendar)
    if keep_groups_without_stock:
        stock = stock.withColumn("has_week_end_stock", F.lit(True))
        joined = totals.join(stock, K, "left").withColumn(
            "has_week_end_stock", F.coalesce(F.col("has_week_end_stock"), F.lit(False)))
    else:
        joined = totals.join(stock, K, "inner")
    fact = finish_weekly(joined)
    if not keep_groups_without_stock:
        fact = fact.select(*WEEKLY_FACT_COLUMNS)
    return fact


def weekly_transaction_counts(sales: DataFrame, inventory: DataFrame,
                              calendar: DataFrame) -> DataFrame:
    """Matched lines and distinct baskets per week, product and store."""
    matched = match_lines(sales, inventory, calendar, extra_sales_columns=("trans_id",))
    return (matched.groupBy(*K)
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("trans_id").alias("basket_count")))
