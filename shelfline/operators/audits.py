"""Data-quality audits of the sales and inventory feeds.

Every audit is distributed: repeated rows are found by sorting, which needs
less memory than a table of all rows, and per-series work (gaps, streaks) runs
in windows partitioned by store and product after de-duplicating to one row per
day, so a partition never holds more rows than the series has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date
from shelfline.schemas import column_names

SATURDAY_BIT = 1 << 6


def _day_bit(d: Column) -> Column:
    """Bit of a weekday in a seven-bit week mask: Sunday is bit 0, Saturday bit 6."""
    return F.call_function("shiftleft", F.lit(1), F.dayofweek(d) - 1)


def dropped_sales_audit(sales: DataFrame, inventory: DataFrame,
                        calendar: DataFrame) -> DataFrame:
    """Every sales line the weekly fact leaves out, with the first reason it drops.

    Reasons, in order: ``null_key``, ``outside_calendar``, ``no_day_stock`` and
    ``no_week_end_stock``. Inventory is summarised as one seven-bit mask of
    stocked days per product, store and week, so both stock checks need a
    single join of the sales lines.
    """
    lines = (sales.select("trans_id", "prod_key", "store_key", "trans_dt", "sales_qty",
                          "sales_amt")
             .withColumn("end_day_of_wk", week_end_date("trans_dt")))
    in_calendar = (
        calendar.select(F.col("cal_dt").alias("trans_dt")).distinct()
        .withColumn("in_calendar", F.lit(True)))
    stock_weeks = (inventory
                   .where(F.col("prod_key").isNotNull() & F.col("store_key").isNotNull()
                          & F.col("cal_dt").isNotNull())
                   .groupBy("prod_key", "store_key",
                            week_end_date("cal_dt").alias("end_day_of_wk"))
                   .agg(F.bit_or(_day_bit(F.col("cal_dt"))).alias("stock_days")))
    joined = (lines.join(in_calendar, "trans_dt", "left")
              .join(stock_weeks, ["prod_key", "store_key", "end_day_of_wk"], "left"))
    mask = F.coalesce(F.col("stock_days"), F.lit(0))
    reason = (F.when(F.col("prod_key").isNull() | F.col("store_key").isNull()
                     | F.col("trans_dt").isNull(), F.lit("null_key"))
              .when(F.col("in_calendar").isNull(), F.lit("outside_calendar"))
              .when(mask.bitwiseAND(_day_bit(F.col("trans_dt"))) == 0, F.lit("no_day_stock"))
              .when(mask.bitwiseAND(F.lit(SATURDAY_BIT)) == 0, F.lit("no_week_end_stock")))
    return (joined.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("trans_id", "prod_key", "store_key", "trans_dt", "sales_qty", "sales_amt",
                    "end_day_of_wk", "reason"))


def inventory_duplicate_keys(inventory: DataFrame) -> DataFrame:
    """Inventory keys (day, store, product) held by two or more rows.

    Nearly every key is held once, so rows are sorted, which needs little
    memory, instead of counted in a table of all keys; equal rows stand side by
    side and only the repeated ones are aggregated.
    """
    key = ["cal_dt", "store_key", "prod_key"]
    rest = [c for c in column_names("inventory") if c not in key]
    sorted_rows = Window.partitionBy(*key).orderBy(*rest)
    numbered = inventory.select(*key, F.row_number().over(sorted_rows).alias("n"),
                                F.dense_rank().over(sorted_rows).alias("n_distinct"))
    return (numbered.where("n > 1").groupBy(*key)
            .agg(F.max("n").cast("bigint").alias("row_count"),
                 F.max("n_distinct").cast("bigint").alias("distinct_rows"))
            .withColumn("conflicting", F.col("distinct_rows") > 1))


def sales_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Distinct sales rows (all twelve columns, nulls equal) that occur two or more times.

    Few lines repeat, so copies are numbered in sorted rows and only they are aggregated.
    """
    cols = column_names("sales")
    copy = F.row_number().over(Window.partitionBy(*cols).orderBy(cols[0]))
    return (sales.select(*cols, copy.alias("copy")).where("copy > 1").groupBy(*cols)
            .agg(F.max("copy").cast("bigint").alias("copies")))


def _series_days(inventory: DataFrame, condition: Column | None = None) -> DataFrame:
    """Distinct (store_key, prod_key, cal_dt) with non-null parts, optionally filtered."""
    rows = inventory.where(F.col("store_key").isNotNull() & F.col("prod_key").isNotNull()
                           & F.col("cal_dt").isNotNull())
    if condition is not None:
        rows = rows.where(condition)
    return rows.select("store_key", "prod_key", "cal_dt").distinct()


def inventory_gap_days(inventory: DataFrame) -> DataFrame:
    """Days inside each store and product's inventory history with no inventory row.

    Only the missing days are generated: each present day is paired with the
    next present day and the dates strictly between them are emitted.
    """
    series = Window.partitionBy("store_key", "prod_key").orderBy("cal_dt")
    days = _series_days(inventory).withColumn("next_dt", F.lead("cal_dt").over(series))
    gaps = days.where(F.date_diff("next_dt", "cal_dt") > 1)
    return gaps.select(
        "store_key", "prod_key",
        F.explode(F.sequence(F.date_add("cal_dt", 1), F.date_sub("next_dt", 1)))
        .alias("missing_dt"))


def flag_stock_mismatch(inventory: DataFrame) -> DataFrame:
    """Inventory rows whose out-of-stock flag contradicts the quantity on hand."""
    flag, on_hand = F.col("out_of_stock_flg"), F.col("inventory_on_hand_qty")
    wrong = ((flag == 1) & (on_hand > 0)) | ((flag == 0) & (on_hand == 0))
    return (inventory.where(wrong)
            .select("cal_dt", "store_key", "prod_key", "inventory_on_hand_qty",
                    "out_of_stock_flg"))


def stockout_streaks(inventory: DataFrame) -> DataFrame:
    """Maximal runs of consecutive out-of-stock days per store and product.

    Gaps and islands: consecutive days share ``day number - row number``.
    """
    series = Window.partitionBy("store_key", "prod_key").orderBy("cal_dt")
    days = _series_days(inventory, F.col("out_of_stock_flg") == 1)
    island = F.date_diff("cal_dt", F.lit("1970-01-01").cast("date")) - F.row_number().over(series)
    return (days.withColumn("island", island)
            .groupBy("store_key", "prod_key", "island")
            .agg(F.min("cal_dt").alias("start_dt"), F.max("cal_dt").alias("end_dt"))
            .select("store_key", "prod_key", "start_dt", "end_dt",
                    (F.date_diff("end_dt", "start_dt") + 1).cast("int").alias("days")))
