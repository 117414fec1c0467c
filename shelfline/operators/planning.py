"""Reports for planning stock and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date
from shelfline.operators.weekly import K, merged_lines, week_end_stock

SERIES = ["store_key", "prod_key"]


def store_week_sell_through(sales: DataFrame, inventory: DataFrame,
                            calendar: DataFrame) -> DataFrame:
    """Units sold as a share of the units available, per week and store.

    Available are the units sold and the closing stock, unsold products
    included. Products without stock counted on the Saturday are left out.
    """
    sold = (merged_lines(sales, inventory, calendar).groupBy(*K)
            .agg(F.sum("sales_qty").alias("units")))
    per_store = (week_end_stock(inventory, calendar).join(sold, K, "left")
                 .groupBy("end_day_of_wk", "store_key")
                 .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(38,2)")
                      .alias("units_sold"),
                      F.coalesce(F.sum("end_week_inventory"), F.lit(0)).cast("decimal(38,2)")
                      .alias("closing_stock")))
    available = (F.col("closing_stock") + F.col("units_sold")).cast("decimal(38,2)")
    return per_store.withColumn("units_available", available).withColumn(
        "sell_through", F.try_divide(F.col("units_sold").cast("double"),
                                     F.col("units_available").cast("double")))


def lost_sales_estimate(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units and revenue that stock-outs cost, per week, product and store.

    An out-of-stock day loses what the product sells there on a normal day (the
    mean over days in stock) less what it still sold, and never less than
    nothing. Lost units are valued at the mean price of days in stock.

    Stock rows and sales lines of a store and product are sorted by day together,
    so that each line learns its day's stock without a table of all days in memory.
    """
    key = [*SERIES, "cal_dt"]
    flags = inventory.where(F.col("out_of_stock_flg").isin(0, 1)).select(
        *key, F.col("out_of_stock_flg").alias("out"))
    lines = sales.select(*SERIES, F.col("trans_dt").alias("cal_dt"), "sales_qty", "sales_amt")
    rows = (flags.unionByName(lines, allowMissingColumns=True).dropna(subset=key)
            .repartition(*SERIES))
    before = F.lag("cal_dt").over(Window.partitionBy(*SERIES).orderBy("cal_dt"))
    days = (rows.withColumn("new_day", ~before.eqNullSafe(F.col("cal_dt")))
            .withColumn("out", F.max("out").over(Window.partitionBy(*key)))
            .where(F.col("out").isNotNull()))
    # One row for each day out of stock, and one without a day for all days in stock.
    sold = (days.groupBy(*SERIES, F.when(F.col("out") == 1, F.col("cal_dt")).alias("cal_dt"))
            .agg(F.count_if("new_day").alias("days"),
                 F.coalesce(F.sum("sales_qty"), F.lit(0)).alias("units"),
                 F.coalesce(F.sum("sales_amt"), F.lit(0)).alias("amt")))
    series = Window.partitionBy(*SERIES)
    usual = sold.select(
        *key, F.col("units").cast("double").alias("units"),
        *[F.max(F.when(F.col("cal_dt").isNull(), F.col(c))).over(series).alias(f"stocked_{c}")
          for c in ("units", "amt", "days")])
    normal = F.try_divide(F.col("stocked_units").cast("double"), F.col("stocked_days"))
    price = F.try_divide(F.col("stocked_amt").cast("double"), F.col("stocked_units").cast("double"))
    lost = F.when(normal.isNotNull(), F.greatest(normal - F.col("units"), F.lit(0.0)))
    return (usual.where(F.col("cal_dt").isNotNull())
            .groupBy(week_end_date("cal_dt").alias("end_day_of_wk"), "prod_key", "store_key")
            .agg(F.count(F.lit(1)).alias("out_of_stock_days"), F.sum(lost).alias("lost_units"),
                 F.first(price).alias("price"))
            .select(*K, "out_of_stock_days", "lost_units",
                    (F.col("lost_units") * F.col("price")).alias("lost_amt")))


def stock_balance(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """What changed each store and product's stock from one day to the next.

    Opening stock plus what was received, less what was sold, wasted or went
    missing, is the closing stock. Receipts and missing stock are not recorded;
    they are the change that sales and waste leave unexplained. Days whose own
    or previous closing stock is unknown are left out. Restated stock counts at
    its greatest, and sales lines that were sent again count once.

    Restated and repeated rows are found by sorting, as nearly all rows differ and
    a table of them would need more memory. One sort of each side serves all steps.
    """
    key = [*SERIES, "cal_dt"]
    day = Window.partitionBy(*key)
    quantity = lambda c: c.cast("decimal(38,2)")
    none = F.lit(0)
    greatest_first = day.orderBy(F.desc("inventory_on_hand_qty"))
    stock = (inventory.dropna(subset=key).repartition(*SERIES)
             .withColumn("_place", F.row_number().over(greatest_first))
             .withColumn("wasted_qty", F.coalesce(F.max("waste_qty").over(day), none))
             .withColumnRenamed("inventory_on_hand_qty", "closing_qty")
             .where("_place = 1 AND closing_qty IS NOT NULL")
             .select(*key, "closing_qty", "wasted_qty"))
    before = Window.partitionBy(*SERIES).orderBy("cal_dt")
    days = (stock.withColumn("opening_qty", F.lag("closing_qty").over(before))
            .withColumn("_since", F.date_diff("cal_dt", F.lag("cal_dt").over(before)))
            .where("_since = 1"))
    lines = sales.dropna(subset=[*SERIES, "trans_dt"]).withColumnRenamed("trans_dt", "cal_dt")
    alike_together = day.orderBy(*[c for c in lines.columns if c not in key])
    # Copies of a line share its rank, which is the place of the first one.
    first_copy = F.col("_place") == F.col("_rank")
    sold = (lines.repartition(*key)
            .withColumns({"_place": F.row_number().over(alike_together),
                          "_rank": F.rank().over(alike_together)})
            .withColumn("sold_qty", F.sum(F.when(first_copy, F.col("sales_qty"))).over(day))
            .where("_place = 1").select(*key, "sold_qty"))
    counted = days.join(sold, key, "left").withColumn(
        "sold_qty", F.coalesce("sold_qty", none))
    rest = (F.col("closing_qty") - F.col("opening_qty") + F.col("sold_qty")
            + F.col("wasted_qty"))
    return counted.select(
        "cal_dt", *SERIES, *[quantity(c).alias(name) for name, c in {
            "opening_qty": F.col("opening_qty"), "sold_qty": F.col("sold_qty"),
            "wasted_qty": F.col("wasted_qty"), "received_qty": F.greatest(rest, none),
            "missing_qty": F.greatest(-rest, none), "closing_qty": F.col("closing_qty")}.items()])


def basket_product_pairs(sales: DataFrame) -> DataFrame:
    """Products bought together, with how much more often than by chance (lift).

    Each basket pairs only the products it holds, and the pairs are counted
    before they are shuffled.
    """
    held = (sales.where(F.col("trans_id").isNotNull() & F.col("prod_key").isNotNull()
                        & (F.col("sales_qty") > 0))
            .select("trans_id", "prod_key").distinct())
    per_product = held.groupBy("prod_key").agg(F.count(F.lit(1)).alias("baskets"))
    total = held.agg(F.count_distinct("trans_id").alias("all_baskets"))
    a = held.withColumnRenamed("prod_key", "prod_a")
    b = held.withColumnRenamed("prod_key", "prod_b")
    pairs = (a.join(b, "trans_id").where("prod_a < prod_b").groupBy("prod_a", "prod_b")
             .agg(F.count(F.lit(1)).alias("baskets_both")))
    counted = (pairs
               .join(per_product.toDF("prod_a", "baskets_a"), "prod_a")
               .join(per_product.toDF("prod_b", "baskets_b"), "prod_b")
               .withColumn("all_baskets", total.scalar()))
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return counted.select("prod_a", "prod_b", "baskets_both", "baskets_a", "baskets_b",
                          (F.col("baskets_both") * F.col("all_baskets") / chance).alias("lift"))
