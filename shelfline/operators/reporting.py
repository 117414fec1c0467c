"""Dashboard reports over the weekly fact.

While dimensions (product, store, calendar) are small, Spark broadcasts them,
and the fact is not shuffled to be labelled. Rollups aggregate
partially before their shuffle, and the weekly top-ten uses a ranked window
that Spark limits per partition before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date


def weekly_star_view(fact: DataFrame, product: DataFrame, store: DataFrame,
                     calendar: DataFrame) -> DataFrame:
    """Label each fact row with product, store and calendar attributes.

    Left joins keep every fact row; a key held by several dimension rows
    repeats the fact row once per combination.
    """
    prod = product.select("prod_key", "prod_name", "brand_name", "category_name",
                          "subcategory_name").where(F.col("prod_key").isNotNull())
    stor = store.select("store_key", "store_desc", "city", "region",
                        "market_name").where(F.col("store_key").isNotNull())
    cal = calendar.select(F.col("cal_dt").alias("end_day_of_wk"), "yr_wk_num", "yr_mnth_num")
    return (fact
            .join(prod, "prod_key", "left")
            .join(stor, "store_key", "left")
            .join(cal, "end_day_of_wk", "left")
            .select(*fact.columns, "prod_name", "brand_name", "category_name",
                    "subcategory_name", "store_desc", "city", "region", "market_name",
                    "yr_wk_num", "yr_mnth_num"))


def product_categories(product: DataFrame) -> DataFrame:
    """One category per product key: the smallest non-null name."""
    return (product.where(F.col("prod_key").isNotNull())
            .groupBy("prod_key").agg(F.min("category_name").alias("category_name")))


def store_markets(store: DataFrame) -> DataFrame:
    """One market per store key: the smallest non-null market key."""
    return (store.where(F.col("store_key").isNotNull())
            .groupBy("store_key").agg(F.min("market_key").alias("market_key")))


def category_week_rollup(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Weekly totals per product category (the smallest non-null name of a product key)."""
    labelled = fact.join(product_categories(product), "prod_key", "left")
    return labelled.groupBy("end_day_of_wk", "category_name").agg(
        F.sum("total_sales_qty").alias("total_sales_qty"),
        F.sum("total_sales_amt").alias("total_sales_amt"),
        F.sum("total_sales_cost").alias("total_sales_cost"),
        F.sum("potential_low_stock_impact").alias("potential_low_stock_impact"),
        F.sum("no_stock_impact").alias("no_stock_impact"),
        F.sum("low_stock_instances").alias("low_stock_instances"),
        F.sum("no_stock_instance").alias("no_stock_instance"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def market_week_rollup(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Weekly totals per store market (the smallest non-null market key of a store key)."""
    labelled = fact.join(store_markets(store), "store_key", "left")
    return labelled.groupBy("end_day_of_wk", "market_key").agg(
        F.sum("total_sales_amt").alias("total_sales_amt"),
        F.sum("total_sales_cost").alias("total_sales_cost"),
        F.sum("no_stock_impact").alias("no_stock_impact"),
        F.sum("potential_low_stock_impact").alias("potential_low_stock_impact"),
        F.count_distinct("store_key").alias("stores"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def top_low_stock_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the ``k`` products with the most revenue sold from low stock.

    Ties rank the smaller product key first, so ranks run 1, 2, 3 without gaps.
    """
    per_product = (fact.groupBy("end_day_of_wk", "prod_key")
                   .agg(F.sum("potential_low_stock_impact").alias("low_stock_amt"))
                   .where(F.col("low_stock_amt") > 0))
    order = Window.partitionBy("end_day_of_wk").orderBy(F.col("low_stock_amt").desc(),
                                                        F.col("prod_key").asc())
    return (per_product.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("end_day_of_wk", "rank", "prod_key", "low_stock_amt"))


def weekly_units_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of weekly units per product.

    ``percentile_approx`` returns values of the data whose rank error is at
    most ``n / accuracy``.
    """
    qty = F.col("total_sales_qty")
    return (fact.where(qty.isNotNull())
            .groupBy("prod_key")
            .agg(F.count(qty).alias("weeks"),
                 F.percentile_approx(qty, [0.5, 0.9], accuracy).alias("q"))
            .select("prod_key", "weeks",
                    F.col("q")[0].cast("decimal(38,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(38,2)").alias("p90")))


def approx_weekly_distinct_products(sales: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct products sold per store and week (HyperLogLog sketch)."""
    lines = sales.where(F.col("prod_key").isNotNull() & F.col("store_key").isNotNull()
                        & F.col("trans_dt").isNotNull())
    return (lines.withColumn("end_day_of_wk", week_end_date("trans_dt"))
            .groupBy("end_day_of_wk", "store_key")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("prod_key", log2_size)).cast("double")
                 .alias("distinct_products")))
