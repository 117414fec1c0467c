"""Distinct baskets for every mix of week, market and category, kept up to date by the day.

A basket holds several categories, so counts cannot be added up. Sketches can:
each batch of sales leaves one sketch for each week, market and category, and
the dashboard's subtotals are unions of these, without reading sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date
from shelfline.operators.reporting import product_categories, store_markets

LOG2_SIZE = 14  # of the sketches: a standard error of 0.8 %
GROUPS = {"end_day_of_wk": "all_weeks", "market_key": "all_markets",
          "category_name": "all_categories"}
SKETCHES = "end_day_of_wk DATE, market_key BIGINT, category_name STRING, baskets BINARY, batch STRING"


def add_sales(sales: DataFrame, product: DataFrame, store: DataFrame, path: str, batch: str) -> None:
    """Add a batch of sales, such as a day's, to the sketches at ``path``.

    A batch sent again under its name replaces itself. Sales that are in two
    batches count once.
    """
    lines = sales.dropna(subset=["trans_id", "prod_key", "store_key", "trans_dt"])
    sketches = (lines.join(product_categories(product), "prod_key", "left")
                .join(store_markets(store), "store_key", "left")
                .groupBy(week_end_date("trans_dt").alias("end_day_of_wk"), "market_key",
                         "category_name")
                .agg(F.hll_sketch_agg("trans_id", LOG2_SIZE).alias("baskets")))
    (sketches.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def basket_cube(spark: SparkSession, path: str) -> DataFrame:
    """Baskets of every combination and subtotal; merged columns are null and marked."""
    sketches = spark.read.schema(SKETCHES).parquet(path)
    return sketches.cube(*GROUPS).agg(
        *[(F.grouping(column) == 1).alias(marker) for column, marker in GROUPS.items()],
        F.hll_sketch_estimate(F.hll_union_agg("baskets")).cast("double").alias("baskets"))
