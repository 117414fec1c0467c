"""The basket cube against exact counts."""

from __future__ import annotations

from helpers import data_dir
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date
from shelfline.operators.reporting import product_categories, store_markets
from shelfline.plans import baskets
from shelfline.sources.tables import read_retail


def test_cube_is_close_to_exact_counts_and_grows_by_batches(spark, scratch):
    sales, product, store = (read_retail(spark, data_dir("odd"), t)
                             for t in ("sales", "product", "store"))
    day = F.lit("2023-11-30").cast("date")
    older = sales.where((F.col("trans_dt") <= day) | F.col("trans_dt").isNull())
    for batch, lines in (("older", older), ("newer", sales.where(F.col("trans_dt") > day)),
                         ("newer", sales.where(F.col("trans_dt") > day))):
        baskets.add_sales(lines, product, store, scratch, batch)
    cube = baskets.basket_cube(spark, scratch)
    keys = [c for c in cube.columns if c != "baskets"]
    got = {tuple(r)[:-1]: r.baskets for r in cube.select(*keys, "baskets").collect()}

    exact = (sales.dropna(subset=["trans_id", "prod_key", "store_key", "trans_dt"])
             .join(product_categories(product), "prod_key", "left")
             .join(store_markets(store), "store_key", "left")
             .withColumn("end_day_of_wk", week_end_date("trans_dt"))
             .cube("end_day_of_wk", "market_key", "category_name")
             .agg(*[(F.grouping(c) == 1).alias(f"all_{c}") for c in
                    ("end_day_of_wk", "market_key", "category_name")],
                  F.count_distinct("trans_id").alias("n")))
    wanted = {tuple(r)[:-1]: r.n for r in exact.collect()}
    assert got.keys() == wanted.keys() and len(got) > 100
    assert all(abs(got[key] - n) <= max(1, 0.05 * n) for key, n in wanted.items())
