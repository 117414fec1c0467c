"""Keep the history of stores and products, and label sales with what held on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.history import as_of, versions

#: Attributes that a sale takes from each dimension, with their names beside it.
STORE_ATTRIBUTES = {"valid_from": "store_snapshot_dt", "addr": "addr", "city": "city",
                    "postal_zip_cd": "postal_zip_cd", "market_name": "market_name"}
PRODUCT_ATTRIBUTES = {"valid_from": "product_snapshot_dt", "prod_name": "prod_name",
                      "status_code_name": "status_code_name", "category_name": "category_name"}


def attributes_at_sale(spark: SparkSession, lines: DataFrame, sales: DataFrame,
                       root: str) -> DataFrame:
    """Every sales line with the store and product attributes of its day.

    Writes all versions of each store and product, with the first and last day
    that they hold, to ``{root}/store`` and ``{root}/product``.
    """
    labelled = sales.select("trans_id", "prod_key", "store_key", "trans_dt", "sales_qty", "sales_amt")
    for table, key, attributes in (("store", "store_key", STORE_ATTRIBUTES),
                                   ("product", "prod_key", PRODUCT_ATTRIBUTES)):
        versions(lines, table, key).write.mode("overwrite").parquet(f"{root}/{table}")
        history = spark.read.parquet(f"{root}/{table}")
        labelled = as_of(labelled, history, key, "trans_dt", attributes)
    return labelled
