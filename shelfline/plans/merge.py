"""Upsert newly arrived sales lines into a published weekly fact table.

Only the weekly keys that the new lines touch are recomputed, from every
sales line of those keys, so applying the same batch twice gives the same
table. The rewritten rows are staged first (a table cannot be read and
overwritten in one job), then only the touched week partitions are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.revisions import lines_of_keys, touched_keys
from shelfline.operators.weekly import K, weekly_fact
from shelfline.sources.fact_store import PARTITION, overwrite_weeks, read_fact_table


def merge_sales_batch(spark: SparkSession, table_path: str, new_lines: DataFrame,
                      all_sales: DataFrame, inventory: DataFrame, calendar: DataFrame,
                      staging_path: str) -> DataFrame:
    """Upsert the weeks touched by ``new_lines`` and return the merged table.

    ``all_sales`` is the sales table including the new lines; ``staging_path``
    is a new folder on shared storage for the rewritten partitions.
    """
    touched = touched_keys(new_lines, inventory, calendar).persist()
    first, last = touched.agg(F.min(PARTITION), F.max(PARTITION)).first()
    if first is None:
        touched.unpersist()
        return read_fact_table(spark, table_path)
    # Only the days of the touched weeks are read again.
    days = (F.lit(first - dt.timedelta(days=6)), F.lit(last))
    sales = all_sales.where(F.col("trans_dt").between(*days))
    stock = inventory.where(F.col("cal_dt").between(*days))
    recomputed = weekly_fact(lines_of_keys(sales, touched), stock, calendar)
    weeks = touched.select(PARTITION).distinct()
    kept = (read_fact_table(spark, table_path)
            .join(weeks, PARTITION, "left_semi")
            .join(touched, K, "left_anti"))
    rewritten = kept.unionByName(recomputed)
    (rewritten.write.mode("overwrite").option("compression", "gzip")
     .partitionBy(PARTITION).parquet(staging_path))
    touched.unpersist()
    overwrite_weeks(read_fact_table(spark, staging_path), table_path)
    return read_fact_table(spark, table_path)
