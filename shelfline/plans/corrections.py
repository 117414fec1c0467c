"""Correct a published weekly fact by taking matches back instead of computing it anew.

The fact's metrics are sums over matches of a sales line, its calendar day and
its stock row, so rows that should not have counted are taken back by
subtracting the sums of their own matches. Only how many matches had a stock
flag must be kept beside the metrics: a sum over none of them is null, not 0.

Every row remembers the corrections it has had. Applying one again, also after
a stop half way, leaves those rows as they are, and as sums only add up, the
order of corrections does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.operators.audits import sales_duplicate_lines
from shelfline.operators.weekly import (ADDITIVE, K, merged_lines, metric_columns, week_end_stock,
                                        weekly_totals)
from shelfline.session import work_dir
from shelfline.sources.fact_store import overwrite_weeks, write_fact_table

STORED = f"{schemas.WEEKLY_FACT_DDL}, flagged_lines BIGINT, corrections ARRAY<STRING>"
#: The metrics that are sums, by the names of the totals they come from.
SUMS = {"sum_qty": "total_sales_qty", "sum_amt": "total_sales_amt", "sum_cost": "total_sales_cost"}


def _totals(matches: DataFrame) -> DataFrame:
    return weekly_totals(matches, F.count("out_of_stock_flg").alias("flagged_lines"))


def publish_correctable(sales: DataFrame, inventory: DataFrame, calendar: DataFrame,
                        path: str) -> None:
    """Write the weekly fact with what later corrections need."""
    totals = _totals(merged_lines(sales, inventory, calendar))
    write_fact_table(totals.join(week_end_stock(inventory, calendar), K).select(
        *K, *metric_columns(), "flagged_lines",
        F.array().cast("array<string>").alias("corrections")), path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path).select(
        *schemas.WEEKLY_FACT_COLUMNS, "flagged_lines", "corrections")


def take_back(spark: SparkSession, path: str, correction: str, matches: DataFrame) -> None:
    """Subtract ``matches`` (rows as of ``merged_lines``) from the fact at ``path``.

    ``correction`` names them; under one name a row is corrected once. Only
    weeks with such matches are rewritten. Of every sales line taken back,
    another match must remain, so no key of the fact vanishes.
    """
    staging = work_dir(spark, "correction")
    _totals(matches).write.parquet(f"{staging}/taken")
    taken = spark.read.parquet(f"{staging}/taken")
    names = [*ADDITIVE, "flagged_lines"]
    change = taken.select(*K, *[F.col(name).alias(f"taken_{name}") for name in names])
    new = F.col("taken_flagged_lines").isNotNull() & ~F.array_contains("corrections", correction)

    def left(name: str):
        column = F.col(SUMS.get(name, name))
        return F.when(new, column - F.coalesce(f"taken_{name}", F.lit(0))).otherwise(column)

    flagged = {"no_stock_instance", "total_low_stock_impact"}
    stored = read_stored(spark, path).join(taken.select(K[0]).distinct(), K[0], "left_semi")
    (stored.join(change, K, "left")
     .select(*K, "end_week_inventory", "end_week_order_qty",
             F.when(new, F.array_append("corrections", correction))
             .otherwise(F.col("corrections")).alias("corrections"), *[
         (F.when(left("flagged_lines") > 0, left(name)) if name in flagged else left(name))
         .alias(name) for name in names])
     .select(*K, *metric_columns(), "flagged_lines", "corrections")
     .write.parquet(f"{staging}/rows"))
    overwrite_weeks(read_stored(spark, f"{staging}/rows"), path)


def _split(spark: SparkSession, rows: DataFrame, key: list[str], order: list,
           path: str) -> tuple[DataFrame, DataFrame]:
    """The first row of each key, and the rows that it supersedes.

    Both are read several times, so the rows are kept at ``path`` once they are in order.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    rows.withColumn("_place", place).write.parquet(path)
    placed = spark.read.parquet(path)
    return (placed.where("_place = 1").drop("_place"), placed.where("_place > 1").drop("_place"))


def repeats_taken_back(spark: SparkSession, sales: DataFrame, inventory: DataFrame,
                       calendar: DataFrame, root: str) -> DataFrame:
    """The weekly fact without re-sent sales lines, superseded stock rows and repeated days.

    Publishes the fact as it is to ``{root}/fact``, with a copy in
    ``{root}/before``, then takes back what counted several times. Of stock rows
    for one day, store and product, the one with most on hand, then most on
    order, then the flag stays.
    """
    path = f"{root}/fact"
    publish_correctable(sales, inventory, calendar, path)
    overwrite_weeks(read_stored(spark, path), f"{root}/before")
    quantities = ["inventory_on_hand_qty", "inventory_on_order_qty", "out_of_stock_flg"]
    staging = work_dir(spark, "repeats")
    stock, superseded = _split(
        spark, inventory.select("cal_dt", "store_key", "prod_key", *quantities),
        ["cal_dt", "store_key", "prod_key"], [F.desc_nulls_last(c) for c in quantities],
        f"{staging}/stock")
    days, repeated = _split(spark, calendar, ["cal_dt"], ["day_of_wk_num"], f"{staging}/days")
    resent = sales_duplicate_lines(sales).withColumn(
        "copy", F.explode(F.sequence(F.lit(2).cast("bigint"), "copies"))).drop("copy", "copies")
    # Each step sees what the ones before have left, so every match is taken back once.
    take_back(spark, path, "superseded stock", merged_lines(sales, superseded, calendar))
    take_back(spark, path, "repeated days", merged_lines(sales, stock, repeated))
    take_back(spark, path, "re-sent lines", merged_lines(resent, stock, days))
    return read_stored(spark, path).select(*schemas.WEEKLY_FACT_COLUMNS)
