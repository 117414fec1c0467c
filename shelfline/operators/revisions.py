"""How the weekly fact changes when a later batch of sales lines arrives.

The earlier fact and the current fact are computed in one aggregation: every
additive total is summed twice, once over all lines and once over the lines
of the earlier batch only. Comparing the two versions needs no second pass
over sales and no join between two facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date
from shelfline.operators.weekly import (ADDITIVE, K, match_lines, metric_columns,
                                        week_end_stock, with_line_flags)

METRICS = ["total_sales_qty", "total_sales_amt", "total_sales_cost", "avg_sales_price",
           "percentage_store_stock", "no_stock_instance", "end_week_inventory",
           "end_week_order_qty", "total_low_stock_impact", "potential_low_stock_impact",
           "no_stock_impact", "low_stock_instances", "weeks_of_supply"]


def earlier_batch(trans_id: Column, threshold: int) -> Column:
    """Lines of the earlier batch: trans_id at most ``threshold``, or unknown."""
    return trans_id.isNull() | (trans_id <= F.lit(threshold))


def fact_revisions(sales: DataFrame, inventory: DataFrame, calendar: DataFrame,
                   threshold: int) -> DataFrame:
    """Weekly fact rows added or changed by the lines with trans_id above ``threshold``."""
    merged = with_line_flags(match_lines(sales, inventory, calendar,
                                         extra_sales_columns=("trans_id",)))
    old = earlier_batch(F.col("trans_id"), threshold)
    totals = merged.groupBy(*K).agg(
        *[F.sum(source).alias(name) for name, source in ADDITIVE.items()],
        *[F.sum(F.when(old, F.col(source))).alias("old_" + name)
          for name, source in ADDITIVE.items()],
        F.max(old).alias("in_earlier"),
    )
    both = totals.join(week_end_stock(inventory, calendar), K, "inner")
    new_cols = [c.alias("new_" + n) for c, n in zip(metric_columns(""), METRICS)]
    old_cols = [c.alias("was_" + n) for c, n in zip(metric_columns("old_"), METRICS)]
    versions = both.select(*K, "in_earlier", *new_cols, *old_cols)
    differs = F.lit(False)
    for name in METRICS:
        differs = differs | ~F.col("new_" + name).eqNullSafe(F.col("was_" + name))
    change = (F.when(~F.col("in_earlier"), F.lit("added"))
              .when(differs, F.lit("changed")))
    return (versions.withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(*K, "change",
                    F.when(F.col("in_earlier"), F.col("was_total_sales_amt"))
                    .alias("old_total_sales_amt"),
                    F.col("new_total_sales_amt")))


def touched_keys(new_lines: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly keys that new sales lines can change: those of lines that match stock."""
    matched = match_lines(new_lines, inventory, calendar)
    return matched.select(*K).distinct()


def lines_of_keys(sales: DataFrame, keys: DataFrame) -> DataFrame:
    """All sales lines whose weekly key is in ``keys``."""
    return (sales.withColumn("end_day_of_wk", week_end_date("trans_dt"))
            .join(keys, K, "left_semi")
            .drop("end_day_of_wk"))
