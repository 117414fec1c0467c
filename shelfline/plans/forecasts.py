"""Forecast the coming weeks, and show how well the same method did on the latest ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.forecast import latest_weeks, next_weeks, tested_forecast
from shelfline.operators.stockouts import awaiting_delivery, stockout_risks
from shelfline.operators.weekly import weekly_fact
from shelfline.sources.fact_store import read_fact_table, write_fact_table

WEEKS = 4


def weekly_demand_forecast(spark: SparkSession, sales: DataFrame, inventory: DataFrame,
                           calendar: DataFrame, root: str) -> DataFrame:
    """Write the next four weeks' forecasts to ``{root}/next_weeks``; return the test.

    The test has the rows of the latest four complete weeks, forecast from
    earlier data alone. It is empty when no complete week precedes them. The
    weekly fact is computed once and kept in ``{root}/fact``.
    """
    write_fact_table(weekly_fact(sales, inventory, calendar), f"{root}/fact")
    fact = read_fact_table(spark, f"{root}/fact")
    latest = latest_weeks(fact, calendar, WEEKS + 1)
    if latest:
        next_weeks(fact, sales, calendar, latest[0], WEEKS).write.mode("overwrite").parquet(
            f"{root}/next_weeks")
    if len(latest) <= WEEKS:
        return fact.where("false").selectExpr(
            "end_day_of_wk", "prod_key", "store_key", "total_sales_qty AS actual_qty",
            "CAST(0 AS DOUBLE) AS forecast_qty")
    return tested_forecast(fact, sales, calendar, latest[:WEEKS])


def stockout_forecast(spark: SparkSession, sales: DataFrame, inventory: DataFrame,
                      calendar: DataFrame, root: str) -> DataFrame:
    """Write the latest day's risks of running out, riskiest first, to ``{root}/latest``.

    Returns the test: the risks of the latest four weeks' stock whose delivery
    was due by the day after the latest one, beside whether it ran out. The
    latest day is that of the inventory within the calendar.
    """
    days = calendar.select("cal_dt").distinct()
    last = inventory.join(days, "cal_dt", "left_semi").agg(F.max("cal_dt")).first()[0]
    last = last or dt.date(1970, 1, 1)  # no stock, no risks
    first = last - dt.timedelta(weeks=WEEKS) + dt.timedelta(days=1)
    awaiting_delivery(inventory.where(F.col("cal_dt") <= F.lit(last)), sales).write.mode(
        "overwrite").parquet(f"{root}/waiting")
    waiting = spark.read.parquet(f"{root}/waiting")
    (stockout_risks(waiting, last, last).drop("ran_out")
     .orderBy(F.desc("risk"), "next_delivery_dt", "store_key", "prod_key")
     .write.mode("overwrite").parquet(f"{root}/latest"))
    return stockout_risks(waiting, first, last).where(
        F.date_diff("next_delivery_dt", F.lit(last)) <= 1)
