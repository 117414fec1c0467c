"""The risk that stock runs out before its next delivery.

The expected demand says how many days the stock on hand will last. How often
stock of so many days did run out, so many days before its delivery, is learned
from earlier stock whose delivery day has come. Every row is judged by what was
known on its own day, so past forecasts can be held against what happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["store_key", "prod_key"]
DEMAND_DAYS = 28  # days that the usual demand is taken from
MOST_DAYS = 14  # deliveries further away are judged alike
COVERS = 8  # classes of how long the stock lasts, each twice as long as the one before
SHRINKAGE = 50  # rows' weight that a class gives to what holds for all covers


def awaiting_delivery(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Days on which a store held a product and waited at least two days for a delivery.

    ``next_delivery_dt`` is the earliest such delivery, ``days`` the number of
    days before it on which stock can run out, ``cover`` the class of how long
    the stock lasts, by demand up to that day, and ``ran_out`` whether it ran out.
    """
    key = ["cal_dt", *PAIR]
    delivery = F.when(F.date_diff("next_delivery_dt", "cal_dt") >= 2, F.col("next_delivery_dt"))
    stock = inventory.dropna(subset=key).groupBy(*key).agg(
        F.max("inventory_on_hand_qty").cast("double").alias("on_hand"),
        F.coalesce(F.bool_or(F.col("out_of_stock_flg") == 1), F.lit(False)).alias("is_out"),
        F.min(delivery).alias("next_delivery_dt"))
    sold = (sales.groupBy(F.col("trans_dt").alias("cal_dt"), *PAIR)
            .agg(F.sum("sales_qty").cast("double").alias("units")))
    series = Window.partitionBy(*PAIR).orderBy(F.unix_date("cal_dt"))
    lately = series.rangeBetween(1 - DEMAND_DAYS, 0)
    later = series.rangeBetween(1, Window.unboundedFollowing)
    in_stock = F.when(~F.col("is_out"), F.coalesce("units", F.lit(0.0)))
    days = stock.join(sold, key, "left").select(
        *key, "on_hand", "is_out", "next_delivery_dt",
        F.avg(in_stock).over(lately).alias("demand"),
        F.min(F.when(F.col("is_out"), F.col("cal_dt"))).over(later).alias("out_dt"))
    lasts = F.when(F.col("demand") <= 0, float(2 ** COVERS)).otherwise(
        F.greatest("on_hand", F.lit(0.0)) / F.col("demand"))
    cover = F.least(F.floor(F.log2(lasts + 1)), F.lit(COVERS - 1))
    return days.where(~F.col("is_out") & F.col("next_delivery_dt").isNotNull()).select(
        *key, "next_delivery_dt",
        F.least(F.date_diff("next_delivery_dt", "cal_dt") - 1, F.lit(MOST_DAYS)).alias("days"),
        F.coalesce(cover, F.lit(0)).cast("int").alias("cover"),
        F.coalesce(F.col("out_dt") < F.col("next_delivery_dt"), F.lit(False)).alias("ran_out"))


def _rates(waiting: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each day from ``first`` to ``last`` and each class, the share known by then to run out.

    A class with few rows leans on all covers with as many days left, and these on all rows.
    """
    outcomes = waiting.groupBy("days", "cover", F.col("next_delivery_dt").alias("known_dt")).agg(
        F.count("*").alias("n"), F.count_if("ran_out").alias("out"))
    # Outcomes of a day count from the delivery on; rows without outcomes complete the classes.
    known = outcomes.where(F.col("known_dt") <= F.lit(last)).select(
        F.explode(F.sequence(F.greatest("known_dt", F.lit(first)), F.lit(last))).alias("cal_dt"),
        "days", "cover", "n", "out")
    every = (waiting.sparkSession.range(1)
             .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("cal_dt"))
             .select("cal_dt", F.explode(F.sequence(F.lit(1), F.lit(MOST_DAYS))).alias("days"))
             .select("cal_dt", "days", F.explode(F.sequence(F.lit(0), F.lit(COVERS - 1))).alias("cover"),
                     F.lit(0).alias("n"), F.lit(0).alias("out")))
    classes = known.unionByName(every).groupBy("cal_dt", "days", "cover").agg(
        F.sum("n").alias("n"), F.sum("out").alias("out"))

    def share(keys: list[str], wider: Column, weight: int) -> Column:
        total = lambda name: F.sum(name).over(Window.partitionBy(*keys))
        return (total("out") + weight * wider) / (total("n") + weight)

    overall = share(["cal_dt"], F.lit(0.5), 1)
    by_days = share(["cal_dt", "days"], overall, SHRINKAGE)
    return classes.select("cal_dt", "days", "cover", share(
        ["cal_dt", "days", "cover"], by_days, SHRINKAGE).alias("risk"))


def stockout_risks(waiting: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of ``awaiting_delivery`` from ``first`` to ``last`` with their ``risk``, 0 to 1."""
    days = waiting.where(F.col("cal_dt").between(F.lit(first), F.lit(last)))
    return (days.join(_rates(waiting, first, last), ["cal_dt", "days", "cover"])
            .select("cal_dt", *PAIR, "next_delivery_dt", "ran_out", "risk"))
