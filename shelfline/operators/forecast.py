"""Forecasts of weekly units per product and store, for planning stock.

A forecast is the pair's usual week times the chain's present pace. The usual
week is the mean of past weeks, recent ones weighing more. The pace compares
the last days' units with the usual ones of the same weekdays, so a season that
has just begun, too short to show in single products, raises all forecasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import week_end_date
from shelfline.operators.weekly import K

PAIR = ["prod_key", "store_key"]
LEVEL_HALF_LIFE = 8  # weeks after which a past week weighs half
PACE_HALF_LIFE = 2  # days after which a past day weighs half in the pace


def complete_weeks(calendar: DataFrame) -> DataFrame:
    """Week ends whose seven days, Sunday to Saturday, are all in the calendar."""
    return (calendar.groupBy(week_end_date("cal_dt").alias("end_day_of_wk"))
            .agg(F.count_distinct("cal_dt").alias("days")).where("days = 7")
            .select("end_day_of_wk"))


def latest_weeks(fact: DataFrame, calendar: DataFrame, n: int) -> list[dt.date]:
    """The fact's latest ``n`` complete weeks, newest first."""
    weeks = fact.select("end_day_of_wk").distinct().join(
        complete_weeks(calendar), "end_day_of_wk", "left_semi")
    return [row[0] for row in weeks.orderBy(F.desc("end_day_of_wk")).limit(n).collect()]


def _weeks_before(date_column: str, start: dt.date) -> Column:
    """0 for the seven days before ``start``, 1 for the seven before those, and so on."""
    return F.floor((F.date_diff(F.lit(start), F.col(date_column)) - 1) / 7)


def _faded(age: Column, half_life: int) -> Column:
    return F.pow(F.lit(0.5), age / half_life)


def _mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def past_weeks(fact: DataFrame, calendar: DataFrame, start: dt.date) -> DataFrame:
    """Units of the complete weeks before ``start``, with each week's weight."""
    return (fact.where(F.col("end_day_of_wk") < F.lit(start))
            .join(complete_weeks(calendar), "end_day_of_wk", "left_semi")
            .select(*K, F.col("total_sales_qty").cast("double").alias("units"),
                    _faded(_weeks_before("end_day_of_wk", start), LEVEL_HALF_LIFE)
                    .alias("weight")))


def present_pace(sales: DataFrame, start: dt.date) -> DataFrame:
    """One row, ``pace``: the last days' units over the usual ones of their weekdays.

    It is 1 without sales before ``start``, and never below 0.
    """
    days = (sales.where(F.col("trans_dt") < F.lit(start)).groupBy("trans_dt")
            .agg(F.sum("sales_qty").cast("double").alias("units")).where("units is not null"))
    weekday = F.dayofweek("trans_dt").alias("weekday")
    usual = days.groupBy(weekday).agg(
        _mean(F.col("units"), _faded(_weeks_before("trans_dt", start), LEVEL_HALF_LIFE))
        .alias("usual"))
    fade = _faded(F.date_diff(F.lit(start), F.col("trans_dt")), PACE_HALF_LIFE)
    pace = F.try_divide(F.sum(F.col("units") * fade), F.sum(F.col("usual") * fade))
    return (days.withColumn("weekday", weekday).join(usual, "weekday")
            .agg(F.greatest(F.coalesce(pace, F.lit(1.0)), F.lit(0.0)).alias("pace")))


def forecast(wanted: DataFrame, fact: DataFrame, sales: DataFrame, calendar: DataFrame,
             start: dt.date) -> DataFrame:
    """``wanted`` (any rows with a product and store) with their weekly ``forecast_qty``.

    Only rows dated before ``start`` are used. A product new to a store is
    expected to sell as in other stores, and a new product like the mean one.
    """
    past = past_weeks(fact, calendar, start)
    level = _mean(F.col("units"), F.col("weight"))
    own = past.groupBy(*PAIR).agg(level.alias("own"))
    elsewhere = past.groupBy("prod_key").agg(level.alias("elsewhere"))
    usual = F.coalesce("own", "elsewhere", past.agg(level).scalar(), F.lit(0.0))
    return (wanted.join(own, PAIR, "left").join(elsewhere, "prod_key", "left")
            .withColumn("forecast_qty", F.greatest(usual, F.lit(0.0))
                        * present_pace(sales, start).scalar())
            .drop("own", "elsewhere"))


def next_weeks(fact: DataFrame, sales: DataFrame, calendar: DataFrame, latest: dt.date,
               weeks: int) -> DataFrame:
    """Forecasts for the ``weeks`` weeks after ``latest``, a week end.

    Covers the products that a store sold within the last eight weeks.
    """
    start = latest + dt.timedelta(days=1)
    ends = F.array(*[F.lit(latest + dt.timedelta(weeks=i + 1)) for i in range(weeks)])
    selling = fact.where(F.col("end_day_of_wk").between(
        F.lit(latest - dt.timedelta(weeks=7)), F.lit(latest))).select(*PAIR).distinct()
    return (forecast(selling, fact, sales, calendar, start)
            .select(F.explode(ends).alias("end_day_of_wk"), *PAIR, "forecast_qty"))


def tested_forecast(fact: DataFrame, sales: DataFrame, calendar: DataFrame,
                    weeks: list[dt.date]) -> DataFrame:
    """Forecasts of past ``weeks``, made from what was known before them, beside actual units."""
    start = min(weeks) - dt.timedelta(days=6)
    actual = (fact.where(F.col("end_day_of_wk").isin(weeks) & F.col("total_sales_qty").isNotNull())
              .select(*K, F.col("total_sales_qty").alias("actual_qty")))
    return forecast(actual, fact, sales, calendar, start).select(*K, "actual_qty", "forecast_qty")
