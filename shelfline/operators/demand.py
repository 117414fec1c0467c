"""What weekly demand does: how it responds to prices, and when it shifts for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WEEKS = 4  # of a level, before it counts as one
BREAK_PRICE = 3  # of a further level, in units of the series' own noise


def price_response(fact: DataFrame) -> DataFrame:
    """Per product, the elasticity of weekly units to price, and how well it fits.

    Least squares on logarithms, each less its mean in the store, so that
    lasting differences between stores do not count. Variances merge, so each
    store's are taken first, and neither a store nor a product is gathered.
    ``elasticity`` is null when no store had two prices.
    """
    weeks = fact.where("total_sales_qty > 0 and avg_sales_price > 0").select(
        "prod_key", "store_key", F.log(F.col("avg_sales_price").cast("double")).alias("x"),
        F.log(F.col("total_sales_qty").cast("double")).alias("y"))
    stores = weeks.groupBy("prod_key", "store_key").agg(
        F.count("*").alias("n"), F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy"),
        F.covar_pop("x", "y").alias("xy"))
    sums = stores.groupBy("prod_key").agg(
        F.sum("n").alias("observations"),
        *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("xx", "yy", "xy")])
    xy, xx, yy = F.col("xy"), F.col("xx"), F.col("yy")
    return sums.select(
        "prod_key", "observations",
        F.when(xx > 0, F.round(xy / xx, 6)).alias("elasticity"),
        F.when((xx > 0) & (yy > 0), F.round(xy / xx * (xy / yy), 6)).alias("r_squared"))


def level_starts(values: np.ndarray) -> list[int]:
    """Where new levels begin in a series, by the cheapest cut into stretches.

    A cut costs the squared distances from each stretch's mean, and for each
    break ``BREAK_PRICE`` times the noise between neighbours times the logarithm
    of the length. Of equally cheap cuts that with fewer breaks wins, then that
    with the earlier first differing break.
    """
    n = len(values)
    if n < 2 * LEAST_WEEKS:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    price = BREAK_PRICE * (np.diff(values) ** 2).mean() / 2 * np.log(n)
    equal = 1e-9 * (squares[-1] + price)
    # The best cut from each place on; the first stretch of all needs no break before it.
    cost, breaks, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for start in range(n - LEAST_WEEKS, -1, -1):
        ends = np.arange(start + LEAST_WEEKS, n + 1)
        total = (squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
                 + cost[ends] + price * (ends < n))
        near = ends[total <= total.min() + equal]
        end = near[np.argmin(breaks[near] + (near < n))]
        cost[start], following[start] = total[end - ends[0]], end
        breaks[start] = breaks[end] + (end < n)
    found, place = [], following[0]
    while place < n:
        found.append(int(place))
        place = following[place]
    return found


def demand_breaks(fact: DataFrame) -> DataFrame:
    """The weeks in which a product's demand at a store moved to a lasting new level.

    One row for each break, with the means before and after it. A series has one
    value a week, so it is gathered whole.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for prod, store, weeks, units in zip(frame["prod_key"], frame["store_key"],
                                                 frame["weeks"], frame["units"], strict=True):
                values = np.asarray(units, float)
                starts = level_starts(values)
                levels = [part.mean() for part in np.split(values, starts)]
                rows += [(prod, store, weeks[start], *levels[i:i + 2])
                         for i, start in enumerate(starts)]
            yield pd.DataFrame(rows, columns=["prod_key", "store_key", "end_day_of_wk",
                                              "level_before", "level_after"])

    week = F.struct("end_day_of_wk", F.col("total_sales_qty").cast("double").alias("units"))
    series = (fact.where("total_sales_qty is not null").groupBy("prod_key", "store_key")
              .agg(F.sort_array(F.collect_list(week)).alias("series"))
              .select("prod_key", "store_key", F.col("series.end_day_of_wk").alias("weeks"),
                      F.col("series.units").alias("units")))
    return series.mapInPandas(run, "prod_key bigint, store_key bigint, end_day_of_wk date, "
                                   "level_before double, level_after double")
