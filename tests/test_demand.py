"""Price response and demand levels, against direct fits. All series are made up."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from math import log

import numpy as np

from shelfline.operators.demand import demand_breaks, level_starts, price_response

FACT = ("end_day_of_wk date, prod_key long, store_key long, total_sales_qty double, "
        "avg_sales_price double")


def week(n):
    return dt.date(2023, 1, 7) + dt.timedelta(weeks=n)


def test_price_response_equals_a_direct_fit(spark):
    rng = np.random.default_rng(1)
    rows = []
    for prod, elasticity in ((1, -2.0), (2, -0.5)):
        for store in range(4):
            for n in range(30):
                price = round(float(rng.choice([1.99, 2.49, 2.99]) + store), 2)
                rows.append((week(n), prod, store, float(np.exp(
                    4 + store + elasticity * np.log(price) + rng.normal(0, 0.2))), price))
    odd = [(week(0), 3, 1, 5.0, 2.0), (week(1), 3, 1, 7.0, 2.0), (week(0), 3, 2, 5.0, 4.0),
           (week(0), 4, 1, -1.0, 2.0), (week(0), 4, 1, None, 2.0),
           (week(0), 5, 1, 3.0, 2.0), (week(1), 5, 1, 3.0, 3.0)]
    got = {r.prod_key: r for r in price_response(spark.createDataFrame(rows + odd, FACT)).collect()}
    for prod in (1, 2):
        own = [r for r in rows if r[1] == prod]
        design = np.array([[np.log(r[4]), *(r[2] == s for s in range(4))] for r in own], float)
        fit = np.linalg.lstsq(design, np.log([r[3] for r in own]), rcond=None)[0]
        assert abs(got[prod].elasticity - fit[0]) < 1e-5 and 0 < got[prod].r_squared < 1
    assert tuple(got[3]) == (3, 3, None, None) and tuple(got[5]) == (5, 2, 0.0, None)
    assert set(got) == {1, 2, 3, 5}


def test_levels_are_the_cheapest_cut():
    rng = np.random.default_rng(3)
    for _ in range(150):
        n = int(rng.integers(4, 17))
        values = np.repeat(rng.integers(0, 4, size=n), rng.integers(1, 4))[:n] * 1.0
        noise = (np.diff(values) ** 2).mean() / 2
        cuts = []
        for k in range(n // 4):
            for cut in combinations(range(4, n - 3), k):
                parts = np.split(values, cut)
                if min(map(len, parts)) >= 4:
                    cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * noise * log(n) * k
                    cuts.append((round(cost, 7), k, cut))
        assert level_starts(values) == level_starts(values * 0.37) == list(min(cuts)[2])


def test_planted_shifts_are_found(spark):
    rng = np.random.default_rng(8)
    rows = [(week(n), 1, store, float(rng.normal(20 if store % 2 and n >= 25 else 10, 2)), 1.0)
            for store in range(40) for n in range(50)]
    found = demand_breaks(spark.createDataFrame(rows, FACT)).collect()
    right = {r.store_key for r in found if r.end_day_of_wk == week(25) and r.store_key % 2
             and abs(r.level_before - 10) < 2 and abs(r.level_after - 20) < 2}
    assert len(right) >= 19 and len(found) - len(right) <= 6
    assert demand_breaks(spark.createDataFrame([], FACT)).collect() == []
