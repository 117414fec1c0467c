"""Taking rows back from the published fact equals computing it without them."""

from __future__ import annotations

import pytest
from helpers import data_dir, normalise
from pyspark.sql import functions as F

from shelfline.operators.weekly import merged_lines, weekly_fact
from shelfline.plans import corrections
from shelfline.sources.tables import read_all_retail


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_the_fact_over_the_rows_that_remain(spark, scratch, scale):
    tables = read_all_retail(spark, data_dir(scale))
    sales, calendar = tables["sales"], tables["calendar"].unionByName(tables["calendar"].limit(400))
    got = corrections.repeats_taken_back(spark, sales, tables["inventory"], calendar, scratch)
    stock = (tables["inventory"].groupBy("cal_dt", "store_key", "prod_key")
             .agg(F.max(F.struct("inventory_on_hand_qty", "inventory_on_order_qty",
                                 "out_of_stock_flg")).alias("best"))
             .select("cal_dt", "store_key", "prod_key", "best.*"))
    wanted = weekly_fact(sales.distinct(), stock, calendar.dropDuplicates(["cal_dt"]))
    after = normalise(map(tuple, got.collect()))
    assert after == normalise(map(tuple, wanted.collect())) and after
    before = corrections.read_stored(spark, f"{scratch}/before").select(*got.columns)
    assert normalise(map(tuple, before.collect())) == normalise(
        map(tuple, weekly_fact(sales, tables["inventory"], calendar).collect())) != after

    # The same correction again changes nothing; one under a new name does.
    lines = merged_lines(sales.limit(500), stock, calendar.dropDuplicates(["cal_dt"]))
    for name, same in (("re-sent lines", True), ("another", False)):
        touched = corrections.read_stored(spark, f"{scratch}/fact").where(
            F.array_contains("corrections", name)).count()
        corrections.take_back(spark, f"{scratch}/fact", name, lines.join(
            corrections.read_stored(spark, f"{scratch}/fact").where(
                F.array_contains("corrections", "re-sent lines")),
            ["end_day_of_wk", "prod_key", "store_key"], "left_semi"))
        again = corrections.read_stored(spark, f"{scratch}/fact")
        assert (normalise(map(tuple, again.select(*got.columns).collect())) == after) == same
        assert same == (touched > 0)


def test_stock_rows_are_put_in_order_once(spark, scratch):
    rows = spark.createDataFrame([(1, 5), (1, 7), (2, None)], "k INT, v INT")
    first, rest = corrections._split(spark, rows, ["k"], [F.desc_nulls_last("v")], f"{scratch}/rows")
    assert normalise(map(tuple, first.collect())) == normalise([(1, 7), (2, None)])
    assert [tuple(r) for r in rest.collect()] == [(1, 5)]
    for part in (first, rest):
        assert "Window" not in part._jdf.queryExecution().executedPlan().toString()
