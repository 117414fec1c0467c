"""Attributes of the day, against a lookup in plain Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from helpers import data_dir

from shelfline import reports
from shelfline.operators.history import as_of, versions
from shelfline.sources.tables import read_table


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_as_of_equals_plain_lookup(spark):
    rng = random.Random(6)
    history = [(k, day(n), f"{k}-{n}") for k in range(5) for n in sorted(rng.sample(range(40), 6))]
    # One key holds a third of all rows; some rows lie before all versions or lack a key or day.
    facts = [(i, rng.choice([0, 0, 0, 1, 2, 3, 4, 9, None]),
              rng.choice([None, *map(day, range(-5, 50))]), "x") for i in range(600)]
    got = as_of(spark.createDataFrame(facts, "id long, key long, sold date, valid_from string"),
                spark.createDataFrame(history, "key long, valid_from date, name string"),
                "key", "sold", {"name": "name_then", "valid_from": "since"})
    def then(key, sold):
        known = [h for h in history if None not in (key, sold) and h[0] == key and h[1] <= sold]
        return (known[-1][2], known[-1][1]) if known else (None, None)
    assert sorted(map(tuple, got.collect())) == [(*f, *then(f[1], f[2])) for f in facts]


def test_versions_of_landed_snapshots(spark):
    lines = read_table(spark, data_dir("sf0.001"), "feed_lines")
    rows = versions(lines, "store", "store_key").orderBy("store_key", "valid_from").collect()
    assert len({r.valid_from for r in rows}) == 3
    for one, following in zip(rows, rows[1:]):
        same = one.store_key == following.store_key
        assert one.valid_to == (following.valid_from - dt.timedelta(days=1) if same else None)


def test_every_sale_keeps_its_row(spark, scratch):
    folder = data_dir("odd")
    labelled = reports.attributes_at_sale(spark, folder, scratch)
    sales = read_table(spark, folder, "retail_sales")
    columns = ["trans_id", "prod_key", "store_key", "trans_dt", "sales_qty", "sales_amt"]
    assert labelled.select(columns).exceptAll(sales.select(columns)).isEmpty()
    assert labelled.count() == sales.count()
    assert labelled.where("store_snapshot_dt > trans_dt or product_snapshot_dt > trans_dt").isEmpty()
    assert not labelled.where("postal_zip_cd is not null and prod_name is not null").isEmpty()
