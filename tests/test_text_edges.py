"""Odd text in landed lines and snapshots; all values are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.operators.reporting import approx_weekly_distinct_products
from shelfline.operators.validation import parse_lines
from shelfline.sources.csv_files import read_typed_csv, write_csv_snapshot
from shelfline.streaming.stockout_alerts import current_alerts


def parsed(spark, table, values):
    """Parse one line of the table with the given leading fields, the rest empty."""
    empty = len(schemas.column_names(table)) - len(values)
    lines = spark.createDataFrame([("f", 2, ",".join([*values, *[""] * empty]))],
                                  "file_url string, line_no bigint, line string")
    return parse_lines(lines, table).first()


def test_empty_first_field_is_null(spark):
    row = parsed(spark, "sales", ["", "7"])
    assert (row.reason, row.trans_id, row.prod_key) == (None, None, 7)
    assert parsed(spark, "calendar", [""]).reason == "bad_value"


def test_text_after_a_closing_quote_is_no_number(spark):
    assert parsed(spark, "sales", ['"1"7']).reason == "bad_value"


def test_long_and_doubly_quoted_fields(spark):
    name = 'say ""hi"", ' * 5000
    row = parsed(spark, "product", ["1", f'"{name}x"'])
    assert row.reason is None
    assert row.prod_name == name.replace('""', '"') + "x"


def test_snapshot_keeps_text_as_it_is(spark, scratch):
    texts = ["two\nlines", "a\r\nb", ' "quoted", and spaced ', "", None, "00501"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "store_key long, addr string")
    store = rows.select(*[
        F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.table_schema("store").fields])
    write_csv_snapshot(store, f"{scratch}/store.csv")
    back = read_typed_csv(spark, f"{scratch}/store.csv", "store")
    assert {r.store_key: r.addr for r in back.collect()} == dict(enumerate(texts))


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="sales_cost"):
        schemas.conform(spark.createDataFrame([], schemas.table_schema("sales"))
                        .drop("sales_cost"), "sales")


def test_distinct_estimates_of_small_groups(spark):
    sales = spark.range(30_000).selectExpr(
        "id as prod_key", "id % 2000 as store_key", "date'2023-01-03' as trans_dt")
    worst = approx_weekly_distinct_products(sales).agg(
        F.max(F.abs(F.col("distinct_products") - 15))).first()[0]
    assert worst <= 0.75


def test_no_alerts_yet(spark, scratch):
    assert current_alerts(spark, f"{scratch}/none").count() == 0
