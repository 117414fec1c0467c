from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F
from helpers import data_dir, normalise

from shelfline import reports, schemas
from shelfline.operators import validation
from shelfline.plans import loads
from shelfline.sources import catalog


def _python_value(text, data_type):
    """Brute-force conversion of one field, None when it does not fit."""
    name = data_type.simpleString()
    try:
        if name in ("bigint", "int"):
            return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
        if name.startswith("decimal"):
            return decimal.Decimal(text)
        if name == "date":
            return dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
        if name == "boolean":
            return {"true": True, "y": True, "false": False, "n": False}.get(text.lower())
        return text
    except (ValueError, decimal.InvalidOperation):
        return None


def _python_reason(table, line_no, line):
    line = line[:-1] if line.endswith("\r") else line
    cols = schemas.column_names(table)
    if line_no == 1:
        return None if line.lstrip("\ufeff").lower() == ",".join(cols) else "header"
    if line.strip() == "":
        return "blank"
    fields = next(csv.reader([line]))
    if len(fields) != len(cols):
        return "field_count"
    for f, text in zip(schemas.table_schema(table).fields, fields):
        text = text.strip()
        if text == "":
            if table == "calendar" and f.name == "cal_dt":
                return "bad_value"
            continue
        if _python_value(text, f.dataType) is None:
            return "bad_value"
    return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_validation_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    rows = spark.read.parquet(f"{folder}/feed_lines.parquet").collect()
    want = []
    for r in rows:
        m = re.search(r"/([a-z_]+)_[0-9]{8}\.csv$", r["file_url"])
        if not m or m.group(1) not in schemas.TABLES:
            continue
        reason = _python_reason(m.group(1), r["line_no"], r["line"])
        if reason:
            want.append((r["file_url"], r["line_no"], reason))
    got = [tuple(r) for r in reports.feed_validation(spark, folder).collect()]
    assert normalise(got) == normalise(want)
    assert want, "the feed holds bad lines to find"


def test_csv_load_typed_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    _, _, url = reports._first_feed_file(lines, "sales")
    got = [tuple(r) for r in reports.csv_load_typed(spark, folder).collect()]
    want = []
    for r in lines.where(lines.file_url == url).where("line_no > 1").collect():
        line = r["line"].rstrip("\r")
        if not line.strip():
            continue
        fields = next(csv.reader([line]))
        want.append(tuple(_python_value(t.strip(), f.dataType) if t.strip() else None
                          for f, t in zip(schemas.table_schema("sales").fields, fields)))
    assert got and normalise(got) == normalise(want)


def test_csv_load_typed_fails_on_a_bad_line(spark):
    # Made-up lines for the test: a header, one good row, one row with text in a number.
    lines = spark.createDataFrame([
        ("s3://x/sales_20240101.csv", 1, "TRANS_ID,..."),
        ("s3://x/sales_20240101.csv", 2, '1,2,3,2024-01-01,101500,1.00,2.00,2.00,0,1,1,'),
        ("s3://x/sales_20240101.csv", 3, '1,2,3,2024-01-01,101500,abc,2.00,2.00,0,1,1,'),
    ], "file_url string, line_no long, line string")
    with pytest.raises(validation.LoadError):
        validation.typed_rows(lines, "s3://x/sales_20240101.csv", "sales")


def test_quoted_fields_and_spaces(spark):
    # Made-up store line with quotes, a doubled quote, spaces and a leading-zero code.
    line = ('17 , "00017" ," Selock, ""Express"" #31 ",addr,city,reg,US,United States,'
            '00501,NY,NY,EX,Express,Y,32115.303,505,m,50504,s,40.955907,-62.029022\r')
    lines = spark.createDataFrame([("s3://x/store_20240101.csv", 2, line)],
                                  "file_url string, line_no long, line string")
    row = validation.parse_lines(lines, "store").first()
    assert row["reason"] is None
    assert row["store_key"] == 17 and row["store_num"] == "00017"
    assert row["store_desc"] == ' Selock, "Express" #31 '
    assert row["postal_zip_cd"] == "00501" and row["frnchs_flg"] is True
    assert row["longitude"] == decimal.Decimal("-62.029022")


def test_table_load_replaces_all_or_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    root, stamp, _ = reports._first_feed_file(lines, "calendar")
    counts = {r["table_name"]: r["rows_loaded"] for r in loads.table_load(
        spark, lines, root, stamp, "load_test", f"{scratch}/load_test.db").collect()}
    for table in schemas.TABLES:
        url = f"{root}/{table}_{stamp}.csv"
        expected = lines.where((lines.file_url == url) & (lines.line_no > 1)).where(
            "trim(regexp_replace(line, '\\r$', '')) != ''").count()
        assert counts[table] == expected
    # Made-up bad line appended to the sales file: the load must fail and change nothing.
    bad = spark.createDataFrame([(f"{root}/sales_{stamp}.csv", 10**9, "not,a,sales,line")],
                                lines.schema)
    with pytest.raises(validation.LoadError):
        loads.table_load(spark, lines.unionByName(bad), root, stamp, "load_test")
    assert spark.table("load_test.sales").count() == counts["sales"]
    without = lines.where(lines.file_url != f"{root}/sales_{stamp}.csv")
    with pytest.raises(validation.LoadError, match="no file for sales"):
        loads.table_load(spark, without, root, stamp, "load_test")
    assert spark.table("load_test.sales").count() == counts["sales"]


def test_failed_write_leaves_the_old_table(spark, scratch):
    catalog.create_namespace(spark, "half_test", f"{scratch}/half_test.db")
    store = reports.read_retail(spark, data_dir("sf0.001"), "store")
    catalog.replace_table(spark, store, "half_test", "store")
    # Made-up failure while the rows are being written, after the check.
    broken = store.withColumn("market_key", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        catalog.stage_table(spark, broken, "half_test", "store")
    assert spark.table("half_test.store").count() == store.count()


def test_validated_feed_tables_quarantine_and_counts(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/feed_lines.parquet")
    checked = loads.validate_feed(spark, lines, scratch)
    raw = {(r.file_url, r.line_no, r.line) for r in lines.collect()}
    bad = checked["quarantine"].collect()
    assert bad and all((r.file_url, r.line_no, r.line) in raw for r in bad)
    counts = checked["file_counts"].collect()
    assert sum(r.bad_lines for r in counts) == len(bad)
    good = {t: checked[t].count() for t in schemas.TABLES}
    assert sum(good.values()) == sum(r.good_lines for r in counts)
    headers = lines.where("line_no = 1").count() - sum(r.reason == "header" for r in bad)
    assert sum(good.values()) + len(bad) + headers == lines.count()
    assert checked["sales"].schema == schemas.table_schema("sales")


def test_table_replace_round_trip_and_length_check(spark, scratch):
    folder = data_dir("odd")
    catalog.create_namespace(spark, "replace_test", f"{scratch}/replace_test.db")
    store = reports.read_retail(spark, folder, "store")
    table = catalog.replace_table(spark, store, "replace_test", "store")
    assert normalise(map(tuple, table.collect())) == normalise(map(tuple, store.collect()))
    too_long = store.limit(1).withColumn("postal_zip_cd", F.lit("12345678901"))
    with pytest.raises(validation.LoadError):
        catalog.replace_table(spark, too_long, "replace_test", "store")
    assert spark.table("replace_test.store").count() == store.count()


def test_csv_scan_inferred_reads_header_names(spark):
    df = reports.csv_scan_inferred(spark, data_dir("sf0.001"))
    assert [c.lower() for c in df.columns] == schemas.column_names("sales")
    assert df.count() > 0
