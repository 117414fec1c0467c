from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same_rows, data_dir

from shelfline import reports
from shelfline.operators import feeds, feeds_sql, triggers

CASES = [
    (reports.parse_snapshot_path, feeds_sql.PARSE_SNAPSHOT_PATH_SQL),
    (reports.landing_list, feeds_sql.LANDING_LIST_SQL),
    (reports.feed_ready, feeds_sql.FEED_READY_SQL),
    (reports.feed_missing, feeds_sql.FEED_MISSING_SQL),
    (reports.feed_manifest, feeds_sql.FEED_MANIFEST_SQL),
    (reports.manifest_json, feeds_sql.MANIFEST_JSON_SQL),
    (reports.feed_gate, feeds_sql.FEED_GATE_SQL),
    (reports.snapshot_shrinkage, feeds_sql.SNAPSHOT_SHRINKAGE_SQL),
    (reports.business_date_stamp, feeds_sql.BUSINESS_DATE_STAMP_SQL),
    (reports.scheduler_date_stamp, feeds_sql.SCHEDULER_DATE_STAMP_SQL),
    (reports.trigger_dedup, feeds_sql.TRIGGER_DEDUP_SQL),
    (reports.gate_replay, feeds_sql.GATE_REPLAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, report, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(report(spark, folder), sql, folder)


def _listing(spark, rows):
    return spark.createDataFrame(
        [(u, s, dt.datetime(2024, 1, 6, 7, 0)) for u, s in rows],
        "object_url string, size_bytes bigint, last_modified timestamp")


FIVE = ["calendar", "inventory", "product", "sales", "store"]


def _gate(spark, rows):
    listing = _listing(spark, rows)
    return {r["feed_root"]: r for r in feeds.feed_gate(listing, dt.date(2024, 1, 6)).collect()}


def test_gate_complete_with_folders_and_strays(spark):
    rows = [(f"s3://a/{t}_20240106.csv", 10) for t in FIVE[:3]]
    rows += [(f"s3://a/{t}_20240106.csv/part-00000-x.csv", 5) for t in FIVE[3:]]
    rows += [("s3://a/sales_20240106.csv/_SUCCESS", 0), ("s3://a/notes.txt", 3),
             ("s3://a/sales_20240107.csv", 9), ("s3://a/Sales_20240106.csv", 9)]
    gate = _gate(spark, rows)["s3://a"]
    assert gate["ready"] and gate["missing"] == []
    assert '"sales":"s3://a/sales_20240106.csv"' in gate["manifest"]
    assert "20240107" not in gate["manifest"]


def test_gate_missing_and_zero_byte(spark):
    rows = [(f"s3://a/{t}_20240106.csv", 10) for t in FIVE if t not in ("inventory", "store")]
    rows += [("s3://a/store_20240106.csv", 0)]
    gate = _gate(spark, rows)["s3://a"]
    assert not gate["ready"] and gate["missing"] == ["inventory", "store"]
    assert gate["manifest"].startswith('{"conf":{"calendar":')


def test_gate_only_older_stamps(spark):
    rows = [(f"s3://a/{t}_20240105.csv", 10) for t in FIVE]
    gate = _gate(spark, rows)["s3://a"]
    assert not gate["ready"] and gate["missing"] == FIVE
    assert gate["manifest"].count("20240105") == 5


def test_business_stamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(
                [(1, "America/Montreal", dt.datetime(2024, 1, 10, 4, 30, tzinfo=dt.timezone.utc)),
                 (2, "-04:00", dt.datetime(2024, 1, 10, 4, 30, tzinfo=dt.timezone.utc))],
                "trigger_id long, zone string, fired_at timestamp")
            got = {r[0]: r[1] for r in triggers.business_date_stamps(df).collect()}
            assert got == {1: "20240109", 2: "20240110"}, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
