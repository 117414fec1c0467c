"""Changes between daily snapshots against a plain count of rows."""

from __future__ import annotations

import re
from collections import Counter

from helpers import data_dir

from shelfline import schemas
from shelfline.plans import deltas
from shelfline.plans.loads import validated_lines


def test_delta_equals_plain_counts(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/feed_lines.parquet")
    got = {(r.feed_root, r.table_name, r.stamp): r
           for r in deltas.snapshot_delta(spark, lines, scratch).collect()}
    snapshots = {}
    for url in {r.file_url for r in lines.select("file_url").distinct().collect()}:
        snapshots[re.fullmatch(deltas.FILE_PATTERN, url).groups()] = Counter()
    for table in schemas.TABLES:
        for row in validated_lines(spark, f"{scratch}/checked", table).where("fits").collect():
            key = re.fullmatch(deltas.FILE_PATTERN, row.file_url).groups()
            snapshots[key][tuple(row[c] for c in schemas.column_names(table))] += 1
    assert set(got) == set(snapshots)
    for key, rows in snapshots.items():
        earlier = [k for k in snapshots if k[:2] == key[:2] and k[2] < key[2]]
        before = snapshots[max(earlier)] if earlier else Counter()
        row = got[key]
        assert row.prev_stamp == (max(earlier)[2] if earlier else None)
        assert (row.added_rows, row.removed_rows, row.unchanged_rows) == (
            (rows - before).total(), (before - rows).total(), (rows & before).total()), key


def test_repeats_nulls_and_spelling(spark, scratch):
    # Made-up store files: the second drops one of two copies and respells a flag and a number.
    tail = ",".join([""] * 7)

    def line(key, flag):
        return f"{key},,,,,,,,,,,,,{flag},{tail}"

    files = {"20240101": [line(1, "Y"), line(1, "Y"), line(2, "N")],
             "20240102": [line("01", "true"), line(2, "n"), line(3, "")], "20240103": []}
    header = ",".join(schemas.column_names("store"))
    lines = spark.createDataFrame(
        [(f"s3://x/store_{stamp}.csv", i + 1, text) for stamp, rows in files.items()
         for i, text in enumerate([header, *rows])],
        "file_url string, line_no bigint, line string")
    got = {r.stamp: (r.prev_stamp, r.added_rows, r.removed_rows, r.unchanged_rows)
           for r in deltas.snapshot_delta(spark, lines, scratch).collect()}
    assert got == {"20240101": (None, 3, 0, 0), "20240102": ("20240101", 1, 1, 2),
                   "20240103": ("20240102", 0, 3, 0)}
