"""Turning daily full snapshots into the changes between them.

Rows compare by their typed values, nulls equal, and repeated rows count as
often as they occur. Each distinct row of a snapshot is counted once, then
meets its count in the snapshot before by a single aggregation, without a join
between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.plans.loads import validate_feed, validated_lines

FILE_PATTERN = r"^(.*)/([a-z_]+)_([0-9]{8})\.csv$"
SNAPSHOT = ["feed_root", "table_name", "stamp"]


def _snapshot_columns() -> list:
    return [F.regexp_extract("file_url", FILE_PATTERN, i + 1).alias(name)
            for i, name in enumerate(SNAPSHOT)]


def snapshot_series(lines: DataFrame) -> DataFrame:
    """Every snapshot file with the stamps before and after it in its root and table."""
    series = Window.partitionBy("feed_root", "table_name").orderBy("stamp")
    return (lines.select("file_url").distinct().select("file_url", *_snapshot_columns())
            .where(F.col("table_name").isin(*schemas.TABLES))
            .withColumn("prev_stamp", F.lag("stamp").over(series))
            .withColumn("next_stamp", F.lead("stamp").over(series)))


def changed_rows(rows: DataFrame, series: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows whose number differs from the snapshot before: ``added``, ``removed``.

    ``rows`` holds ``file_url`` and the typed columns. The first snapshot of a
    series is compared with an empty one.
    """
    counted = rows.groupBy("file_url", *columns).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("stamp"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next_stamp").alias("stamp"), none.alias("now"), F.col("n").alias("before")))
    own = series.select("file_url", "feed_root", "stamp", "next_stamp")
    return (counted.join(own, "file_url")
            .select("feed_root", F.explode(sides).alias("side"), *columns)
            .where(F.col("side.stamp").isNotNull())
            .groupBy("feed_root", F.col("side.stamp").alias("stamp"), *columns)
            .agg((F.sum("side.now") - F.sum("side.before")).alias("change"))
            .where("change <> 0")
            .select("feed_root", "stamp", *columns,
                    F.greatest("change", none).alias("added"),
                    F.greatest(-F.col("change"), none).alias("removed")))


def snapshot_delta(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Added, removed and unchanged rows per snapshot against the one before it.

    Writes the changed rows of each table, typed and stamped, to
    ``{out_root}/changes/{table}``. Only good lines count as rows.
    """
    checked = validate_feed(spark, lines, f"{out_root}/checked")
    series = snapshot_series(lines)
    totals = None
    for table in schemas.TABLES:
        rows = validated_lines(spark, f"{out_root}/checked", table).where("fits")
        path = f"{out_root}/changes/{table}"
        changed_rows(rows, series, schemas.column_names(table)).write.parquet(path)
        part = (spark.read.parquet(path).groupBy("feed_root", "stamp")
                .agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
                .withColumn("table_name", F.lit(table)))
        totals = part if totals is None else totals.unionByName(part)

    def count(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return (series.join(checked["file_counts"], "file_url", "left").join(totals, SNAPSHOT, "left")
            .select(*SNAPSHOT, "prev_stamp", count("added").alias("added_rows"),
                    count("removed").alias("removed_rows"),
                    (count("good_lines") - count("added")).alias("unchanged_rows")))
