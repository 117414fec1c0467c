"""Attributes as they were: versions of dimension rows from dated snapshots.

A snapshot's row for a key holds from its stamp until the next snapshot with a
row for the key. Facts meet the version of their own day, so a store that moved
or a product that was renamed later does not rewrite past reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.functions.dates import stamp_to_date
from shelfline.operators.validation import check_file_lines


def versions(lines: DataFrame, table: str, key: str) -> DataFrame:
    """Every version of a dimension's rows in landed lines, with its first and last day.

    ``valid_to`` is null for the version that still holds. Bad lines are left
    out. Of several lines for a key and day, the one in the last file, and
    there the last line, counts.
    """
    columns = [c for c in schemas.column_names(table) if c != key]
    stamp = stamp_to_date(F.regexp_extract("file_url", r"_([0-9]{8})\.csv$", 1))
    latest = F.max_by(F.struct(*columns), F.struct("file_url", "line_no")).alias("row")
    series = Window.partitionBy(key).orderBy("valid_from")
    return (check_file_lines(lines, table)
            .where(F.col("reason").isNull() & F.col(key).isNotNull())
            .groupBy(key, stamp.alias("valid_from")).agg(latest)
            .where(F.col("valid_from").isNotNull())
            .select(key, "valid_from",
                    F.date_sub(F.lead("valid_from").over(series), 1).alias("valid_to"), "row.*"))


def as_of(facts: DataFrame, history: DataFrame, key: str, day: str,
          attributes: dict[str, str]) -> DataFrame:
    """``facts`` with attributes of the version that held on each row's day, else nulls.

    ``attributes`` maps columns of ``history`` to their new names. Versions are
    looked up once for each key and day that occurs, so the facts themselves
    only meet equal keys and days, and a key with very many rows is spread over
    its days.
    """
    version = F.struct(*[F.col(c).alias(name) for c, name in attributes.items()])
    wanted = facts.select(key, F.col(day).alias("_day")).dropna().distinct()
    known = history.select(key, F.col("valid_from").alias("_day"), version.alias("_version"))
    so_far = Window.partitionBy(key).orderBy("_day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = (wanted.withColumn("_wanted", F.lit(True))
             .unionByName(known, allowMissingColumns=True)
             .withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
             .where("_wanted").select(F.col(key).alias("_key"), "_day", "_version"))
    return (facts.join(found, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left")
            .select(*facts.columns, *[F.col("_version")[name].alias(name)
                                      for name in attributes.values()]))
