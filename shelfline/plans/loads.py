"""Loading landed CSV snapshots into typed tables.

``table_load`` is the setup load: the five files of one date are parsed and
checked in full before any table is touched, then each table is replaced
whole. ``validate_feed`` is the everyday check: good rows go to one typed
table per name, bad lines to a quarantine table with their reason and raw
text, plus line counts per file.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.operators.validation import (LoadError, check_file_lines, parse_lines,
                                            string_length_violations)
from shelfline.sources.catalog import create_namespace, stage_table, swap_table


def table_load(spark: SparkSession, lines: DataFrame, root: str, stamp: str,
               database: str, location: str | None = None) -> DataFrame:
    """Replace the five typed tables with the files of one date, or change nothing.

    Returns one row per table: ``table_name`` and ``rows_loaded``.
    """
    urls = {t: f"{root.rstrip('/')}/{t}_{stamp}.csv" for t in schemas.TABLES}
    landed = {r["file_url"] for r in lines.where(F.col("file_url").isin(*urls.values()))
              .select("file_url").distinct().collect()}
    absent = [t for t in schemas.TABLES if urls[t] not in landed]
    if absent:
        raise LoadError(f"no file for {', '.join(absent)} on {stamp}; no table was changed")
    parsed = {}
    problems = None
    for table in schemas.TABLES:
        data = lines.where((F.col("file_url") == urls[table]) & (F.col("line_no") > 1))
        rows = parse_lines(data, table).where(
            F.col("reason").isNull() | (F.col("reason") != "blank"))
        parsed[table] = rows
        bad = rows.where(F.col("reason").isNotNull() | string_length_violations(rows, table))
        bad = bad.select(F.lit(table).alias("table_name"), "line_no")
        problems = bad if problems is None else problems.unionByName(bad)
    first = problems.first()
    if first is not None:
        raise LoadError(f"{first['table_name']} line {first['line_no']} does not fit; "
                        "no table was changed")
    create_namespace(spark, database, location)
    staged = {table: stage_table(spark, rows, database, table) for table, rows in parsed.items()}
    counts = None
    for table, path in staged.items():
        count = (swap_table(spark, database, table, path).groupBy()
                 .agg(F.count(F.lit(1)).alias("rows_loaded"))
                 .select(F.lit(table).alias("table_name"), "rows_loaded"))
        counts = count if counts is None else counts.unionByName(count)
    return counts


def validated_lines(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """A table's checked lines as :func:`validate_feed` wrote them.

    Good lines (``fits``) hold the typed columns, bad ones their reason and raw text.
    """
    schema = (f"file_url STRING, line_no BIGINT, line STRING, reason STRING, "
              f"{schemas.DDL[table]}, fits BOOLEAN")
    return spark.read.schema(schemas.struct_type(schema)).parquet(f"{out_root}/{table}")


def validate_feed(spark: SparkSession, lines: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Split landed lines into typed tables, a quarantine and per-file counts.

    Each line is parsed once, into ``{out_root}/{table}``, where good and bad
    lines lie in folders of their own. Returns the typed table per table name,
    ``quarantine`` (file_url, line_no, reason, line) and ``file_counts``
    (file_url, good_lines, bad_lines).
    """
    def check(table: str) -> None:
        fits = F.col("reason").isNull()
        (check_file_lines(lines, table)
         .select("file_url", "line_no", F.when(~fits, F.col("line")).alias("line"), "reason",
                 *schemas.column_names(table), fits.alias("fits"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("fits").parquet(f"{out_root}/{table}"))

    # Small tables are checked while the large ones still run.
    with ThreadPoolExecutor(len(schemas.TABLES)) as pool:
        list(pool.map(check, schemas.TABLES))
    result = {}
    checked = None
    for table in schemas.TABLES:
        columns = schemas.column_names(table)
        stored = validated_lines(spark, out_root, table)
        result[table] = stored.where("fits").select(*columns)
        part = stored.select("file_url", "line_no", "reason", "line", "fits")
        checked = part if checked is None else checked.unionByName(part)
    (checked.where("NOT fits").drop("fits")
     .write.mode("overwrite").parquet(f"{out_root}/quarantine"))
    (checked.groupBy("file_url")
     .agg(F.count_if("fits").alias("good_lines"), F.count_if(~F.col("fits")).alias("bad_lines"))
     .write.mode("overwrite").parquet(f"{out_root}/file_counts"))
    for name in ("quarantine", "file_counts"):
        result[name] = spark.read.parquet(f"{out_root}/{name}")
    return result
