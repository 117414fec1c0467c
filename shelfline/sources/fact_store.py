"""A weekly fact table stored as Parquet, partitioned by week end.

Partitioning by ``end_day_of_wk`` lets an upsert rewrite only the weeks that
new sales lines touch: with dynamic partition overwrite, partitions absent
from the written data are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import schemas

PARTITION = "end_day_of_wk"


def write_fact_table(fact: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``fact``, in a few files a week."""
    (fact.hint("rebalance", F.col(PARTITION)).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("compression", "gzip").partitionBy(PARTITION).parquet(path))


def overwrite_weeks(rows: DataFrame, path: str) -> None:
    """Replace only the week partitions present in ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy(PARTITION).parquet(path))


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    schema = schemas.struct_type(schemas.WEEKLY_FACT_DDL)
    return spark.read.schema(schema).parquet(path).select(*schemas.WEEKLY_FACT_COLUMNS)
