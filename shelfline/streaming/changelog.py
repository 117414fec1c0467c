"""An exactly-once sink for streaming results: a changelog partitioned by batch.

Each micro-batch's updated rows are written to ``batch_id=N``, replacing
that partition. A batch replayed after a restart from its checkpoint rewrites
the same partition, so nothing is lost or counted twice. The current result
is, per key, the row from the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(rows: DataFrame, batch_id: int, path: str, *within: str) -> None:
    """Write one batch's rows to its own partition, replacing an earlier attempt.

    ``within`` names columns that partition each batch further.
    """
    (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *within).parquet(path))


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(path)


def latest_rows(changelog: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch (the current result)."""
    value_cols = [c for c in changelog.columns if c not in (*key, BATCH)]
    newest = F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("v")
    return changelog.groupBy(*key).agg(newest).select(*key, *[F.col(f"v.{c}").alias(c)
                                                              for c in value_cols])


def latest_batch_rows(changelog: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, every row of the latest batch that wrote that key (a set per key)."""
    latest = Window.partitionBy(*key)
    return (changelog.withColumn("_latest", F.max(BATCH).over(latest))
            .where(F.col(BATCH) == F.col("_latest"))
            .drop("_latest", BATCH))
