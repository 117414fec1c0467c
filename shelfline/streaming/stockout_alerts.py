"""Stockout alerts from inventory rows read as a stream.

Each micro-batch appends its out-of-stock days to a day table (partitioned by
batch, so a replayed batch replaces itself, and by a hash of store and product,
so only the touched parts of the history are read again), then recomputes the runs of
consecutive out-of-stock days only for the store and product pairs the batch
touched, and writes their alert sets as a new version. Late and restated
rows can join, extend or merge runs; the latest version per pair is the
current set of alerts, one per run, dated on the day the run begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators.audits import stockout_streaks
from shelfline.sources.fs import exists
from shelfline.streaming.changelog import (latest_batch_rows, read_changelog,
                                           write_batch)

PAIR = ["store_key", "prod_key"]
BUCKETS = 16  # fixed for the life of a day table
DAYS_SCHEMA = "store_key BIGINT, prod_key BIGINT, cal_dt DATE, bucket INT"
ALERTS_SCHEMA = "store_key BIGINT, prod_key BIGINT, start_dt DATE"


def _out_of_stock_days(rows: DataFrame) -> DataFrame:
    return (rows.where((F.col("out_of_stock_flg") == 1) & F.col("store_key").isNotNull()
                       & F.col("prod_key").isNotNull() & F.col("cal_dt").isNotNull())
            .select("store_key", "prod_key", "cal_dt").distinct()
            .withColumn("bucket", F.pmod(F.hash(*PAIR), F.lit(BUCKETS))))


def process_batch(rows: DataFrame, batch_id: int, days_path: str, alerts_path: str) -> None:
    """Record a batch's out-of-stock days and rewrite the alerts of the pairs it touched."""
    spark = rows.sparkSession
    new_days = _out_of_stock_days(rows)
    write_batch(new_days.hint("rebalance", F.col("bucket")), batch_id, days_path, "bucket")
    recorded = read_changelog(spark, days_path, DAYS_SCHEMA).where(F.col("batch_id") == batch_id)
    buckets = [r["bucket"] for r in recorded.select("bucket").distinct().collect()]
    if not buckets:
        return
    touched = recorded.select(*PAIR).distinct()
    history = (read_changelog(spark, days_path, DAYS_SCHEMA)
               .where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets))
               .join(touched, PAIR, "left_semi")
               .withColumn("out_of_stock_flg", F.lit(1)))
    alerts = stockout_streaks(history).select(*PAIR, "start_dt")
    write_batch(alerts, batch_id, alerts_path)


def start(inventory_stream: DataFrame, days_path: str, alerts_path: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    writer = (inventory_stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id:
                            process_batch(rows, batch_id, days_path, alerts_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """One row per current run of out-of-stock days: store, product and start date.

    No rows when nothing has been out of stock yet.
    """
    if not exists(spark, alerts_path):
        return spark.createDataFrame([], ALERTS_SCHEMA)
    return latest_batch_rows(read_changelog(spark, alerts_path, ALERTS_SCHEMA), PAIR)
