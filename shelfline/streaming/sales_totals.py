"""Weekly sales totals kept up to date from sales lines read as a stream.

Lines are matched to the calendar (a stream-static join) and summed per week end, product and store in a
stateful streaming aggregation. There is no watermark: lines dated in
long-closed weeks still count, so the state holds one row per weekly key.
For large states use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.dates import week_end_date
from shelfline.streaming.changelog import latest_rows, read_changelog, write_batch

KEY = ["end_day_of_wk", "prod_key", "store_key"]
RESULT_SCHEMA = ("end_day_of_wk DATE, prod_key BIGINT, store_key BIGINT, "
                 "total_sales_qty DECIMAL(38,2), total_sales_amt DECIMAL(38,2), "
                 "total_sales_cost DECIMAL(38,2), lines BIGINT")


def weekly_sales_totals(sales_stream: DataFrame, calendar: DataFrame) -> DataFrame:
    """The streaming aggregation: units, revenue, cost and matched lines per weekly key."""
    days = calendar.select(F.col("cal_dt").alias("trans_dt"))
    lines = (sales_stream
             .where(F.col("prod_key").isNotNull() & F.col("store_key").isNotNull())
             .join(days, "trans_dt", "inner"))
    return (lines.groupBy(week_end_date("trans_dt").alias("end_day_of_wk"),
                          "prod_key", "store_key")
            .agg(F.sum("sales_qty").alias("total_sales_qty"),
                 F.sum("sales_amt").alias("total_sales_amt"),
                 F.sum("sales_cost").alias("total_sales_cost"),
                 F.count(F.lit(1)).alias("lines")))


def start(sales_stream: DataFrame, calendar: DataFrame, out_path: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start (or restart from ``checkpoint``) the query writing updated totals to ``out_path``."""
    writer = (weekly_sales_totals(sales_stream, calendar).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: write_batch(rows, batch_id, out_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The totals as of the last finished batch."""
    return latest_rows(read_changelog(spark, out_path, RESULT_SCHEMA), KEY)
