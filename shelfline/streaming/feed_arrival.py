"""When each day's feed became complete, from the landing listing read as a stream.

One stateful aggregation per (root, stamp) keeps the latest arrival of each
of the five required snapshots (a snapshot arrives with its last non-empty
object). The first and last of the five arrivals follow in a projection, and
a (root, stamp) is reported once all five are present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.paths import snapshot_part
from shelfline.operators.feeds import REQUIRED_TABLES
from shelfline.streaming.changelog import latest_rows, read_changelog, write_batch

KEY = ["feed_root", "stamp"]
STATE_SCHEMA = ("feed_root STRING, stamp STRING, first_at TIMESTAMP, complete_at TIMESTAMP, "
                "complete BOOLEAN")


def arrival_state(listing_stream: DataFrame) -> DataFrame:
    objects = (listing_stream.where(F.col("size_bytes") > 0)
               .select(snapshot_part("object_url", 1).alias("feed_root"),
                       snapshot_part("object_url", 2).alias("table_name"),
                       snapshot_part("object_url", 3).alias("stamp"), "last_modified")
               .where(F.col("feed_root").isNotNull()
                      & F.col("table_name").isin(*REQUIRED_TABLES)))
    per_table = [F.max(F.when(F.col("table_name") == t, F.col("last_modified"))).alias(t)
                 for t in REQUIRED_TABLES]
    arrivals = [F.col(t) for t in REQUIRED_TABLES]
    complete = F.lit(True)
    for c in arrivals:
        complete = complete & c.isNotNull()
    return (objects.groupBy(*KEY).agg(*per_table)
            .select(*KEY, F.least(*arrivals).alias("first_at"),
                    F.greatest(*arrivals).alias("complete_at"), complete.alias("complete")))


def start(listing_stream: DataFrame, out_path: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    writer = (arrival_state(listing_stream).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: write_batch(rows, batch_id, out_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def completed_feeds(spark: SparkSession, out_path: str) -> DataFrame:
    """Per root and stamp with all five snapshots present: first and last arrival."""
    state = latest_rows(read_changelog(spark, out_path, STATE_SCHEMA), KEY)
    return state.where("complete").select(*KEY, "first_at", "complete_at")
