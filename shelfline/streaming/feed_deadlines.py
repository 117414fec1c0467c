"""Alerts for feeds that are incomplete at their deadline, from the listing read as a stream.

Every landing root keeps the arrivals of the dates still open, and a timer for
the next deadline. The timer runs on the time of the stream, the latest
``last_modified`` of all roots, so a root that falls silent is noticed too. An
alert is written once, when the stream passes the deadline, and stays: snapshots
that land later do not withdraw it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfline.functions.paths import object_root, snapshot_part
from shelfline.operators.feeds import REQUIRED_TABLES
from shelfline.streaming.changelog import BATCH, read_changelog, write_batch

ZONE = "America/Montreal"
DEADLINE = dt.time(3)
ALERT_SCHEMA = "feed_root STRING, stamp STRING, deadline_at TIMESTAMP, missing ARRAY<STRING>"
#: The next date to decide, and when each snapshot (stamp/table) of the open dates arrived.
STATE_SCHEMA = "next_day DATE, snapshots ARRAY<STRING>, arrived ARRAY<BIGINT>"


def _micros(day: dt.date, deadline: dt.time, zone: str) -> int:
    """A date's deadline in microseconds since 1970."""
    return int(dt.datetime.combine(day, deadline, ZoneInfo(zone)).timestamp()) * 1_000_000


def alerts(listing_stream: DataFrame, deadline: dt.time = DEADLINE, zone: str = ZONE) -> DataFrame:
    """One row for each root and date that lacks snapshots at the deadline.

    The listing comes in order of ``last_modified``. A root's dates count from
    the first deadline after its first object, whatever that object is.
    """
    def decide(key: tuple[str], frames: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        next_day, snapshots, arrived = state.get if state.exists else (None, [], [])
        arrivals = dict(zip(snapshots, arrived))
        if not state.hasTimedOut:
            first = math.inf
            for frame in frames:
                first = min(first, frame["at"].min())
                own = frame.dropna(subset="snapshot")
                for snapshot, at in own.groupby("snapshot")["at"].min().items():
                    arrivals[snapshot] = min(at, arrivals.get(snapshot, at))
            if next_day is None:
                next_day = dt.datetime.fromtimestamp(first / 1e6, ZoneInfo(zone)).date()
                if _micros(next_day, deadline, zone) <= first:
                    next_day += dt.timedelta(days=1)
        rows = []
        while (due := _micros(next_day, deadline, zone)) <= state.getCurrentWatermarkMs() * 1000:
            stamp = next_day.strftime("%Y%m%d")
            missing = [table for table in sorted(REQUIRED_TABLES)
                       if arrivals.get(f"{stamp}/{table}", due + 1) > due]
            if missing:
                rows.append((key[0], stamp, due, missing))
            next_day += dt.timedelta(days=1)
        # Snapshots of dates already decided change nothing any more.
        arrivals = {k: int(at) for k, at in arrivals.items() if k[:8] >= next_day.strftime("%Y%m%d")}
        state.update((next_day, list(arrivals), list(arrivals.values())))
        state.setTimeoutTimestamp(due // 1000 - 1)  # fires when the stream reaches the deadline
        yield pd.DataFrame(rows, columns=["feed_root", "stamp", "due", "missing"])

    present = (F.col("size_bytes") > 0) & snapshot_part("object_url", 2).isin(*REQUIRED_TABLES)
    name = F.concat_ws("/", snapshot_part("object_url", 3), snapshot_part("object_url", 2))
    objects = (listing_stream.withWatermark("last_modified", "0 seconds")
               .select(object_root("object_url").alias("feed_root"), "last_modified",
                       F.unix_micros("last_modified").alias("at"),
                       F.when(present, name).alias("snapshot"))
               .where(F.col("feed_root").isNotNull()))
    decided = objects.groupBy("feed_root").applyInPandasWithState(
        decide, "feed_root STRING, stamp STRING, due BIGINT, missing ARRAY<STRING>", STATE_SCHEMA,
        "append", GroupStateTimeout.EventTimeTimeout)
    return decided.select("feed_root", "stamp", F.timestamp_micros("due").alias("deadline_at"),
                          "missing")


def start(listing_stream: DataFrame, out_path: str, checkpoint: str, deadline: dt.time = DEADLINE,
          zone: str = ZONE, available_now: bool = True) -> StreamingQuery:
    writer = (alerts(listing_stream, deadline, zone).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: write_batch(rows, batch_id, out_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def raised_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return read_changelog(spark, out_path, ALERT_SCHEMA).drop(BATCH)
