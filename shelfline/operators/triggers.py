"""Starts of the daily job: date stamps and de-duplication of repeated starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import business_date_stamp, iso_to_stamp
from shelfline.functions.paths import snapshot_part
from shelfline.schemas import TABLES


def business_date_stamps(triggers: DataFrame) -> DataFrame:
    """Each start's local business date (in the zone it names) as ``yyyyMMdd``."""
    return triggers.select("trigger_id", business_date_stamp("fired_at", "zone").alias("stamp"))


def scheduler_date_stamps(triggers: DataFrame) -> DataFrame:
    """The scheduler's requested ``yyyy-MM-dd`` date as the ``yyyyMMdd`` stamp; null if invalid."""
    return triggers.select("trigger_id", iso_to_stamp("requested_ds").alias("stamp"))


def trigger_dedup(triggers: DataFrame) -> DataFrame:
    """One effective run per landing root and requested date.

    The first start is the earliest ``fired_at``, ties broken by the smaller
    id; duplicated deliveries and retries are counted, manual reruns apart.
    """
    first = F.min(F.struct("fired_at", "trigger_id"))
    return (triggers.where(F.col("requested_ds").isNotNull())
            .groupBy("feed_root", "requested_ds")
            .agg(first.alias("first"),
                 F.count(F.lit(1)).alias("starts"),
                 F.count(F.when(F.col("source") == "manual", F.lit(1))).alias("reruns"),
                 F.max("fired_at").alias("last_fired_at"))
            .select("feed_root", "requested_ds",
                    F.col("first.trigger_id").alias("first_trigger_id"),
                    "starts", "reruns", "last_fired_at"))


def gate_replay(triggers: DataFrame, listing: DataFrame) -> DataFrame:
    """What the feed check would have decided at each start, given what had landed by then.

    ``ready_at`` is when the start's feed became complete, null if it never did.
    The listing is reduced to one row per root and stamp, holding each required
    table's first arrival, before it meets the starts.
    """
    first = {t: F.min(F.when(F.col("table_name") == t, F.col("last_modified"))) for t in TABLES}
    arrivals = (listing.where(F.col("size_bytes") > 0)
                .select(snapshot_part("object_url", 1).alias("feed_root"),
                        snapshot_part("object_url", 2).alias("table_name"),
                        snapshot_part("object_url", 3).alias("stamp"), "last_modified")
                .where(F.col("feed_root").isNotNull())
                .groupBy("feed_root", "stamp").agg(*[at.alias(t) for t, at in first.items()]))
    absent = [F.when(F.col(t).isNull() | (F.col(t) > F.col("fired_at")), F.lit(t))
              for t in sorted(TABLES)]
    complete = F.lit(True)
    for table in TABLES:
        complete = complete & F.col(table).isNotNull()
    return (triggers.withColumn("stamp", business_date_stamp("fired_at", "zone"))
            .join(arrivals, ["feed_root", "stamp"], "left")
            .withColumn("missing", F.array_compact(F.array(*absent)))
            .select("trigger_id", "feed_root", "stamp",
                    F.when(F.size("missing") == 0, "launch").otherwise("alert").alias("action"),
                    "missing", F.when(complete, F.greatest(*TABLES)).alias("ready_at")))
