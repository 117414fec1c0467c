"""Date and date-stamp expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_end_date(d: Column | str) -> Column:
    """The Saturday on or after ``d``: weeks run Sunday to Saturday.

    ``next_day`` of the previous day gives ``d`` itself when it is a Saturday.
    Spark's ``date_trunc('week')`` starts weeks on Monday, so it is not used.
    """
    col = F.col(d) if isinstance(d, str) else d
    return F.next_day(F.date_sub(col, 1), "Sat")


def date_stamp(d: Column | str) -> Column:
    """A date as its ``yyyyMMdd`` stamp."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "yyyyMMdd")


def stamp_to_date(stamp: Column | str) -> Column:
    """A ``yyyyMMdd`` stamp as a date; null when it is not a valid calendar date."""
    col = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def iso_to_stamp(text: Column | str) -> Column:
    """Rewrite ``yyyy-MM-dd`` text as ``yyyyMMdd``; null unless it is a valid date."""
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                    F.try_to_date(col, "yyyy-MM-dd"))
    return date_stamp(parsed)


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant as its UTC wall-clock time (TIMESTAMP_NTZ).

    Built from epoch seconds, so the session time zone plays no part (a plain
    cast to TIMESTAMP_NTZ would read the wall clock in the session's zone).
    """
    ts = F.col(instant) if isinstance(instant, str) else instant
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.unix_micros(ts)
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def business_date_stamp(instant: Column | str, zone: Column | str) -> Column:
    """The local date of a UTC instant in a named zone or fixed offset, as ``yyyyMMdd``.

    Region names follow their daylight-saving rules; the result never depends
    on the session's or machine's time zone.
    """
    z = F.col(zone) if isinstance(zone, str) else zone
    local = F.convert_timezone(F.lit("UTC"), z, utc_wall_clock(instant))
    return F.date_format(local.cast("date"), "yyyyMMdd")
