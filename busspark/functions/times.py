"""Time expressions that do not depend on the session time zone.

Spark renders TIMESTAMP values in the session zone, so every conversion to
local wall-clock time goes through an explicit zone argument instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ZONE


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def local_wall_clock(ts: Column, zone: str = ZONE) -> Column:
    """The wall-clock reading of an instant in `zone`, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def local_date(ts: Column, zone: str = ZONE) -> Column:
    """The calendar date of an instant in `zone`."""
    return F.to_date(local_wall_clock(ts, zone))


def service_midnight(service_date: Column, zone: str = ZONE) -> Column:
    """00:00 of the operating day in `zone`, as an instant."""
    return F.make_timestamp(
        F.year(service_date),
        F.month(service_date),
        F.dayofmonth(service_date),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit(zone),
    )


def event_timestamp(midnight: Column, elapsed_seconds: Column) -> Column:
    """Midnight plus elapsed seconds of absolute time.

    Adding epoch seconds (not a local interval) keeps readings right across a
    daylight-saving change: 43,200 s on 2020-11-01 is 11:00 local.
    """
    return F.timestamp_seconds(F.unix_seconds(midnight) + elapsed_seconds)


def naive_event_time(service_date: Column, elapsed_seconds: Column) -> Column:
    """Operating day 00:00 plus elapsed seconds, as a zone-less timestamp."""
    return F.timestamp_add("SECOND", elapsed_seconds, service_date.cast("timestamp_ntz"))


def day_class(ts: Column, zone: str = ZONE) -> Column:
    """Saturday, Sunday or Weekday from the local day of an instant; null is Weekday."""
    dow = F.dayofweek(local_wall_clock(ts, zone))
    return (
        F.when(dow == 7, F.lit("Saturday"))
        .when(dow == 1, F.lit("Sunday"))
        .otherwise(F.lit("Weekday"))
    )
