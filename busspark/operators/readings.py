"""Typing GPS readings and shaping them as BreadCrumb and Trip rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ZONE
from ..functions import (
    day_class,
    event_timestamp,
    fill_blank_speed,
    local_wall_clock,
    mps_to_mph,
    naive_event_time,
    parse_decimal,
    parse_integer,
    parse_opd_date,
    service_midnight,
)

# Typed column, source member and parser, in the order failures are reported.
_PARSERS = [
    ("trip_id", "EVENT_NO_TRIP", lambda c: parse_integer(c, "bigint")),
    ("stop_event_id", "EVENT_NO_STOP", lambda c: parse_integer(c, "bigint")),
    ("service_date", "OPD_DATE", parse_opd_date),
    ("vehicle_id", "VEHICLE_ID", lambda c: parse_integer(c, "bigint")),
    ("meters", "METERS", lambda c: parse_integer(c, "bigint")),
    ("act_time", "ACT_TIME", lambda c: parse_integer(c, "bigint")),
    ("velocity", "VELOCITY", parse_decimal),
    ("direction", "DIRECTION", lambda c: parse_integer(c, "int")),
    ("longitude", "GPS_LONGITUDE", parse_decimal),
    ("latitude", "GPS_LATITUDE", parse_decimal),
    ("satellites", "GPS_SATELLITES", lambda c: parse_integer(c, "int")),
    ("hdop", "GPS_HDOP", parse_decimal),
    ("schedule_deviation", "SCHEDULE_DEVIATION", lambda c: parse_integer(c, "int")),
]

#: Members parsed in one step.
PARSED_TOGETHER = 5

TYPED_COLUMNS = [
    "partition",
    "offset",
    "batch_date",
    "sent_at",
    "trip_id",
    "stop_event_id",
    "service_date",
    "vehicle_id",
    "meters",
    "act_time",
    "speed",
    "speed_missing",
    "direction",
    "radio_quality",
    "longitude",
    "latitude",
    "satellites",
    "hdop",
    "schedule_deviation",
]

# The fourteen typed fields two readings must share to repeat each other.
READING_FIELDS = [
    "trip_id",
    "stop_event_id",
    "service_date",
    "vehicle_id",
    "meters",
    "act_time",
    "speed",
    "direction",
    "radio_quality",
    "longitude",
    "latitude",
    "satellites",
    "hdop",
    "schedule_deviation",
]

# Arrival order of records within a batch.
ARRIVAL = ["sent_at", "partition", "offset"]


def _source_text(member: str) -> Column:
    c = F.col(member)
    return fill_blank_speed(c) if member == "VELOCITY" else c


def with_parse_outcome(decoded: DataFrame) -> DataFrame:
    """Parse every member; bad_field names the first non-blank member that failed.

    The values pass through generators, so that filters on them do not parse again. A few
    members are parsed at a time: all of them in one step take twice as long.
    """
    rows = decoded
    for start in range(0, len(_PARSERS), PARSED_TOGETHER):
        some = _PARSERS[start : start + PARSED_TOGETHER]
        parsed = rows.select("*", *[parse(_source_text(member)).alias(f"_p_{name}") for name, member, parse in some])
        values = F.struct(*[F.col(f"_p_{name}").alias(f"_v_{name}") for name, _, _ in some])
        rows = parsed.select(*rows.columns, F.inline(F.array(values)))
    failures = []
    for name, member, _ in _PARSERS:
        text = _source_text(member)
        failed = text.isNotNull() & (text != "") & F.col(f"_v_{name}").isNull()
        failures.append(F.when(failed, F.struct(F.lit(member).alias("field"), F.col(member).alias("value"))))
    bad = F.coalesce(*failures)
    return rows.select("*", bad["field"].alias("bad_field"), bad["value"].alias("bad_value"))


def type_breadcrumbs(decoded: DataFrame, keep_velocity: bool = False) -> DataFrame:
    """Typed readings whose members all parse; see typing_quarantine for the rest.

    keep_velocity adds the parsed velocity in m/s for the archived reshape.
    """
    return parsed_readings(with_parse_outcome(decoded).filter(F.col("bad_field").isNull()), keep_velocity)


def parsed_readings(outcome: DataFrame, keep_velocity: bool = False, others: tuple[str, ...] = ()) -> DataFrame:
    """The typed columns of readings with parse outcome, and `others` as they are."""

    def v(name: str):
        return F.col(f"_v_{name}").alias(name)

    extra = [v("velocity"), *others] if keep_velocity else others
    return outcome.select(
        "partition",
        "offset",
        "batch_date",
        "sent_at",
        v("trip_id"),
        v("stop_event_id"),
        v("service_date"),
        v("vehicle_id"),
        v("meters"),
        v("act_time"),
        mps_to_mph(F.col("_v_velocity")).alias("speed"),
        (F.col("VELOCITY").isNull() | (F.col("VELOCITY") == "")).alias("speed_missing"),
        v("direction"),
        F.col("RADIO_QUALITY").alias("radio_quality"),
        v("longitude"),
        v("latitude"),
        v("satellites"),
        v("hdop"),
        v("schedule_deviation"),
        *extra,
    )


def typing_quarantine(decoded: DataFrame) -> DataFrame:
    """Decoded readings holding text that is not a number or date where one is needed."""
    return unparsed_readings(with_parse_outcome(decoded))


def unparsed_readings(outcome: DataFrame) -> DataFrame:
    """Those of the readings with parse outcome that hold a bad member."""
    return outcome.filter(F.col("bad_field").isNotNull()).select(
        "partition", "offset", "batch_date", F.col("bad_field").alias("field"), "bad_value"
    )


def speed_mph(decoded: DataFrame) -> DataFrame:
    """Velocity in m/s (blank is 0) and unrounded mph, for blank, null or integer text."""
    text = F.col("VELOCITY")
    mps = parse_integer(fill_blank_speed(text), "bigint")
    return decoded.filter(text.isNull() | (text == "") | mps.isNotNull()).select(
        "partition",
        "offset",
        mps.alias("velocity_mps"),
        mps_to_mph(mps).alias("speed_mph"),
    )


def with_event_times(typed: DataFrame, zone: str = ZONE) -> DataFrame:
    """Adds midnight, tstamp (absolute) and local_time (wall clock in the zone)."""
    midnight = service_midnight(F.col("service_date"), zone)
    return typed.withColumn("midnight", midnight).withColumn(
        "tstamp", event_timestamp(F.col("midnight"), F.col("act_time"))
    ).withColumn("local_time", local_wall_clock(F.col("tstamp"), zone))


def event_times(typed: DataFrame, zone: str = ZONE) -> DataFrame:
    return with_event_times(typed, zone).select("partition", "offset", "midnight", "tstamp", "local_time")


def day_classes(typed: DataFrame, zone: str = ZONE) -> DataFrame:
    t = with_event_times(typed, zone)
    return t.select("partition", "offset", day_class(F.col("tstamp"), zone).alias("day_class"))


def breadcrumb_columns(zone: str = ZONE) -> list[Column]:
    """The six BreadCrumb columns of a typed reading."""
    midnight = service_midnight(F.col("service_date"), zone)
    return [
        event_timestamp(midnight, F.col("act_time")).alias("tstamp"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("direction"),
        F.col("speed"),
        F.col("trip_id"),
    ]


def trip_columns(zone: str = ZONE) -> list[Column]:
    """The five Trip columns of a typed reading; route and direction are placeholders."""
    midnight = service_midnight(F.col("service_date"), zone)
    tstamp = event_timestamp(midnight, F.col("act_time"))
    return [
        F.col("trip_id"),
        F.when(F.col("stop_event_id").isNotNull(), F.lit(0)).cast("int").alias("route_id"),
        F.col("vehicle_id"),
        day_class(tstamp, zone).alias("service_key"),
        F.when(F.col("direction").isNotNull(), F.lit(0)).cast("int").alias("direction"),
    ]


def breadcrumb_rows(typed: DataFrame, zone: str = ZONE) -> DataFrame:
    """Every typed reading as a BreadCrumb row, keyed by its record."""
    return typed.select("partition", "offset", *breadcrumb_columns(zone))


def trip_rows(typed: DataFrame, zone: str = ZONE) -> DataFrame:
    """Distinct Trip rows over the whole input, nulls equal."""
    return typed.select(*trip_columns(zone)).distinct()


def unvalidated_tables(typed: DataFrame) -> DataFrame:
    """The archived reshape: no rules, no time zone, velocity left in m/s.

    Takes readings typed with keep_velocity=True. Its Trip side holds the stop
    event id as route and the heading as direction.
    """
    return typed.select(
        "partition",
        "offset",
        naive_event_time(F.col("service_date"), F.col("act_time")).alias("tstamp"),
        "latitude",
        "longitude",
        "direction",
        F.col("velocity").cast("double").alias("velocity"),
        "trip_id",
        F.col("stop_event_id").alias("route_id"),
        "vehicle_id",
    )
