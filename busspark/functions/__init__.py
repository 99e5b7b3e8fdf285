"""Column expressions: text parsing, times, labels and units."""

from .labels import as_service_type, decode_service_key, service_type_rank
from .parse import (
    blank_to_null,
    is_blank,
    parse_decimal,
    parse_integer,
    parse_opd_date,
    parse_whole_number,
)
from .times import (
    day_class,
    event_timestamp,
    local_date,
    local_wall_clock,
    naive_event_time,
    service_midnight,
)
from .units import fill_blank_speed, mps_to_mph

__all__ = [
    "as_service_type",
    "blank_to_null",
    "day_class",
    "decode_service_key",
    "event_timestamp",
    "fill_blank_speed",
    "is_blank",
    "local_date",
    "local_wall_clock",
    "mps_to_mph",
    "naive_event_time",
    "parse_decimal",
    "parse_integer",
    "parse_opd_date",
    "parse_whole_number",
    "service_midnight",
    "service_type_rank",
]
