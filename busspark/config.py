"""Defaults shared by the jobs: time zone, unit factor, rule thresholds, field names."""

# Local time of the operating day.
ZONE = "US/Pacific"

# Metres per second to miles per hour, applied without rounding.
MPH_PER_MPS = 2.236936

# Rule thresholds.
MAX_SPEED_MPH = 80
MAX_TRIP_SPAN_M = 300000
MIN_MEAN_SATELLITES = 8
MAX_HEADING = 359

# A consumer batch closes after this many seconds without a message.
IDLE_GAP_SECONDS = 10

# The fourteen members of one GPS reading, in feed order.
CRUMB_FIELDS = [
    "EVENT_NO_TRIP",
    "EVENT_NO_STOP",
    "OPD_DATE",
    "VEHICLE_ID",
    "METERS",
    "ACT_TIME",
    "VELOCITY",
    "DIRECTION",
    "RADIO_QUALITY",
    "GPS_LONGITUDE",
    "GPS_LATITUDE",
    "GPS_SATELLITES",
    "GPS_HDOP",
    "SCHEDULE_DEVIATION",
]

# The four members of one stop event.
STOP_FIELDS = ["trip_id", "route_num", "direction", "service_key"]

# Stop-event service codes and the day labels they stand for.
SERVICE_CODES = {"W": "Weekday", "S": "Saturday", "U": "Sunday"}

# The service_type enum, in declaration order.
SERVICE_LABELS = ["Weekday", "Saturday", "Sunday"]

# Placeholder trip number used for unassigned vehicle movement.
UNASSIGNED_TRIP = 299999999
