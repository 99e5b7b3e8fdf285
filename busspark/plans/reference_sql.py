"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a complete query over the tables registered as views under
their own names (crumb_messages, stop_messages, trip_store, stop_store,
breadcrumb_store). The tests run them in DuckDB and compare with the Spark
jobs. Timestamps are compared as instants.
"""

from __future__ import annotations

_CRUMB_MEMBERS = [
    "EVENT_NO_TRIP", "EVENT_NO_STOP", "OPD_DATE", "VEHICLE_ID", "METERS", "ACT_TIME", "VELOCITY",
    "DIRECTION", "RADIO_QUALITY", "GPS_LONGITUDE", "GPS_LATITUDE", "GPS_SATELLITES", "GPS_HDOP",
    "SCHEDULE_DEVIATION",
]


def _decoded(table: str, members: list[str]) -> str:
    fields = ",\n  ".join(f"json_extract_string(t, '$.{m}') AS {m}" for m in members)
    return f"""
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp"
  FROM {table}
), txt AS (
  SELECT *, try(decode(value)) AS t FROM rec WHERE value IS NOT NULL
)
SELECT topic, "partition", "offset",
  CAST(try_strptime(try(decode(key)), '%Y-%m-%d') AS DATE) AS batch_date,
  "timestamp" AS sent_at,
  {fields}
FROM txt
WHERE t IS NOT NULL AND try(json_valid(t)) AND try(json_type(t)) = 'OBJECT'
"""


# Decoded breadcrumb records: one row per distinct record holding one JSON object.
DECODED_READINGS = _decoded("crumb_messages", _CRUMB_MEMBERS)

# Decoded stop-event records.
DECODED_STOP_EVENTS = _decoded("stop_messages", ["trip_id", "route_num", "direction", "service_key"])

_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS {t}) END"
_DEC = "CASE WHEN regexp_full_match({c}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END"
_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN try(make_date("
    "2000 + CAST(substr({c}, 8, 2) AS INT), "
    "list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr({c}, 4, 3))), "
    "CAST(substr({c}, 1, 2) AS INT))) END"
)
_VELOCITY = "CASE WHEN VELOCITY = '' THEN '0' ELSE VELOCITY END"

_PARSED = [
    ("trip_id", "EVENT_NO_TRIP", _INT.format(c="EVENT_NO_TRIP", t="BIGINT")),
    ("stop_event_id", "EVENT_NO_STOP", _INT.format(c="EVENT_NO_STOP", t="BIGINT")),
    ("service_date", "OPD_DATE", _DATE.format(c="OPD_DATE")),
    ("vehicle_id", "VEHICLE_ID", _INT.format(c="VEHICLE_ID", t="BIGINT")),
    ("meters", "METERS", _INT.format(c="METERS", t="BIGINT")),
    ("act_time", "ACT_TIME", _INT.format(c="ACT_TIME", t="BIGINT")),
    ("velocity", _VELOCITY, _DEC.format(c=f"({_VELOCITY})")),
    ("direction", "DIRECTION", _INT.format(c="DIRECTION", t="INTEGER")),
    ("longitude", "GPS_LONGITUDE", _DEC.format(c="GPS_LONGITUDE")),
    ("latitude", "GPS_LATITUDE", _DEC.format(c="GPS_LATITUDE")),
    ("satellites", "GPS_SATELLITES", _INT.format(c="GPS_SATELLITES", t="INTEGER")),
    ("hdop", "GPS_HDOP", _DEC.format(c="GPS_HDOP")),
    ("schedule_deviation", "SCHEDULE_DEVIATION", _INT.format(c="SCHEDULE_DEVIATION", t="INTEGER")),
]


def _parse_outcome() -> str:
    cols = ",\n  ".join(f"{expr} AS p_{name}" for name, _, expr in _PARSED)
    failed = " OR ".join(
        f"(({src}) IS NOT NULL AND ({src}) <> '' AND ({expr}) IS NULL)" for _, src, expr in _PARSED
    )
    return f"""
WITH decoded AS ({DECODED_READINGS})
SELECT *, {cols},
  ({failed}) AS bad
FROM decoded
"""


# Typed readings: every member parsed, speed in mph.
TYPED_READINGS = f"""
WITH parsed AS ({_parse_outcome()})
SELECT "partition", "offset", batch_date, sent_at,
  p_trip_id AS trip_id, p_stop_event_id AS stop_event_id, p_service_date AS service_date,
  p_vehicle_id AS vehicle_id, p_meters AS meters, p_act_time AS act_time,
  p_velocity * 2.236936::DOUBLE AS speed,
  (VELOCITY IS NULL OR VELOCITY = '') AS speed_missing,
  p_direction AS direction, RADIO_QUALITY AS radio_quality, p_longitude AS longitude,
  p_latitude AS latitude, p_satellites AS satellites, p_hdop AS hdop,
  p_schedule_deviation AS schedule_deviation
FROM parsed WHERE NOT bad
"""

_WITH_TYPED = f"WITH typed AS ({TYPED_READINGS})\n"

# Readings that keep both coordinates.
READINGS_WITH_POSITION = _WITH_TYPED + """
SELECT "partition", "offset" FROM typed WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

# Readings missing exactly one of speed and heading.
SPEED_HEADING_MISMATCH = _WITH_TYPED + """
SELECT "partition", "offset", batch_date, speed_missing, direction IS NULL AS direction_missing
FROM typed WHERE speed_missing <> (direction IS NULL)
"""

# Readings strictly below 80 mph.
READINGS_BELOW_SPEED_LIMIT = _WITH_TYPED + """
SELECT "partition", "offset", speed FROM typed WHERE speed < 80
"""

# Readings with a heading in 0..359 or none.
READINGS_WITH_VALID_HEADING = _WITH_TYPED + """
SELECT "partition", "offset", direction FROM typed WHERE direction IS NULL OR direction BETWEEN 0 AND 359
"""

# Readings with a non-negative elapsed time.
READINGS_WITH_NONNEGATIVE_TIME = _WITH_TYPED + """
SELECT "partition", "offset", act_time FROM typed WHERE act_time >= 0
"""

# Per (batch, trip): readings, mean satellites, odometer span, vehicles.
TRIP_QUALITY_STATS = _WITH_TYPED + """
SELECT batch_date, trip_id, count(*) AS readings, avg(satellites) AS mean_satellites,
  max(meters) - min(meters) AS span,
  count(DISTINCT vehicle_id) AS n_vehicles,
  list_sort(list_distinct(list(vehicle_id) FILTER (WHERE vehicle_id IS NOT NULL))) AS vehicles
FROM typed WHERE trip_id IS NOT NULL GROUP BY batch_date, trip_id
"""

# Trips whose mean satellite count is at most 8.
LOW_SATELLITE_TRIPS = _WITH_TYPED + """
SELECT batch_date, trip_id, avg(satellites) AS mean_satellites
FROM typed WHERE trip_id IS NOT NULL GROUP BY batch_date, trip_id HAVING avg(satellites) <= 8
"""

# Trips spanning more than 300,000 m of odometer.
LONG_TRIPS = _WITH_TYPED + """
SELECT batch_date, trip_id, max(meters) - min(meters) AS span
FROM typed WHERE trip_id IS NOT NULL GROUP BY batch_date, trip_id HAVING max(meters) - min(meters) > 300000
"""

# Trips reporting more than one vehicle.
MULTI_VEHICLE_TRIPS = _WITH_TYPED + """
SELECT batch_date, trip_id, count(DISTINCT vehicle_id) AS n_vehicles,
  list_sort(list_distinct(list(vehicle_id) FILTER (WHERE vehicle_id IS NOT NULL))) AS vehicles
FROM typed WHERE trip_id IS NOT NULL GROUP BY batch_date, trip_id HAVING count(DISTINCT vehicle_id) > 1
"""

# Each reading's odometer against the previous one of its trip and batch, in arrival order.
ODOMETER_STEPS = _WITH_TYPED + """
SELECT "partition", "offset", batch_date, trip_id, meters,
  lag(meters) OVER w AS prev_meters, meters - lag(meters) OVER w AS step
FROM typed WHERE trip_id IS NOT NULL
WINDOW w AS (PARTITION BY batch_date, trip_id ORDER BY sent_at, "partition", "offset")
"""

# Trips whose odometer is missing or falls, with the first fall.
ODOMETER_FAILURES = _WITH_TYPED + """
, steps AS (
  SELECT *, lag(meters) OVER (PARTITION BY batch_date, trip_id ORDER BY sent_at, "partition", "offset") AS prev,
    row_number() OVER (PARTITION BY batch_date, trip_id ORDER BY sent_at, "partition", "offset") AS rn
  FROM typed WHERE trip_id IS NOT NULL
)
SELECT batch_date, trip_id, count(*) AS readings,
  arg_min("offset", rn) FILTER (WHERE meters < prev) AS first_fall_offset
FROM steps GROUP BY batch_date, trip_id
HAVING count(*) FILTER (WHERE meters IS NULL) > 0 OR count(*) FILTER (WHERE meters < prev) > 0
"""

# First arrival of each group of readings equal on the fourteen typed fields, per batch.
FIRST_OF_REPEATED_READINGS = _WITH_TYPED + """
SELECT arg_min("partition", (sent_at, "partition", "offset")) AS "partition",
  arg_min("offset", (sent_at, "partition", "offset")) AS "offset",
  batch_date, count(*) AS copies
FROM typed
GROUP BY batch_date, trip_id, stop_event_id, service_date, vehicle_id, meters, act_time, speed,
  direction, radio_quality, longitude, latitude, satellites, hdop, schedule_deviation
"""

# Readings arriving a day or more after the morning following their operating day.
LATE_READINGS = _WITH_TYPED + """
SELECT service_date, CAST(date_diff('day', service_date, batch_date) - 1 AS INTEGER) AS days_late,
  count(*) AS readings, count(DISTINCT trip_id) AS trips
FROM typed WHERE service_date IS NOT NULL AND batch_date IS NOT NULL
  AND date_diff('day', service_date, batch_date) - 1 >= 1
GROUP BY ALL
"""

# Trips seen in two or more batches.
TRIPS_IN_SEVERAL_BATCHES = _WITH_TYPED + """
SELECT trip_id, count(DISTINCT batch_date) AS n_batches, min(batch_date) AS first_batch,
  max(batch_date) AS last_batch, count(*) AS readings
FROM typed WHERE trip_id IS NOT NULL AND batch_date IS NOT NULL
GROUP BY trip_id HAVING count(DISTINCT batch_date) >= 2
"""

# Event time of each reading: Pacific midnight of the operating day plus elapsed seconds.
READING_EVENT_TIMES = _WITH_TYPED + """
, m AS (
  SELECT "partition", "offset", act_time,
    make_timestamptz(year(service_date), month(service_date), day(service_date), 0, 0, 0, 'US/Pacific') AS midnight
  FROM typed
)
SELECT "partition", "offset", midnight,
  to_timestamp(epoch(midnight) + act_time) AS tstamp,
  timezone('US/Pacific', to_timestamp(epoch(midnight) + act_time)) AS local_time
FROM m
"""

# Day class from the local day of the event time.
READING_DAY_CLASSES = _WITH_TYPED + """
, m AS (
  SELECT "partition", "offset",
    timezone('US/Pacific', to_timestamp(epoch(make_timestamptz(year(service_date), month(service_date),
      day(service_date), 0, 0, 0, 'US/Pacific')) + act_time)) AS local_time
  FROM typed
)
SELECT "partition", "offset",
  CASE dayofweek(local_time) WHEN 6 THEN 'Saturday' WHEN 0 THEN 'Sunday' ELSE 'Weekday' END AS day_class
FROM m
"""

# Typed stop events.
TYPED_STOP_EVENTS = f"""
WITH d AS ({DECODED_STOP_EVENTS})
SELECT "partition", "offset", batch_date,
  CASE WHEN regexp_full_match(trip_id, '\\s*-?[0-9]+(\\.0*)?\\s*') THEN TRY_CAST(regexp_extract(trim(trip_id), '^(-?[0-9]+)', 1) AS BIGINT) END AS trip_id,
  CASE WHEN regexp_full_match(route_num, '\\s*-?[0-9]+(\\.0*)?\\s*') THEN TRY_CAST(regexp_extract(trim(route_num), '^(-?[0-9]+)', 1) AS INTEGER) END AS route_id,
  CASE WHEN regexp_full_match(direction, '\\s*-?[0-9]+(\\.0*)?\\s*') THEN TRY_CAST(regexp_extract(trim(direction), '^(-?[0-9]+)', 1) AS INTEGER) END AS direction,
  service_key AS service_code,
  CASE WHEN service_key = 'W' THEN 'Weekday' WHEN service_key = 'S' THEN 'Saturday' ELSE 'Sunday' END AS service_label
FROM d
"""

# Stop events per batch and trip: records and distinct non-null routes.
TRIP_ROUTE_COUNTS = f"""
WITH t AS ({TYPED_STOP_EVENTS})
SELECT batch_date, trip_id, count(*) AS "rows", count(DISTINCT route_id) AS n_routes
FROM t WHERE trip_id IS NOT NULL GROUP BY batch_date, trip_id
"""

# Trips of a batch with more than one route.
TRIPS_WITH_SEVERAL_ROUTES = f"""
WITH t AS ({TYPED_STOP_EVENTS})
SELECT batch_date, trip_id, list_sort(list_distinct(list(route_id) FILTER (WHERE route_id IS NOT NULL))) AS routes
FROM t WHERE trip_id IS NOT NULL GROUP BY batch_date, trip_id HAVING count(DISTINCT route_id) > 1
"""

# Valid service codes per batch with the winning and greatest code.
SERVICE_KEY_COUNTS = f"""
WITH d AS ({DECODED_STOP_EVENTS}),
c AS (SELECT batch_date, service_key, count(*) AS n FROM d WHERE service_key IN ('W', 'S', 'U') GROUP BY ALL)
SELECT batch_date, service_key, n,
  arg_max(service_key, (n, service_key)) OVER (PARTITION BY batch_date) AS winner,
  max(service_key) OVER (PARTITION BY batch_date) AS greatest
FROM c
"""

# The trip view: stored trips joined to their stop rows, route from Stop.
FIXED_TRIP = """
SELECT t.trip_id, s.route_id, t.vehicle_id, s.service_key, s.direction
FROM trip_store t JOIN stop_store s ON t.trip_id = s.trip_id
"""

# The trip view keeping Trip's placeholder route.
FIXED_TRIP_OBSERVED = """
SELECT t.trip_id, t.route_id, t.vehicle_id, s.service_key, s.direction
FROM trip_store t JOIN stop_store s ON t.trip_id = s.trip_id
"""

# Trip rows left after deleting every row with a newer row of the same trip and route.
LATEST_TRIP_ROWS = """
SELECT * FROM trip_store a WHERE NOT EXISTS (
  SELECT 1 FROM trip_store b WHERE b.trip_id = a.trip_id AND b.route_id = a.route_id AND b.id > a.id)
"""

# BreadCrumb rows left after deleting every row with a newer row of the same trip and time.
LATEST_BREADCRUMB_ROWS = """
SELECT * FROM breadcrumb_store a WHERE NOT EXISTS (
  SELECT 1 FROM breadcrumb_store b WHERE b.trip_id = a.trip_id AND b.tstamp = a.tstamp AND b.id > a.id)
"""

# Stop rows left after deleting every row with a newer row of the same trip.
LATEST_STOP_ROWS = """
SELECT * FROM stop_store a WHERE NOT EXISTS (
  SELECT 1 FROM stop_store b WHERE b.trip_id = a.trip_id AND b.id > a.id)
"""

# The trip view over the cleaned Trip and Stop tables.
CLEANED_TRIP_VIEW = f"""
WITH t AS ({LATEST_TRIP_ROWS}), s AS ({LATEST_STOP_ROWS})
SELECT t.trip_id, s.route_id, t.vehicle_id, s.service_key, s.direction
FROM t JOIN s ON t.trip_id = s.trip_id
"""

# Stored trips with no stop row.
TRIPS_WITHOUT_STOPS = """
SELECT trip_id, count(*) AS trip_rows,
  list_sort(list_distinct(list(vehicle_id) FILTER (WHERE vehicle_id IS NOT NULL))) AS vehicles
FROM trip_store t
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stop_store s WHERE s.trip_id = t.trip_id)
GROUP BY trip_id
"""

# Trips whose GPS day class differs from their stop row's label.
SERVICE_DAY_MISMATCH = """
SELECT t.trip_id, t.service_key AS trip_service_key, s.service_key AS stop_service_key, count(*) AS pairs
FROM trip_store t JOIN stop_store s ON t.trip_id = s.trip_id
WHERE t.service_key IS NOT NULL AND s.service_key IS NOT NULL AND t.service_key <> s.service_key
GROUP BY ALL
"""

# Stored labels outside the service type.
SERVICE_TYPE_VIOLATIONS = """
SELECT 'stop_store' AS table_name, id, service_key FROM stop_store
WHERE service_key IS NOT NULL AND service_key NOT IN ('Weekday', 'Saturday', 'Sunday')
UNION ALL
SELECT 'trip_store', id, service_key FROM trip_store
WHERE service_key IS NOT NULL AND service_key NOT IN ('Weekday', 'Saturday', 'Sunday')
"""

# The stored Trip table as exported.
TRIP_EXPORT = "SELECT * FROM trip_store"

# Byte-identical deliveries of the breadcrumb topic.
DUPLICATE_DELIVERIES = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM crumb_messages WHERE value IS NOT NULL
)
SELECT try(decode(key)) AS key, sha256(value) AS value_sha256, count(*) AS copies,
  arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
  arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM rec GROUP BY key, value HAVING count(*) >= 2
"""

# Consumer batches: runs of records per key with no silence over ten seconds.
IDLE_GAP_BATCHES = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, "timestamp" FROM crumb_messages
), g AS (
  SELECT *, CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp")) > 10000000
    THEN 1 ELSE 0 END AS brk
  FROM rec
), b AS (
  SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS batch FROM g
)
SELECT try(decode(key)) AS key, min("timestamp") AS first_sent, max("timestamp") AS last_sent, count(*) AS records
FROM b GROUP BY b.key, batch
"""

# Mean speed of the readings left above per cell of a thousandth of a degree, day class and local hour.
SPEED_MAP = f"""
WITH kept AS (
  SELECT *, timezone('US/Pacific', timezone('UTC', tstamp::TIMESTAMP)) AS here FROM ({LATEST_BREADCRUMB_ROWS})
  WHERE tstamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND speed IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(speed))
SELECT floor(latitude::DECIMAL(18,6) * 1000)::BIGINT AS lat_cell, floor(longitude::DECIMAL(18,6) * 1000)::BIGINT AS lon_cell,
  CASE dayofweek(here) WHEN 6 THEN 'Saturday' WHEN 0 THEN 'Sunday' ELSE 'Weekday' END AS day_class,
  hour(here)::INTEGER AS local_hour, count(*) AS readings, avg(speed) AS mean_speed
FROM kept GROUP BY ALL
"""

# The stored stop rows without ids and repeats.
STOP_TABLE = "SELECT DISTINCT trip_id, route_id, service_key, direction FROM stop_store"

# Stored trips with two readings or more as lines, with route and direction.
TRIP_PATHS = f"""
WITH placed AS (
  SELECT * FROM ({LATEST_BREADCRUMB_ROWS})
  WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
), lines AS (
  SELECT trip_id, count(*) AS points, min(tstamp) AS first_tstamp, max(tstamp) AS last_tstamp,
    list([longitude, latitude] ORDER BY tstamp) AS path
  FROM placed GROUP BY trip_id HAVING count(*) > 1
)
SELECT l.trip_id, s.route_id, s.direction, points, first_tstamp, last_tstamp, path
FROM lines l LEFT JOIN ({LATEST_STOP_ROWS}) s ON l.trip_id = s.trip_id
"""
