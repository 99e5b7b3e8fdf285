"""The two sample inputs and the boundary cases of the rules, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from busspark.functions import parse_whole_number
from busspark.operators import crumb_rules, messages as M, readings, stop_events, store
from busspark.plans import crumb_job

from .helpers import messages, reading

# A bus that stands, drives off and stops again, made up for the test: odometer, time, velocity.
SAMPLE = [("1500", "30600", ""), ("1500", "30605", "0"), ("1530", "30610", "6"), ("1600", "30620", "10"), ("1610", "30625", "2")]


def sample_messages(spark):
    return messages(spark, [reading(METERS=m, ACT_TIME=t, VELOCITY=v) for m, t, v in SAMPLE])


def typed_of(spark, payloads, **kw):
    return readings.type_breadcrumbs(M.decode_breadcrumbs(messages(spark, payloads, **kw)))


def outcomes(spark, payloads, profile="intended"):
    v = crumb_rules.validate_breadcrumbs(typed_of(spark, payloads), profile)
    return [r["outcome"] for r in v.orderBy("offset").collect()]


@pytest.mark.parametrize("profile", ["intended", "observed"])
def test_sample_readings_load_whole(spark, profile):
    typed = readings.type_breadcrumbs(M.decode_breadcrumbs(sample_messages(spark)))
    v = crumb_rules.validate_breadcrumbs(typed, profile)
    kept = crumb_rules.kept(v)
    crumbs = crumb_job.breadcrumb_table(kept).orderBy("tstamp").collect()
    assert len(crumbs) == 5
    assert int(crumbs[0]["tstamp"].replace(tzinfo=dt.timezone.utc).timestamp()) == 1718206200
    assert [round(r["speed"], 5) for r in crumbs] == [0.0, 0.0, 13.42162, 22.36936, 4.47387]
    trips = [tuple(r)[1:] for r in crumb_job.trip_table(kept).collect()]
    assert trips == [(300100200, 0, 501, "Weekday", 0)]
    stats = crumb_rules.trip_quality_stats(typed).collect()[0]
    assert stats["span"] == 110 and stats["mean_satellites"] == 10
    report = {r["rule"]: r["violations"] for r in crumb_rules.rule_report(crumb_rules.validate_breadcrumbs(typed)).collect()}
    assert report["speed_heading"] == 1 and sum(report.values()) == 1


def test_blank_latitude(spark):
    rows = [reading(GPS_LATITUDE=""), reading(METERS="20001", ACT_TIME="44655")]
    assert outcomes(spark, rows, "intended") == ["require_position", "kept"]
    assert outcomes(spark, rows, "observed") == ["kept", "kept"]


def test_speed_limit_boundaries(spark):
    rows = [reading(VELOCITY="35", METERS="1"), reading(VELOCITY="36", METERS="2"),
            reading(VELOCITY="", METERS="3"), reading(VELOCITY=None, METERS="4")]
    assert outcomes(spark, rows) == ["kept", "limit_speed", "kept", "limit_speed"]
    speeds = [r["speed"] for r in typed_of(spark, rows).orderBy("offset").collect()]
    assert speeds[0] == pytest.approx(78.29276) and speeds[1] == pytest.approx(80.529696) and speeds[2] == 0


def test_monotonic_odometer(spark):
    ok = [reading(METERS=m, ACT_TIME=str(44000 + i)) for i, m in enumerate(["10", "10", "20"])]
    bad = [reading(EVENT_NO_TRIP="300100201", METERS=m, ACT_TIME=str(45000 + i)) for i, m in enumerate(["10", "9", "20"])]
    assert outcomes(spark, ok + bad) == ["kept"] * 3 + ["monotonic_odometer"] * 3
    fails = crumb_rules.monotonic_odometer_failures(typed_of(spark, ok + bad)).collect()
    assert [(r["trip_id"], r["readings"], r["first_fall_offset"]) for r in fails] == [(300100201, 3, 4)]


def test_heading_range(spark):
    base = [reading(DIRECTION=d, ACT_TIME=str(44000 + i), METERS=str(i)) for i, d in enumerate(["0", "359", ""])]
    assert outcomes(spark, base, "intended") == ["kept"] * 3
    assert outcomes(spark, base, "observed") == ["kept"] * 3
    more = base + [reading(DIRECTION="400", ACT_TIME="44010", METERS="10")]
    assert outcomes(spark, more, "intended") == ["kept", "kept", "kept", "limit_heading"]
    assert outcomes(spark, more, "observed") == ["limit_heading", "kept", "limit_heading", "limit_heading"]


def test_repeats_differing_in_hdop_both_pass(spark):
    rows = [reading(GPS_HDOP="0.7"), reading(GPS_HDOP="0.8"), reading(GPS_HDOP="0.7")]
    assert outcomes(spark, rows) == ["kept", "kept", "repeated_reading"]


def test_trip_warnings(spark):
    rows = [reading(GPS_SATELLITES=s, METERS=m, ACT_TIME=str(44000 + i), VEHICLE_ID=v)
            for i, (s, m, v) in enumerate([("8", "0", "1"), ("8", "300000", "2")])]
    rows += [reading(EVENT_NO_TRIP="300100202", METERS=m, ACT_TIME=str(45000 + i)) for i, m in enumerate(["0", "300001"])]
    t = typed_of(spark, rows)
    assert [r["trip_id"] for r in crumb_rules.satellite_mean_warnings(t).collect()] == [300100200]
    assert [r["trip_id"] for r in crumb_rules.trip_distance_warnings(t).collect()] == [300100202]
    assert [(r["trip_id"], list(r["vehicles"])) for r in crumb_rules.single_vehicle_warnings(t).collect()] == [(300100200, [1, 2])]


def test_nonnegative_time(spark):
    two = [reading(ACT_TIME="0", METERS="1"), reading(ACT_TIME="", METERS="2")]
    assert outcomes(spark, two, "intended") == ["kept", "nonnegative_time"]
    assert outcomes(spark, two, "observed") == ["kept", "kept"]
    three = two + [reading(ACT_TIME="-1", METERS="3")]
    assert outcomes(spark, three, "intended") == ["kept", "nonnegative_time", "nonnegative_time"]
    assert outcomes(spark, three, "observed") == ["kept", "nonnegative_time", "nonnegative_time"]


@pytest.mark.parametrize(
    "date,seconds,epoch,local",
    [
        ("01-NOV-20", "43200", 1604257200, dt.datetime(2020, 11, 1, 11, 0)),
        ("01-NOV-20", "90000", 1604304000, dt.datetime(2020, 11, 2, 0, 0)),
        ("14-MAR-21", "43200", 1615752000, dt.datetime(2021, 3, 14, 13, 0)),
    ],
)
def test_event_times_across_daylight_saving(spark, date, seconds, epoch, local):
    t = typed_of(spark, [reading(OPD_DATE=date, ACT_TIME=seconds)])
    r = readings.event_times(t).collect()[0]
    assert int(r["tstamp"].replace(tzinfo=dt.timezone.utc).timestamp()) == epoch
    assert r["local_time"] == local


def test_event_times_ignore_session_zone(spark):
    t = typed_of(spark, [reading(OPD_DATE="01-NOV-20", ACT_TIME="43200")])
    before = readings.event_times(t).select(F.unix_seconds("tstamp"), F.col("local_time").cast("string")).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = readings.event_times(t).select(F.unix_seconds("tstamp"), F.col("local_time").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_day_class_follows_event_time(spark):
    t = typed_of(spark, [reading(OPD_DATE="14-JUN-24", ACT_TIME="90000")])
    assert readings.day_classes(t).collect()[0]["day_class"] == "Saturday"


def test_dead_letters_and_empty_object(spark):
    # Deliberately broken payloads, made up for the test.
    bad = [b"{oops", b"[1]", b"null", b"", b"{}", None, b"\xff\xfe", b"{'A':'1'}", b'{"A":"1"} x']
    df = messages(spark, bad)
    letters = {r["offset"]: r["reason"] for r in M.dead_letters(df).collect()}
    assert letters == {0: "not_json", 1: "not_object", 2: "not_object", 3: "not_json", 5: "null_value",
                       6: "not_utf8", 7: "not_json", 8: "not_json"}
    decoded = M.decode_breadcrumbs(df).collect()
    assert len(decoded) == 1 and all(decoded[0][f] is None for f in readings.READING_FIELDS if f in decoded[0])


def test_numbers_keep_their_text(spark):
    df = messages(spark, [b'{"EVENT_NO_TRIP": 300100200, "METERS": "20", "EXTRA": {"x": 1}, "GPS_LATITUDE": 44.100250,'
                          b' "GPS_HDOP": "1.50", "NOTE": "\\"GPS_HDOP\\": 2.5,"}'])
    r = M.decode_breadcrumbs(df).collect()[0]
    assert r["EVENT_NO_TRIP"] == "300100200" and r["METERS"] == "20" and r["VELOCITY"] is None
    assert r["GPS_LATITUDE"] == "44.100250" and r["GPS_HDOP"] == "1.50"


def test_nested_repeated_and_negative_numbers(spark):
    # Payloads made up for the test.
    df = messages(spark, [b'{"EXTRA":{"GPS_HDOP":2.5},"GPS_HDOP":"1.50"}', b'{"METERS":-0,"GPS_HDOP":7.250,"NOTE":[1,{"METERS":3}]}'])
    first, second = M.decode_breadcrumbs(df).orderBy("offset").collect()
    assert first["GPS_HDOP"] == "1.50" and (second["METERS"], second["GPS_HDOP"]) == ("-0", "7.250")


def test_a_number_with_a_line_break_is_no_number(spark):
    df = messages(spark, [reading(METERS="41277\n")])
    assert [r["field"] for r in readings.typing_quarantine(M.decode_breadcrumbs(df)).collect()] == ["METERS"]


def test_typing_quarantine_names_first_bad_field(spark):
    df = messages(spark, [reading(VEHICLE_ID="bus7", METERS="x"), reading(OPD_DATE="31-FEB-24")])
    q = {r["offset"]: (r["field"], r["bad_value"]) for r in readings.typing_quarantine(M.decode_breadcrumbs(df)).collect()}
    assert q == {0: ("VEHICLE_ID", "bus7"), 1: ("OPD_DATE", "31-FEB-24")}


# ---------------------------------------------------------------- stop events

# One batch of stop events made up for the test; trip 8802 has two routes and trip 8803 a Sunday code.
STOP_SAMPLE = [(8801, 12, 0, "W"), (8802, 30, 1, "W"), (8802, 31, 0, "W"), (8803, 7, 1, "U"), (8804, 7, 0, "W")]


def stop_outcomes(spark, events, profile="intended"):
    payloads = [dict(zip(["trip_id", "route_num", "direction", "service_key"], e)) for e in events]
    typed = stop_events.type_stop_events(M.decode_stop_events(messages(spark, payloads, topic="fleet.stop_events")))
    v = stop_events.validate_stop_events(typed, profile)
    return [(r["outcome"], r["service_label"]) for r in v.orderBy("offset").collect()]


@pytest.mark.parametrize("profile", ["intended", "observed"])
def test_stop_sample(spark, profile):
    got = stop_outcomes(spark, STOP_SAMPLE, profile)
    assert got == [("kept", "Weekday"), ("single_route", "Weekday"), ("single_route", "Weekday"),
                   ("uniform_service_key", "Sunday"), ("kept", "Weekday")]


def test_stop_code_domain(spark):
    events = [(1, 1, 0, c) for c in ["w", "X", "nan", "", None]] + [(2, 1, 0, "W")]
    got = [o for o, _ in stop_outcomes(spark, events)]
    assert got == ["service_key_domain", "service_key_domain", "service_key_present", "service_key_present",
                   "service_key_present", "kept"]


def test_single_route_profiles(spark):
    events = [(1, None, 0, "W"), (1, None, 1, "W"), (2, 5, 0, "W"), (2, 6, 0, "W")]
    assert [o for o, _ in stop_outcomes(spark, events, "intended")] == ["kept", "kept", "single_route", "single_route"]
    assert [o for o, _ in stop_outcomes(spark, events, "observed")] == ["single_route"] * 4


def test_uniform_service_key_profiles(spark):
    events = [(1, 1, 0, "S"), (2, 1, 0, "S"), (3, 1, 0, "W")]
    assert [o for o, _ in stop_outcomes(spark, events, "intended")] == ["kept", "kept", "uniform_service_key"]
    assert [o for o, _ in stop_outcomes(spark, events, "observed")] == ["uniform_service_key"] * 2 + ["kept"]


def test_whole_numbers_written_with_decimal_point(spark):
    df = messages(spark, [b'{"trip_id":8801.0,"route_num":12.0,"direction":1.5,"service_key":"W"}'],
                  topic="fleet.stop_events")
    r = stop_events.type_stop_events(M.decode_stop_events(df)).collect()[0]
    assert (r["trip_id"], r["route_id"], r["direction"]) == (8801, 12, None)


# ---------------------------------------------------------------- pages and stores

PAGE = """<h3>Trip 123456789</h3>
<table>
<tr> <th>a</th> <th>b</th> <th>c</th> <th>route</th> <th>direction</th> <th>service</th> </tr>
<tr> <td>0</td> <td>0</td> <td>0</td> <td>44</td> <td>1</td> <td>W</td> </tr>
<tr> <td>0</td> <td>0</td> <td>0</td> <td>99</td> <td>0</td> <td>S</td> </tr>
</table>
"""


def test_trip_view_profiles_and_service_type(spark):
    trip = spark.createDataFrame([(1, 7, 0, 100, "Weekday", 0), (2, 7, 0, 101, "Weekday", None)],
                                 "id long, trip_id long, route_id int, vehicle_id long, service_key string, direction int")
    stop = spark.createDataFrame([(1, 7, 44, "Weekday", 1), (2, 7, 44, "Weekday", 0)],
                                 "id long, trip_id long, route_id int, service_key string, direction int")
    assert sorted(r["route_id"] for r in store.fixed_trip(trip, stop, "intended").collect()) == [44] * 4
    assert sorted(r["route_id"] for r in store.fixed_trip(trip, stop, "observed").collect()) == [0] * 4
    bad = stop.withColumn("service_key", F.lit("Holiday"))
    with pytest.raises(Exception):
        store.fixed_trip(trip, bad).collect()


def test_latest_rows_keep_null_keys(spark):
    crumbs = spark.createDataFrame(
        [(1, None, 1.0, 1.0, 0, 0.0, 7), (2, None, 1.0, 1.0, 0, 0.0, 7),
         (3, dt.datetime(2024, 1, 1), 1.0, 1.0, 0, 0.0, 7), (4, dt.datetime(2024, 1, 1), 1.0, 1.0, 0, 0.0, 7)],
        "id long, tstamp timestamp, latitude double, longitude double, direction int, speed double, trip_id long")
    assert sorted(r["id"] for r in store.latest_breadcrumb_rows(crumbs).collect()) == [1, 2, 4]


def test_white_space_around_a_whole_number_is_no_part_of_it(spark):
    df = spark.createDataFrame([(text,) for text in ["\t164.0\t", " -7 ", "7\t8", "nan"]], "text string")
    assert [r[0] for r in df.select(parse_whole_number(F.col("text"))).collect()] == [164, -7, None, None]


def test_filters_on_typed_values_do_not_parse_again(spark):
    typed = typed_of(spark, [reading()]).where("service_date IS NOT NULL AND vehicle_id > 0")
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("dd-MMM-yy") == 1


def test_payloads_around_a_single_closing_brace(spark):
    # Payloads made up for the test.
    payloads = [b"", b"}", b"{}", b"{} ", b"{}x", b"{}}", b'{"METERS": "}"}', b'{"METERS": "1"}{', b"null {}", b"1 {}"]
    found = {r["offset"]: r["reason"] for r in M.dead_letters(messages(spark, payloads)).collect()}
    assert found == {i: "not_json" for i in (0, 1, 4, 5, 7, 8, 9)}
