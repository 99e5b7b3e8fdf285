"""Service reports against direct computations over readings, stops and visits made up for the tests."""

import datetime as dt
import json
import random

from busspark.operators import stop_events, timetable
from busspark.plans import store_job

DAY = dt.date(2024, 10, 21)
STOPS = [(1, 10, 0), (1, 10, 0), (2, 10, None), (3, 10, 0), (3, 10, 1), (4, None, 0), (5, 11, 1), (5, None, 1), (None, 9, 0)]


def made_up(spark, seed=3, n=600):
    draw = random.Random(seed)
    some = lambda *values: draw.choice([None, *values * 4])
    days = [DAY, DAY + dt.timedelta(days=1)]
    rows = [
        (some(*days) if trip in (2, 6) else some(DAY), some(7, 8), trip, some(-5, *range(3000, 9000, 7)), some(*range(50)), draw.choice([None, 400_000, *range(99)]) if trip == 3 else some(*range(99)))
        for trip in draw.choices([None, 1, 2, 3, 4, 5, 6], k=n)
    ]
    rows += rows[:40]
    typed = spark.createDataFrame(rows, "service_date date, vehicle_id long, trip_id long, act_time long, schedule_deviation int, meters long")
    return rows, typed, spark.createDataFrame(STOPS, "trip_id long, route_id int, direction int")


def test_schedule_deviation(spark):
    rows, typed, stops = made_up(spark)
    cells = {}
    for _, _, trip, at, off, _ in rows:
        route = {1: 10, 2: 10, 3: 10, 5: 11}.get(trip)
        if route and at is not None and at >= 0 and off is not None:
            cells.setdefault((route, at // 3600), []).append((off, trip))
    want = {}
    for key, found in cells.items():
        offs, n = sorted(off for off, _ in found), len(found)
        want[key] = (n, len({trip for _, trip in found}), sum(offs) / n, *(offs[-(-p * n // 100) - 1] for p in (10, 50, 90)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in timetable.schedule_deviation(typed, stops).collect()} == want


def test_headways(spark):
    rows, typed, stops = made_up(spark)
    starts = {}
    for day, _, trip, at, _, _ in rows:
        line = {1: (10, 0), 2: (10, None)}.get(trip)
        if line and day and at is not None and at >= 0:
            starts[day, trip] = min(at, starts.get((day, trip), at))
    found = timetable.headways(typed, stops).collect()
    assert {(r.service_date, r.trip_id): r.departure_s for r in found} == starts
    assert all(r.headway_s is None for r in found)  # one trip a line
    many = spark.createDataFrame([(trip, 10, None) for trip in range(1, 7)], stops.schema)
    found = [r for r in timetable.headways(typed, many).collect() if r.service_date == DAY]
    found.sort(key=lambda r: (r.departure_s, r.trip_id))
    assert [r.headway_s for r in found] == [None, *(b.departure_s - a.departure_s for a, b in zip(found, found[1:]))]


def test_daily_service(spark):
    rows, typed, stops = made_up(spark)
    ons = {1: 5, 2: 70, 3: 0, 6: 900}
    seen = spark.createDataFrame([(1, 2), (1, 3), (2, 70), (3, None), (6, 900), (None, 4)], "trip_id long, ons long")
    runs, days = {}, {}
    for day, vehicle, trip, at, _, meters in rows:
        if None not in (day, vehicle, trip, at) and at >= 0:
            runs.setdefault((day, vehicle, trip), []).append((at, meters))
            days.setdefault(trip, set()).add(day)
    want, counted = {}, set()
    for (day, vehicle, trip), found in runs.items():
        own = want.setdefault((day, {1: 10, 2: 10, 3: 10, 5: 11}.get(trip)), [set(), set(), 0, 0, 0])
        times, meters = [at for at, _ in found], [m for _, m in found if m is not None]
        span = max(meters) - min(meters)
        own[0].add(trip), own[1].add(vehicle)
        own[2] += max(times) - min(times)
        own[3] += span if span <= 300_000 else 0
        own[4] += ons.get(trip, 0) if len(days[trip]) == 1 and trip not in counted else 0
        counted.add(trip)
    found = timetable.daily_service(typed, stops, seen).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {k: (len(v[0]), len(v[1]), *v[2:]) for k, v in want.items()}


def test_feed_reconciliation(spark):
    pages = [(1, 10, 0, "W"), (1, 10, 0, "W"), (2, 10, 0, "nan"), (3, 10, 0, "W"), (4, 1, 1, "S"), (5, 1, 1, "S"), (5, 2, 1, "S"), (None, 1, 1, "S")]
    topic = [(1, 10, 0, "W"), (2, 10, 0, " "), (2, 10, 0, None), (3, 10, 0, "w"), (5, 1, 1, "S"), (6, None, None, None)]
    found = stop_events.reconcile_feed(
        spark.createDataFrame(pages, "trip_id long, route_num int, direction int, service_key string"),
        spark.createDataFrame(topic, "trip_id long, route_id int, direction int, service_code string"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 1, "equal"), (2, 1, 2, "equal"), (3, 1, 1, "different"), (4, 1, 0, "only_pages"), (5, 2, 1, "different"), (6, 0, 1, "only_topic"),
    ]


def test_trip_paths_are_exported_as_geojson(spark, tmp_path):
    at = lambda minute: dt.datetime(2024, 10, 21, 15, minute)
    crumbs = [(1, at(2), 45.5, -122.25, 1), (2, at(1), 45.0, -122.5, 1), (3, at(1), 45.25, -122.5, 1), (4, at(3), float("nan"), 1.0, 1), (5, at(1), 1.0, 1.0, 2), (6, at(2), float("inf"), 1.0, 2)]
    paths = store_job.export_trip_paths(
        spark.createDataFrame(crumbs, "id long, tstamp timestamp, latitude double, longitude double, trip_id long"),
        spark.createDataFrame([(1, 2, 3, 4)], "id long, trip_id long, route_id int, direction int"),
        str(tmp_path),
    )
    [feature] = [json.loads(r.value) for r in spark.read.text(paths["geojson"]).collect()]
    assert (feature["type"], feature["geometry"]) == ("Feature", {"type": "LineString", "coordinates": [[-122.5, 45.25], [-122.25, 45.5]]})
    properties = feature["properties"]
    assert (properties["trip_id"], properties["route_id"], properties["points"]) == (1, None, 2)
