"""Causes of odometer drops and the recovery job, over readings made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from busspark.operators.odometer_causes import odometer_drop_causes
from busspark.operators.readings import READING_FIELDS
from busspark.plans import crumb_job, recovery_job

from .helpers import messages, reading


def falls(values):
    return any(b < a for a, b in zip(values, values[1:]))


def cause(rows):
    if any(meters is None for _, meters in rows):
        return "missing"
    if not falls([meters for _, meters in dict.fromkeys(rows)]):
        return "resent"
    return "fall" if falls([m for _, m in sorted((t, m) for t, m in rows if t is not None and t >= 0)]) else "disordered"


def test_causes_match_a_direct_search(spark):
    draw, rows = random.Random(5), []
    start, day = dt.datetime(2024, 10, 22, 15), dt.date(2024, 10, 22)
    for trip in range(200):
        steps = [(t, t // 2) for t in sorted(draw.sample(range(20), 5))]
        kind = trip % 5
        if kind == 1:
            steps += steps[:2]
        elif kind == 2:
            draw.shuffle(steps)
        elif kind == 3:
            steps[draw.randrange(5)] = (draw.choice([None, -1, 7]), draw.choice([None, 3]))
        elif kind == 4:
            steps = [(draw.randrange(4), draw.randrange(4)) for _ in range(4)]
        rows += [(draw.choice([day, None]) if i < 0 else [day, None][trip % 2], trip, t, m) for i, (t, m) in enumerate(steps)]
    groups = {}
    for date, trip, at, meters in rows:
        groups.setdefault((date, trip), []).append((at, meters))
    df = spark.createDataFrame(
        [(*row, start + dt.timedelta(milliseconds=400 * i), 0, i, "monotonic_odometer") for i, row in enumerate(rows)]
        + [(day, 999, 5, 5, start, 1, 0, "limit_speed")],
        "batch_date date, trip_id long, act_time long, meters long, sent_at timestamp, partition int, offset long, outcome string",
    )
    df = df.select("*", *[F.lit(None).cast("int").alias(name) for name in READING_FIELDS if name not in df.columns])
    found = {(r.batch_date, r.trip_id): (r.readings, r.cause) for r in odometer_drop_causes(df).collect()}
    assert found == {key: (len(own), cause(own)) for key, own in groups.items()}
    assert {own for _, own in found.values()} == {"missing", "resent", "disordered", "fall"}


def test_recovered_trips_join_the_tables_once(spark, tmp_path):
    def step(trip, at, meters, **changes):
        return reading(EVENT_NO_TRIP=str(trip), ACT_TIME=str(at), METERS=str(meters), **changes)

    sent = [
        step(1, 10, 5), step(1, 20, 9),
        step(2, 10, 5), step(2, 20, 9), step(2, 10, 5), step(2, 30, 12, DIRECTION="400"),  # sent again; a bad heading
        step(3, 20, 9), step(3, 10, 5),  # out of order
        step(4, 10, 9), step(4, 20, 5),  # really falls
    ]
    paths = crumb_job.run_breadcrumb_job(messages(spark, sent), str(tmp_path))
    tables = {"BreadCrumb": crumb_job.read_breadcrumb_table, "Trip": crumb_job.read_trip_table}
    stored = lambda: {name: sorted(r.trip_id for r in read(spark, paths[name]).collect()) for name, read in tables.items()}
    assert stored() == {"BreadCrumb": [1, 1], "Trip": [1]}
    for _ in range(2):
        found = recovery_job.run_recovery(spark, paths)
        assert sorted(r.trip_id for r in found.collect()) == [2, 2, 3, 3]
        assert stored() == {"BreadCrumb": [1, 1, 2, 2, 3, 3], "Trip": [1, 2, 3]}
