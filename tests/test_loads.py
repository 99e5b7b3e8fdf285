"""Reruns of the load jobs and the reports that rest on them."""

import datetime as dt
import math

import pytest

from busspark.operators.trip_profiles import speed_profile
from busspark.plans import crumb_job, reports, stop_job
from busspark.sources.tables import rebuild_stop_table

from .conftest import tables
from .helpers import messages, reading


def test_a_date_loaded_again_keeps_no_old_rows(spark, tmp_path):
    store = str(tmp_path)
    other = messages(spark, [reading()], key="2024-06-14")
    paths = crumb_job.run_breadcrumb_job(messages(spark, [reading()]).unionByName(other), store)
    crumb_job.run_breadcrumb_job(messages(spark, [reading(VELOCITY="90")]), store)
    for table in ["BreadCrumb", "Trip", "readings"]:
        assert [r.batch_date for r in spark.read.parquet(paths[table]).select("batch_date").collect()] == [dt.date(2024, 6, 14)]
    assert [r.batch_date for r in spark.read.parquet(paths["rejected"]).collect()] == [dt.date(2024, 6, 13)]
    crumb_job.run_breadcrumb_job(messages(spark, [b"junk"]), store)
    assert spark.read.parquet(paths["rejected"]).count() == 0


def test_a_stop_date_loaded_again_keeps_no_old_rows(spark, tmp_path):
    event = {"trip_id": 1, "route_num": 2, "direction": 0, "service_key": "W"}
    paths = stop_job.run_stop_job(messages(spark, [event]), str(tmp_path))
    assert stop_job.read_stop_table(spark, paths["Stop"]).count() == 1
    stop_job.run_stop_job(messages(spark, [event | {"direction": 2}]), str(tmp_path))
    assert stop_job.read_stop_table(spark, paths["Stop"]).count() == 0
    assert stop_job.read_snapshots(spark, paths["snapshots"]).count() == 0


def test_speed_profile_ranks_every_reading(spark):
    speeds = {1: [0.0, 0.0, 5.0, 7.5, 7.5, 9.0, 1.0], 2: [3.0], 3: [float(i % 11) for i in range(100)]}
    rows = [(trip, speed, speed == 0 and i % 2 == 0) for trip, own in speeds.items() for i, speed in enumerate(own)]
    found = speed_profile(spark.createDataFrame([*rows, (None, 1.0, False)], "trip_id long, speed double, speed_missing boolean"))
    for row in found.collect():
        own = sorted(speeds[row.trip_id])
        at = lambda p: own[math.ceil(p * len(own) / 100) - 1]
        blank = sum(missing for trip, _, missing in rows if trip == row.trip_id)
        assert tuple(row)[1:5] == (len(own), at(10), at(50), at(90))
        assert tuple(row)[5:] == pytest.approx((own.count(0.0) / len(own), blank / len(own)))
    assert found.count() == 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_batch_balances(spark, scale):
    rows = reports.crumb_load_audit(spark, tables(scale)).collect()
    assert rows and all(r.received == r.dead_letters + r.quarantined + r.rejected + r.merged + r.loaded for r in rows)
    assert sum(r.loaded for r in rows) == crumb_job.kept_breadcrumbs(spark, tables(scale)).count()


def test_the_stop_table_is_rebuilt_from_scratch(spark):
    schema = "id long, trip_id long, route_id int, service_key string, direction int"
    rows = spark.createDataFrame([(1, 5, None, "Weekday", 0), (2, 5, None, "Weekday", 0), (3, None, 2, None, 1)], schema)
    for _ in range(2):
        table = rebuild_stop_table(rows, "stops_for_test")
        assert sorted(map(tuple, table.collect()), key=str) == [(5, None, "Weekday", 0), (None, 2, None, 1)]
    with pytest.raises(Exception, match="10"):
        rebuild_stop_table(spark.createDataFrame([(1, 5, 1, "Weekday and more", 0)], schema), "stops_for_test")
