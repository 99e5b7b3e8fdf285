"""Written tables: few files for each date, merges that can be repeated, no stages left behind."""

import datetime as dt
import os

from pyspark.sql import functions as F

from busspark.operators.store import merge_stops, stop_state
from busspark.plans import stop_job
from busspark.session import new_run_dir
from busspark.sources.files import write_by_date
from tests.conftest import tables

FEED = "batch_date date, sent_at timestamp, partition int, offset long, trip_id long, route_id int, service_key string, direction int"
STORED = "id long, trip_id long, route_id int, service_key string, direction int"


def test_a_date_gets_few_files(spark):
    path = f"{new_run_dir(spark, 'few-files')}/table"
    days = F.date_add(F.lit(dt.date(2024, 10, 21)), (F.col("id") % 5).cast("int"))
    write_by_date(spark.range(0, 4000, 1, 16).withColumn("day", days), path, "day")
    files = [name for _, _, found in os.walk(path.removeprefix("file:")) for name in found if name.endswith(".parquet")]
    assert len(files) == 5
    assert spark.read.parquet(path).count() == 4000


def test_merging_stops_can_be_repeated_and_split(spark):
    sent = dt.datetime(2024, 10, 22, 10)
    days = [dt.date(2024, 10, 22), dt.date(2024, 10, 23)]
    stored = [(1, 7, 10, "Weekday", 0), (2, 7, 11, "Weekday", 1), (3, None, 12, "Sunday", 0), (4, 8, 13, "Sunday", 1)]
    feed = [
        (days[0], sent, 0, 1, 7, 20, "Weekday", 0),
        (days[1], sent, 0, 2, 7, 21, "Saturday", 0),
        (days[1], sent, 0, 3, 9, 22, "Weekday", 1),
    ]
    state = stop_state(spark.createDataFrame(stored, STORED))
    first, second = (spark.createDataFrame([row for row in feed if row[0] == day], FEED) for day in days)
    rows = lambda df: sorted(map(str, df.collect()))
    at_once = merge_stops(state, first.unionByName(second))
    assert rows(merge_stops(merge_stops(state, first), second)) == rows(at_once)
    assert rows(merge_stops(at_once, second)) == rows(merge_stops(at_once, first)) == rows(at_once)
    assert sorted((r.trip_id or 0, r.route_id) for r in at_once.collect()) == [(0, 12), (7, 21), (8, 13), (9, 22)]


def test_rejected_stops_are_kept_apart_and_no_stage_stays(spark):
    store = new_run_dir(spark, "stops-apart")
    paths = stop_job.run_stop_job(stop_job.stop_messages(spark, tables("odd")), store)
    outcomes = {name: {r.outcome for r in spark.read.parquet(paths[name]).select("outcome").distinct().collect()} for name in ("events", "rejected")}
    assert outcomes["events"] == {"kept"} and outcomes["rejected"] and "kept" not in outcomes["rejected"]
    assert not os.listdir(f"{store.removeprefix('file:')}/events_stage")
