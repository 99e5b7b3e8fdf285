"""The streaming jobs over small topics made up for the tests."""

import datetime as dt
import random

import pytest

from busspark.plans import crumb_job
from busspark.sources.topics import stream_topic_files
from busspark.streaming import topic_jobs, vehicle_positions

from .helpers import messages, reading


def topic(spark):
    """Readings of three vehicles in mixed order, one a copy, one without a place, one late by a day."""
    draw = random.Random(2)
    sent = [
        reading(VEHICLE_ID=str(501 + i % 3), ACT_TIME=str(30000 + 5 * draw.randrange(60)), VELOCITY=str(i % 30), METERS=str(i))
        for i in range(40)
    ]
    sent += [reading(VEHICLE_ID="501", ACT_TIME="99999", GPS_LATITUDE=""), reading(VEHICLE_ID="502", OPD_DATE="11-JUN-24")]
    rows = messages(spark, sent)
    return rows.unionByName(rows.where("offset = 7")), sent


def newest(sent):
    found = {}
    for i, r in enumerate(sent):
        if r["GPS_LATITUDE"]:
            key = (r["OPD_DATE"], int(r["ACT_TIME"]), i)
            found[int(r["VEHICLE_ID"])] = max(found.get(int(r["VEHICLE_ID"]), (key,)), (key, int(r["VELOCITY"]) * 2.236936))
    return {vehicle: speed for vehicle, (_, speed) in found.items()}


@pytest.mark.parametrize("order", ["offset", "-offset"])
def test_positions_do_not_depend_on_triggers_order_or_restarts(spark, tmp_path, order):
    rows, sent = topic(spark)
    source, store, checkpoint = (str(tmp_path / name) for name in ("source", "store", "checkpoint"))
    edges = [0, 15, 16, 43] if order == "offset" else [30, 43, 0, 30]
    for start, end in zip(edges, edges[1:]):
        if start < end:
            rows.where(f"offset >= {start} AND offset < {end}").coalesce(1).write.mode("append").parquet(source)
            stream = stream_topic_files(spark, source)
            vehicle_positions.start_position_stream(stream, store, checkpoint).awaitTermination()
    found = vehicle_positions.read_positions(spark, store).collect()
    assert {row.vehicle_id: row.speed for row in found} == pytest.approx(newest(sent))
    assert len(found) == 3 and all(row.latitude is not None for row in found)


def loaded(spark, store):
    return sorted(map(str, crumb_job.read_breadcrumb_table(spark, f"{store}/BreadCrumb").collect()))


def test_a_date_is_loaded_once_whatever_the_number_of_triggers(spark, tmp_path, monkeypatch):
    rows, _ = topic(spark)
    source, store, checkpoint = (str(tmp_path / name) for name in ("source", "store", "checkpoint"))
    rows.where("offset < 40").repartition(5).write.parquet(source)
    loads, job, broken = [], crumb_job.run_breadcrumb_job, []

    def counted(records, *args, **options):
        loads.append(options["dates"])
        job(records, *args, **options)
        if broken:
            raise broken.pop()

    monkeypatch.setattr(topic_jobs, "run_breadcrumb_job", counted)
    run = lambda: topic_jobs.run_breadcrumb_stream(stream_topic_files(spark, source, 1), store, checkpoint, quiet_s=3600)
    run()
    assert loads == [[dt.date(2024, 6, 13)]]
    rows.where("offset >= 40").write.mode("append").parquet(source)  # late records reopen the date
    broken.append(RuntimeError("stopped before the load was noted"))
    with pytest.raises(RuntimeError):
        run()
    run()
    run()  # nothing new: no further load
    assert len(loads) == 3
    job(rows, f"{store}-batch")
    assert loaded(spark, store) == loaded(spark, f"{store}-batch")


def test_a_stream_stopped_while_landing_lands_every_record_once(spark, tmp_path, monkeypatch):
    rows, _ = topic(spark)
    source, store, checkpoint = (str(tmp_path / name) for name in ("source", "store", "checkpoint"))
    rows.repartition(3).write.parquet(source)
    noted = topic_jobs.F.current_timestamp
    monkeypatch.setattr(topic_jobs.F, "current_timestamp", lambda: 1 / 0)  # fails once records are written
    query = topic_jobs.start_landing(stream_topic_files(spark, source, 1), store, checkpoint)
    with pytest.raises(Exception):
        query.awaitTermination()
    monkeypatch.setattr(topic_jobs.F, "current_timestamp", noted)
    topic_jobs.start_landing(stream_topic_files(spark, source, 1), store, checkpoint).awaitTermination()
    landed = spark.read.schema(topic_jobs.LANDED).parquet(f"{store}/landed")
    assert landed.count() == rows.count()


def test_copies_of_a_larger_topic_are_found_by_more_tasks(spark, tmp_path):
    rows, _ = topic(spark)
    for epoch in range(6):
        rows.coalesce(1).write.parquet(f"{tmp_path}/epoch={epoch}")
    changed = {"spark.sql.shuffle.partitions": "2", "spark.sql.files.maxPartitionBytes": "1000", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        found = topic_jobs.read_records(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() >= 6
        assert found.count() == rows.distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
