"""Unit conversion, the archived reshape and the message round trip."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from busspark.operators import messages as M
from busspark.operators import readings
from busspark.plans import crumb_job

from . import bruteforce as B
from .conftest import tables
from .helpers import messages, reading


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_speed_mph(spark, scale):
    dec = B.decode(pd.read_parquet(f"{tables(scale)}/crumb_messages.parquet"), B.FIELDS)
    want = {}
    for r in dec.to_dict("records"):
        v = r["VELOCITY"]
        if v is None:
            want[(r["partition"], r["offset"])] = (None, None)
        elif v == "" or B.INT_RE.fullmatch(v):
            mps = 0 if v == "" else int(v)
            want[(r["partition"], r["offset"])] = (mps, mps * 2.236936)
    got = {(r[0], r[1]): (r[2], r[3]) for r in crumb_job.crumb_speed_mph(spark, tables(scale)).collect()}
    assert set(got) == set(want)
    for k, (mps, mph) in want.items():
        assert got[k][0] == mps and (mph is None and got[k][1] is None or got[k][1] == pytest.approx(mph))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unvalidated_tables(spark, scale):
    rows = {(r["partition"], r["offset"]): r for r in B.typed_readings(pd.read_parquet(f"{tables(scale)}/crumb_messages.parquet"))}
    got = crumb_job.unvalidated_tables(spark, tables(scale)).collect()
    assert len(got) == len(rows)
    for g in got:
        r = rows[(g["partition"], g["offset"])]
        naive = None
        if r["service_date"] is not None and r["act_time"] is not None:
            naive = dt.datetime.combine(r["service_date"], dt.time(0)) + dt.timedelta(seconds=r["act_time"])
        speed = r["speed"]
        assert g["tstamp"] == naive
        assert g["route_id"] == r["stop_event_id"] and g["vehicle_id"] == r["vehicle_id"]
        assert (g["velocity"] is None) == (speed is None)
        if speed is not None:
            assert g["velocity"] * 2.236936 == pytest.approx(speed)


def test_encoded_messages_decode_back(spark):
    d = tables("sf0.01")
    decoded = crumb_job.decode_breadcrumbs(spark, d)
    encoded = crumb_job.encode_crumb_messages(spark, d)
    msgs = encoded.join(decoded.select("partition", "offset", "topic", "sent_at"), ["partition", "offset"]).select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("sent_at").alias("timestamp"),
    )
    again = M.decode_breadcrumbs(msgs)
    cols = ["partition", "offset", "batch_date", *B.FIELDS]
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == sorted(tuple(r) for r in decoded.select(*cols).collect())


def test_members_are_parsed_a_few_at_a_time(spark, capsys):
    outcome = readings.with_parse_outcome(M.decode_breadcrumbs(messages(spark, [reading(METERS="x1")])))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    outcome.explain(True)
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    steps = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()
    assert 0 < max(step.count("RLIKE") for step in steps) <= readings.PARSED_TOGETHER
    assert [(row.bad_field, row.bad_value) for row in outcome.collect()] == [("METERS", "x1")]
