"""Job outputs against the plain-Python restatement."""

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from busspark.plans import crumb_job, reports, stop_job, store_job

from . import bruteforce as B
from .conftest import tables


def _ts(v):
    if v is None:
        return None
    return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crumbs(request):
    raw = pd.read_parquet(f"{tables(request.param)}/crumb_messages.parquet")
    rows = B.typed_readings(raw)
    return request.param, rows, B.validate_readings(rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stops(request):
    raw = pd.read_parquet(f"{tables(request.param)}/stop_messages.parquet")
    rows = B.typed_stops(raw)
    return request.param, rows, B.validate_stops(rows)


def test_breadcrumb_load(spark, crumbs):
    scale, rows, outcome = crumbs
    got = [tuple(r) for r in crumb_job.breadcrumb_load(spark, tables(scale)).collect()]
    got = {(r[0], _ts(r[1]), *r[2:]) for r in got}
    assert got == B.breadcrumb_load(rows, outcome)


def test_trip_load(spark, crumbs):
    scale, rows, outcome = crumbs
    got = Counter(tuple(r) for r in crumb_job.trip_load(spark, tables(scale)).collect())
    assert set(got) == B.trip_load(rows, outcome) and max(got.values()) == 1


def test_crumb_rule_report(spark, crumbs):
    scale, rows, outcome = crumbs
    got = {(r["batch_date"], r["rule"]): r["violations"] for r in crumb_job.crumb_rule_report(spark, tables(scale)).collect()}
    assert got == B.rule_report(rows, outcome)


def test_stop_load_and_snapshots(spark, stops):
    scale, rows, outcome = stops
    got = Counter(tuple(r) for r in stop_job.stop_load(spark, tables(scale)).collect())
    assert set(got) == B.stop_load(rows, outcome) and max(got.values(), default=1) == 1
    snaps = Counter(tuple(r) for r in stop_job.snapshot_stops(spark, tables(scale)).collect())
    assert snaps == Counter(B.stop_load(rows, outcome, keep_repeats=True))


def test_stop_rule_report(spark, stops):
    scale, rows, outcome = stops
    want = Counter()
    batches = {r["batch_date"] for r in rows}
    for r in rows:
        o = outcome[(r["partition"], r["offset"])]
        if o != "kept":
            want[(r["batch_date"], o)] += 1
    got = {(r["batch_date"], r["rule"]): r["violations"] for r in stop_job.stop_rule_report(spark, tables(scale)).collect()}
    assert set(got) == {(b, rule) for b in batches for rule in
                        ["service_key_present", "direction", "service_key_domain", "trip_id", "single_route", "uniform_service_key"]}
    assert {k: v for k, v in got.items() if v} == dict(want)


def test_vehicle_distance_and_timeline(spark, crumbs):
    scale, rows, outcome = crumbs
    kept = [r for r in rows if outcome[(r["partition"], r["offset"])] == "kept"]
    spans = {}
    for r in kept:
        if None in (r["service_date"], r["vehicle_id"], r["trip_id"], r["meters"]):
            continue
        spans.setdefault((r["service_date"], r["vehicle_id"], r["trip_id"]), []).append(r["meters"])
    want = {}
    for (d, v, _), ms in spans.items():
        w = want.setdefault((d, v), [0, 0, 0])
        w[0] += max(ms) - min(ms)
        w[1] += 1
        w[2] += len(ms)
    got = {(r["service_date"], r["vehicle_id"]): [r["distance_m"], r["trips"], r["readings"]]
           for r in reports.vehicle_daily_distance(spark, tables(scale)).collect()}
    assert got == want
    loaded = B.breadcrumb_load(rows, outcome)
    per_trip = {}
    for b, ts, *_, trip in loaded:
        if trip is None:
            continue
        per_trip.setdefault(trip, []).append((b, ts))
    got = {r["trip_id"]: r for r in reports.trip_timeline(spark, tables(scale)).collect()}
    assert set(got) == set(per_trip)
    for trip, items in per_trip.items():
        times = [t for _, t in items if t is not None]
        g = got[trip]
        assert g["readings"] == len(items) and g["batches"] == len({b for b, _ in items})
        assert _ts(g["first_tstamp"]) == (min(times) if times else None)
        assert _ts(g["last_tstamp"]) == (max(times) if times else None)


def test_approximate_reports(spark, crumbs):
    scale, rows, outcome = crumbs
    exact = {}
    counts = Counter()
    for r in rows:
        if r["service_date"] is not None and r["vehicle_id"] is not None:
            exact.setdefault(r["service_date"], set()).add(r["vehicle_id"])
            counts[r["service_date"]] += 1
    for r in reports.approx_distinct_vehicles_daily(spark, tables(scale)).collect():
        n = len(exact[r["service_date"]])
        assert abs(r["vehicles_est"] - n) <= 0.05 * n and r["readings"] == counts[r["service_date"]]


def test_speed_quantiles_within_rank_error(spark, crumbs, stops):
    scale, rows, outcome = crumbs
    sscale, srows, soutcome = stops
    if scale != sscale:
        pytest.skip("pairs each scale with itself")
    routes = {}
    for b, trip, route, label, d in B.stop_load(srows, soutcome):
        if route is not None:
            routes.setdefault(trip, set()).add(route)
    route_of = {t: next(iter(r)) for t, r in routes.items() if len(r) == 1}
    speeds = {}
    for b, ts, lat, lon, d, speed, trip in B.breadcrumb_load(rows, outcome):
        if speed is not None and trip in route_of:
            speeds.setdefault(route_of[trip], []).append(speed)
    got = {r["route_id"]: r for r in reports.approx_speed_quantiles_by_route(spark, tables(scale)).collect()}
    assert set(got) == set(speeds)
    for route, vals in speeds.items():
        vals.sort()
        n = len(vals)
        assert got[route]["readings"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            lo = vals[max(0, int((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got[route][col] <= hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_surrogate_ids(spark, scale):
    d = tables(scale)

    def key(r):
        return tuple((v is not None, v) for v in r)

    ordered = sorted((tuple(r) for r in crumb_job.trip_load(spark, d).select(*store_job.TRIP_ORDER).collect()), key=key)
    got = [tuple(r) for r in store_job.assign_surrogate_ids(spark, d).orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(1, len(ordered) + 1))
    assert [g[1:] for g in got] == ordered
    last = int(pd.read_parquet(f"{d}/trip_store.parquet")["id"].max())
    inc = [tuple(r) for r in store_job.assign_ids_incremental(spark, d).orderBy("id").collect()]
    assert [g[0] for g in inc] == list(range(last + 1, last + 1 + len(ordered)))
    assert [g[1:] for g in inc] == ordered


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_keeps_newest_row_per_trip(spark, scale):
    d = tables(scale)
    stored = pd.read_parquet(f"{d}/stop_store.parquet")
    raw = pd.read_parquet(f"{d}/stop_messages.parquet")
    rows = B.typed_stops(raw)
    outcome = B.validate_stops(rows)
    labels = {"W": "Weekday", "S": "Saturday"}
    newest, keep_null = {}, []
    for r in stored.sort_values("id").itertuples(index=False):
        t = None if pd.isna(r.trip_id) else int(r.trip_id)
        rec = (t, None if pd.isna(r.route_id) else int(r.route_id), r.service_key,
               None if pd.isna(r.direction) else int(r.direction), "store", None)
        if t is None:
            keep_null.append(rec)
        else:
            newest[t] = rec
    feed = [r for r in rows if outcome[(r["partition"], r["offset"])] == "kept"]
    feed.sort(key=lambda r: (r["batch_date"] is not None, r["batch_date"], r["sent_at"], r["partition"], r["offset"]))
    for r in feed:
        newest[r["trip_id"]] = (r["trip_id"], r["route_id"], labels.get(r["code"], "Sunday"), r["direction"], "feed", r["batch_date"])
    got = Counter(tuple(r) for r in store_job.upsert_stop_table(spark, d).collect())
    assert got == Counter(list(newest.values()) + keep_null)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_counts(spark, scale):
    d = tables(scale)
    want = {}
    for topic_table in ["crumb_messages", "stop_messages"]:
        raw = pd.read_parquet(f"{d}/{topic_table}.parquet")
        recs = B.distinct_records(raw)
        for r in raw.itertuples(index=False):
            k = (r.topic, B.key_date(r.key))
            want.setdefault(k, [0, 0, 0, 0])[3] += 1
        for r in recs.itertuples(index=False):
            k = (r.topic, B.key_date(r.key))
            reason, _ = B.decode_payload(r.value)
            w = want[k]
            w[0] += 1
            w[1 if reason is None else 2] += 1
    want = {k: (v[0], v[1], v[2], v[3] - v[0]) for k, v in want.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.ingest_counts(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_joined_view_and_appends(spark, scale):
    d = tables(scale)
    trips = [tuple(r) for r in crumb_job.trip_load(spark, d).collect()]
    stops_ = [tuple(r) for r in stop_job.stop_load(spark, d).collect()]
    want = Counter()
    for _, t, _, v, _, _ in trips:
        for _, s, route, label, direction in stops_:
            if t is not None and t == s:
                want[(t, route, v, label, direction)] += 1
    assert Counter(tuple(r) for r in store_job.fixed_trip_from_topics(spark, d).collect()) == want
    stored = [tuple(r)[1:] for r in pd.read_parquet(f"{d}/stop_store.parquet").astype(object).where(lambda x: x.notna(), None).itertuples(index=False)]
    appended = Counter(tuple(r) for r in store_job.append_distinct_batches(spark, d).collect())
    assert appended == Counter([tuple(None if v is None else v for v in s) for s in stored] + [s[1:] for s in stops_])
