"""Plain-Python restatements of decoding, typing and the rules, for checking the Spark jobs.

Row-by-row loops over pandas frames, written from the rule descriptions
without reusing any library code.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

FIELDS = [
    "EVENT_NO_TRIP", "EVENT_NO_STOP", "OPD_DATE", "VEHICLE_ID", "METERS", "ACT_TIME", "VELOCITY",
    "DIRECTION", "RADIO_QUALITY", "GPS_LONGITUDE", "GPS_LATITUDE", "GPS_SATELLITES", "GPS_HDOP",
    "SCHEDULE_DEVIATION",
]


def _reject_constant(name):
    raise ValueError(name)


def decode_payload(value):
    """(reason, dict) for one payload: reason None when it is one JSON object."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def member_text(obj, name):
    v = obj.get(name)
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def key_date(key):
    if key is None:
        return None
    try:
        s = bytes(key).decode("utf-8")
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return None
        return dt.date.fromisoformat(s)
    except (UnicodeDecodeError, ValueError):
        return None


def distinct_records(raw: pd.DataFrame) -> pd.DataFrame:
    return raw.drop_duplicates(subset=["topic", "partition", "offset"]).reset_index(drop=True)


def decode(raw: pd.DataFrame, fields: list[str]) -> pd.DataFrame:
    out = []
    for r in distinct_records(raw).itertuples(index=False):
        reason, obj = decode_payload(r.value)
        if reason is not None:
            continue
        row = {
            "partition": r.partition,
            "offset": r.offset,
            "batch_date": key_date(r.key),
            "sent_at": r.timestamp,
        }
        for f in fields:
            row[f] = member_text(obj, f)
        out.append(row)
    return pd.DataFrame(out)


INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
DATE_RE = re.compile(r"[0-9]{2}-[A-Za-z]{3}-[0-9]{2}")
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


class Bad(Exception):
    pass


def _int(s, bits=64):
    if s is None or s == "":
        return None
    if not INT_RE.fullmatch(s):
        raise Bad
    v = int(s)
    if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        raise Bad
    return v


def _dec(s):
    if s is None or s == "":
        return None
    if not DEC_RE.fullmatch(s):
        raise Bad
    return float(s)


def _date(s):
    if s is None or s == "":
        return None
    if not DATE_RE.fullmatch(s):
        raise Bad
    day, mon, yy = s.split("-")
    if mon.upper() not in MONTHS:
        raise Bad
    try:
        return dt.date(2000 + int(yy), MONTHS.index(mon.upper()) + 1, int(day))
    except ValueError:
        raise Bad


def type_row(r: dict):
    """Typed reading, or None when a member fails to parse."""
    try:
        velocity = "0" if r["VELOCITY"] == "" else r["VELOCITY"]
        mps = _dec(velocity)
        return {
            "trip_id": _int(r["EVENT_NO_TRIP"]),
            "stop_event_id": _int(r["EVENT_NO_STOP"]),
            "service_date": _date(r["OPD_DATE"]),
            "vehicle_id": _int(r["VEHICLE_ID"]),
            "meters": _int(r["METERS"]),
            "act_time": _int(r["ACT_TIME"]),
            "speed": None if mps is None else mps * 2.236936,
            "speed_missing": r["VELOCITY"] is None or r["VELOCITY"] == "",
            "direction": _int(r["DIRECTION"], 32),
            "radio_quality": r["RADIO_QUALITY"],
            "longitude": _dec(r["GPS_LONGITUDE"]),
            "latitude": _dec(r["GPS_LATITUDE"]),
            "satellites": _int(r["GPS_SATELLITES"], 32),
            "hdop": _dec(r["GPS_HDOP"]),
            "schedule_deviation": _int(r["SCHEDULE_DEVIATION"], 32),
        }
    except Bad:
        return None


TYPED = [
    "trip_id", "stop_event_id", "service_date", "vehicle_id", "meters", "act_time", "speed", "direction",
    "radio_quality", "longitude", "latitude", "satellites", "hdop", "schedule_deviation",
]


def typed_readings(raw: pd.DataFrame) -> list[dict]:
    rows = []
    for r in decode(raw, FIELDS).to_dict("records"):
        t = type_row(r)
        if t is not None:
            t.update({k: r[k] for k in ("partition", "offset", "batch_date", "sent_at")})
            rows.append(t)
    return rows


def _norm(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def validate_readings(rows: list[dict], profile: str = "intended") -> dict:
    """{(partition, offset): outcome} for every typed reading, rule by rule per batch."""
    outcome = {}
    batches = {}
    for r in rows:
        batches.setdefault(r["batch_date"], []).append(r)
    for batch in batches.values():
        batch.sort(key=lambda r: (r["sent_at"], r["partition"], r["offset"]))
        alive = list(batch)

        def drop(rule, pred):
            nonlocal alive
            keep = []
            for r in alive:
                if pred(r):
                    outcome[(r["partition"], r["offset"])] = rule
                else:
                    keep.append(r)
            alive = keep

        if profile == "intended":
            drop("require_position", lambda r: r["latitude"] is None or r["longitude"] is None)
        drop("limit_speed", lambda r: r["speed"] is None or r["speed"] >= 80)
        failing = set()
        prev = {}
        for r in alive:
            t = r["trip_id"]
            if t is None:
                continue
            m = r["meters"]
            if m is None:
                failing.add(t)
            elif t in prev and prev[t] is not None and m < prev[t]:
                failing.add(t)
            prev[t] = m
        drop("monotonic_odometer", lambda r: r["trip_id"] is not None and r["trip_id"] in failing)
        if profile == "intended":
            drop("limit_heading", lambda r: r["direction"] is not None and not 0 <= r["direction"] <= 359)
        else:
            bad = any(r["direction"] is not None and (r["direction"] < 0 or r["direction"] > 359) for r in alive)
            if bad:
                drop("limit_heading", lambda r: r["direction"] is None or not 0 < r["direction"] < 360)
        seen = set()

        def repeat(r):
            k = tuple(_norm(r[f]) for f in TYPED)
            if k in seen:
                return True
            seen.add(k)
            return False

        drop("repeated_reading", repeat)
        if profile == "intended":
            drop("nonnegative_time", lambda r: r["act_time"] is None or r["act_time"] < 0)
        else:
            times = [r["act_time"] for r in alive if r["act_time"] is not None]
            if any(t < 0 for t in times) or not times:
                drop("nonnegative_time", lambda r: r["act_time"] is None or r["act_time"] < 0)
        for r in alive:
            outcome[(r["partition"], r["offset"])] = "kept"
    return outcome


def _whole(s, bits):
    if s is None:
        return None
    m = re.fullmatch(r"\s*(-?[0-9]+)(\.0*)?\s*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def typed_stops(raw: pd.DataFrame) -> list[dict]:
    rows = []
    for r in decode(raw, ["trip_id", "route_num", "direction", "service_key"]).to_dict("records"):
        rows.append(
            {
                "partition": r["partition"],
                "offset": r["offset"],
                "batch_date": r["batch_date"],
                "sent_at": r["sent_at"],
                "trip_id": _whole(r["trip_id"], 64),
                "route_id": _whole(r["route_num"], 32),
                "direction": _whole(r["direction"], 32),
                "code": r["service_key"],
            }
        )
    return rows


def validate_stops(rows: list[dict], profile: str = "intended") -> dict:
    outcome = {}
    batches = {}
    for r in rows:
        batches.setdefault(r["batch_date"], []).append(r)
    for batch in batches.values():
        alive = list(batch)

        def drop(rule, pred):
            nonlocal alive
            keep = []
            for r in alive:
                if pred(r):
                    outcome[(r["partition"], r["offset"])] = rule
                else:
                    keep.append(r)
            alive = keep

        drop("service_key_present", lambda r: r["code"] is None or r["code"] in ("", "nan"))
        drop("direction", lambda r: r["direction"] not in (0, 1))
        drop("service_key_domain", lambda r: r["code"] not in ("W", "S", "U"))
        drop("trip_id", lambda r: r["trip_id"] is None)
        routes = {}
        for r in alive:
            routes.setdefault(r["trip_id"], set())
            if r["route_id"] is not None:
                routes[r["trip_id"]].add(r["route_id"])
        if profile == "intended":
            drop("single_route", lambda r: len(routes[r["trip_id"]]) > 1)
        elif any(len(v) > 1 for v in routes.values()):
            drop("single_route", lambda r: len(routes[r["trip_id"]]) != 1)
        counts = {}
        for r in alive:
            counts[r["code"]] = counts.get(r["code"], 0) + 1
        if counts:
            if profile == "intended":
                winner = max(counts, key=lambda c: (counts[c], c))
                drop("uniform_service_key", lambda r: r["code"] != winner)
            elif len(counts) > 1:
                greatest = max(counts)
                drop("uniform_service_key", lambda r: r["code"] != greatest)
        for r in alive:
            outcome[(r["partition"], r["offset"])] = "kept"
    return outcome


# ---------------------------------------------------------------- loads and reports

PACIFIC = "US/Pacific"


def event_time(service_date, act_time):
    """UTC-naive event instant: Pacific midnight of the operating day plus elapsed seconds."""
    from zoneinfo import ZoneInfo

    if service_date is None or act_time is None:
        return None
    midnight = dt.datetime.combine(service_date, dt.time(0), tzinfo=ZoneInfo(PACIFIC))
    return (midnight.astimezone(dt.timezone.utc) + dt.timedelta(seconds=act_time)).replace(tzinfo=None)


def day_class(ts):
    from zoneinfo import ZoneInfo

    if ts is None:
        return "Weekday"
    local = ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(PACIFIC))
    return {5: "Saturday", 6: "Sunday"}.get(local.weekday(), "Weekday")


def breadcrumb_load(rows, outcome):
    out = set()
    for r in rows:
        if outcome[(r["partition"], r["offset"])] == "kept":
            ts = event_time(r["service_date"], r["act_time"])
            out.add((r["batch_date"], ts, r["latitude"], r["longitude"], r["direction"], r["speed"], r["trip_id"]))
    return out


def trip_load(rows, outcome):
    out = set()
    for r in rows:
        if outcome[(r["partition"], r["offset"])] == "kept":
            ts = event_time(r["service_date"], r["act_time"])
            out.add((r["batch_date"], r["trip_id"], 0 if r["stop_event_id"] is not None else None, r["vehicle_id"],
                     day_class(ts), 0 if r["direction"] is not None else None))
    return out


def rule_report(rows, outcome):
    order = ["require_position", "limit_speed", "monotonic_odometer", "limit_heading", "repeated_reading",
             "nonnegative_time"]
    stage = {name: i for i, name in enumerate(order)}
    rep = {}
    trips = {}
    for r in rows:
        b = r["batch_date"]
        o = outcome[(r["partition"], r["offset"])]
        st = stage.get(o, len(order))
        c = rep.setdefault(b, {k: 0 for k in order + ["speed_heading", "satellite_mean", "trip_distance", "single_vehicle"]})
        c.setdefault("_odo", set())
        if o in order and o != "monotonic_odometer":
            c[o] += 1
        if o == "monotonic_odometer":
            c["_odo"].add(r["trip_id"])
        if st > 0 and r["speed_missing"] != (r["direction"] is None):
            c["speed_heading"] += 1
        if st >= stage["nonnegative_time"] and r["trip_id"] is not None:
            trips.setdefault((b, r["trip_id"]), []).append(r)
    for (b, _), rs in trips.items():
        sats = [r["satellites"] for r in rs if r["satellites"] is not None]
        meters = [r["meters"] for r in rs if r["meters"] is not None]
        vehicles = {r["vehicle_id"] for r in rs if r["vehicle_id"] is not None}
        if sats and sum(sats) / len(sats) <= 8:
            rep[b]["satellite_mean"] += 1
        if meters and max(meters) - min(meters) > 300000:
            rep[b]["trip_distance"] += 1
        if len(vehicles) > 1:
            rep[b]["single_vehicle"] += 1
    out = {}
    for b, c in rep.items():
        c["monotonic_odometer"] = len(c.pop("_odo"))
        for k, v in c.items():
            out[(b, k)] = v
    return out


def stop_load(rows, outcome, keep_repeats=False):
    labels = {"W": "Weekday", "S": "Saturday"}
    out = [] if keep_repeats else set()
    for r in rows:
        if outcome[(r["partition"], r["offset"])] == "kept":
            t = (r["batch_date"], r["trip_id"], r["route_id"], labels.get(r["code"], "Sunday"), r["direction"])
            out.append(t) if keep_repeats else out.add(t)
    return out


# ---------------------------------------------------------------- pages

def parse_page(html: str):
    """(headings, tables) of a page with the standard library's HTML parser.

    headings: list of heading texts; tables: list of lists of rows of cell texts.
    """
    from html.parser import HTMLParser

    class P(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.headings, self.tables = [], []
            self.in_h3 = False
            self.cell = None
            self.row = None

        def handle_starttag(self, tag, attrs):
            if tag == "h3":
                self.in_h3 = True
                self.headings.append("")
            elif tag == "table":
                self.tables.append([])
            elif tag == "tr" and self.tables:
                self.row = []
                self.tables[-1].append(self.row)
            elif tag in ("td", "th") and self.row is not None:
                self.cell = ""

        def handle_endtag(self, tag):
            if tag == "h3":
                self.in_h3 = False
            elif tag in ("td", "th") and self.cell is not None:
                self.row.append(self.cell.strip())
                self.cell = None

        def handle_data(self, data):
            if self.in_h3:
                self.headings[-1] += data
            if self.cell is not None:
                self.cell += data

    p = P()
    p.feed(html)
    return p.headings, p.tables


def trip_number(heading):
    m = re.search(r"[0-9]{9}", heading)
    return int(m.group(0)) if m else None


def stop_fields(table):
    if len(table) < 2:
        return (None, None, None)
    cells = table[1]

    def cell(i):
        return cells[i] if i < len(cells) else None

    route, direction, code = cell(3), cell(4), cell(5)

    def number(c):
        if c is None or c == "":
            return None
        try:
            return int(c)
        except ValueError:
            return None

    return (number(route), number(direction), None if code is None else (code if code != "" else "nan"))
