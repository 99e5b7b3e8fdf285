"""Building small topic-record frames inside tests."""

from __future__ import annotations

import datetime as dt
import json

from busspark.schemas import MESSAGE

FIELDS = [
    "EVENT_NO_TRIP", "EVENT_NO_STOP", "OPD_DATE", "VEHICLE_ID", "METERS", "ACT_TIME", "VELOCITY",
    "DIRECTION", "RADIO_QUALITY", "GPS_LONGITUDE", "GPS_LATITUDE", "GPS_SATELLITES", "GPS_HDOP",
    "SCHEDULE_DEVIATION",
]

#: A reading made up for the tests.
BASE = {
    "EVENT_NO_TRIP": "300100200", "EVENT_NO_STOP": "300100207", "OPD_DATE": "12-JUN-24",
    "VEHICLE_ID": "501", "METERS": "1500", "ACT_TIME": "30600", "VELOCITY": "12", "DIRECTION": "180",
    "RADIO_QUALITY": "", "GPS_LONGITUDE": "-123.0045", "GPS_LATITUDE": "44.10025",
    "GPS_SATELLITES": "10", "GPS_HDOP": "1.1", "SCHEDULE_DEVIATION": "-15",
}


def reading(**changes) -> dict:
    """One reading as sent: BASE with some members replaced (None removes the member)."""
    r = dict(BASE)
    for k, v in changes.items():
        if v is None:
            r.pop(k, None)
        else:
            r[k] = v
    return r


def messages(spark, payloads, key="2024-06-13", topic="fleet.breadcrumbs", start=None):
    """Topic records in send order; a payload is a dict (sent as JSON), bytes, or None."""
    start = start or dt.datetime(2024, 6, 13, 17, 0, 0)
    rows = []
    for i, p in enumerate(payloads):
        value = json.dumps(p).encode() if isinstance(p, dict) else p
        rows.append((key.encode() if key else None, value, topic, 0, i, start + dt.timedelta(milliseconds=i)))
    return spark.createDataFrame(rows, MESSAGE)
