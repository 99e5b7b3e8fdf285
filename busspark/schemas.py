"""Spark schemas of the feeds and tables."""

from pyspark.sql import types as T

from .config import CRUMB_FIELDS, STOP_FIELDS

# A topic record as a topic source returns it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# One GPS reading as sent: fourteen nullable texts.
RAW_CRUMB = T.StructType([T.StructField(f, T.StringType()) for f in CRUMB_FIELDS])

# One stop event as sent, every member read as text.
RAW_STOP = T.StructType([T.StructField(f, T.StringType()) for f in STOP_FIELDS])

BREADCRUMB = T.StructType(
    [
        T.StructField("tstamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("trip_id", T.LongType()),
    ]
)

TRIP = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("route_id", T.IntegerType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("service_key", T.StringType()),
        T.StructField("direction", T.IntegerType()),
    ]
)

STOP = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("route_id", T.IntegerType()),
        T.StructField("service_key", T.StringType()),
        T.StructField("direction", T.IntegerType()),
    ]
)

STORED_TRIP = T.StructType([T.StructField("id", T.LongType())] + TRIP.fields)
STORED_STOP = T.StructType([T.StructField("id", T.LongType())] + STOP.fields)
STORED_BREADCRUMB = T.StructType([T.StructField("id", T.LongType())] + BREADCRUMB.fields)
