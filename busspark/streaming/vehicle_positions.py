"""The live map: the newest known position of every vehicle, kept while the topic streams in.

A vehicle's newest reading is a maximum over (event time, arrival), so it does
not matter in which order readings come, how they are split into triggers or whether one
is read twice. The stream keeps that maximum as state, one row per vehicle, in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import CRUMB_FIELDS, ZONE
from ..operators import messages, readings
from ..schemas import RAW_CRUMB

NEWNESS = ["tstamp", "sent_at", "partition", "offset"]
POSITION = ["latitude", "longitude", "direction", "speed", "trip_id"]
COLUMNS = ["vehicle_id", "tstamp", *POSITION]

#: A position row as stored, with what orders it against others.
STORED = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("tstamp", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("trip_id", T.LongType()),
    ]
)


def located_readings(records: DataFrame, zone: str = ZONE) -> DataFrame:
    """Typed readings of topic records that name a vehicle, a time and a place."""
    decoded = messages.decode_records(messages.classify_each(records, RAW_CRUMB), RAW_CRUMB, CRUMB_FIELDS)
    timed = readings.with_event_times(readings.type_breadcrumbs(decoded), zone)
    return timed.select(*STORED.fieldNames()).dropna(subset=["vehicle_id", "tstamp", "latitude", "longitude"])


def newest_positions(located: DataFrame) -> DataFrame:
    """The reading with the latest event time of each vehicle, ties to the last in arrival order."""
    newest = F.max(F.struct(*NEWNESS, *POSITION)).alias("newest")
    return located.groupBy("vehicle_id").agg(newest).select("vehicle_id", "newest.*")


def start_position_stream(
    messages_stream: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    zone: str = ZONE,
) -> StreamingQuery:
    """Keeps the current positions below `store_dir` up to date with a stream of topic records.

    Each trigger writes the whole table, one row per vehicle, in place of the
    one before last. A write that breaks off leaves the last table whole, and
    after a restart the same trigger is written again from the checkpoint's state.
    """

    def store(current: DataFrame, epoch_id: int) -> None:
        current.write.mode("overwrite").parquet(f"{store_dir}/positions/turn={epoch_id % 2}")

    writer = newest_positions(located_readings(messages_stream, zone)).writeStream.outputMode("complete")
    return (
        writer.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_positions(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current positions, one row per vehicle.

    Both tables are read and the newer row of each vehicle taken, which is
    right whichever of them was written last, and while one is being replaced.
    """
    stored = spark.read.schema(STORED).parquet(f"{store_dir}/positions")
    return newest_positions(stored).select(*COLUMNS)
