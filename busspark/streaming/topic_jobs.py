"""Continuous breadcrumb and stop-event jobs over a topic stream.

A consumer batch is one key date, but a trigger can hold part of a date or
several dates. The stream therefore only lands its records, by date and
trigger. A date is loaded by the batch job as a whole once it has gone quiet,
and again only if late records reopen it: the number of loads does not depend on the
number of triggers.

Every step can be repeated. A trigger replayed after a restart overwrites what it
landed, and a load that broke off runs again, since a date counts as loaded only
after its tables are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import IDLE_GAP_SECONDS, ZONE
from ..operators.batches import batch_key
from ..operators.messages import batch_date
from ..plans.crumb_job import run_breadcrumb_job
from ..plans.stop_job import run_stop_job
from ..schemas import MESSAGE
from ..sources.topics import RECORD_ID, distinct_records

LANDED = T.StructType(MESSAGE.fields + [T.StructField("_batch", T.IntegerType()), T.StructField("epoch", T.LongType())])
#: One row for each date and trigger, or for each date loaded up to a trigger.
PROGRESS = "_batch int, epoch long, at timestamp"


def start_landing(messages_stream: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Lands a stream of topic records below `store_dir`, and notes which dates each trigger touched."""

    def land(records: DataFrame, epoch_id: int) -> None:
        keyed = records.select(*MESSAGE.fieldNames()).withColumns(
            {"_batch": batch_key(batch_date(F.col("key"))), "epoch": F.lit(epoch_id).cast("bigint")}
        )
        keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch", "epoch").parquet(
            f"{store_dir}/landed"
        )
        landed = records.sparkSession.read.schema(LANDED).parquet(f"{store_dir}/landed").where(F.col("epoch") == epoch_id)
        touched = landed.select("_batch", "epoch", F.current_timestamp().alias("at")).distinct()
        touched.coalesce(1).write.mode("overwrite").parquet(f"{store_dir}/progress/landed/{epoch_id}")

    writer = messages_stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def open_dates(spark: SparkSession, store_dir: str, quiet_s: float = 0) -> dict[int, int]:
    """Batch keys with records not yet loaded, none of which landed in the last `quiet_s` seconds, and their last trigger."""
    noted = spark.read.schema(PROGRESS).option("recursiveFileLookup", "true").parquet(f"{store_dir}/progress")
    loaded = F.contains(F.col("_metadata.file_path"), F.lit("/progress/loaded/"))
    noted = noted.select("_batch", "epoch", "at", loaded.alias("loaded"))
    dates = noted.groupBy("_batch").agg(
        F.max(F.when(~F.col("loaded"), F.col("epoch"))).alias("landed"),
        F.max(F.when(F.col("loaded"), F.col("epoch"))).alias("done"),
        F.max(F.when(~F.col("loaded"), F.col("at"))).alias("at"),
    )
    quiet = F.unix_micros(F.current_timestamp()) - F.unix_micros("at") >= int(quiet_s * 1_000_000)
    found = dates.where(quiet & (F.col("done").isNull() | (F.col("done") < F.col("landed"))))
    return {row["_batch"]: row.landed for row in found.collect()}


def load_open_dates(spark: SparkSession, store_dir: str, load: Callable[[DataFrame, str, list], object], quiet_s: float = 0) -> int:
    """Loads every date that has gone quiet since its last load, all in one run; returns their number.

    Only records of the triggers seen here are read, so the stream may go on landing meanwhile.
    """
    found = open_dates(spark, store_dir, quiet_s)
    if not found:
        return 0
    landed = spark.read.schema(LANDED).parquet(f"{store_dir}/landed")
    last = max(found.values())
    records = landed.where(F.col("_batch").isin(list(found)) & (F.col("epoch") <= last)).select(*MESSAGE.fieldNames())
    load(records, f"upto-{last}", [_date_of(batch) for batch in found])
    done = spark.createDataFrame([(batch, last, dt.datetime.now()) for batch in found], PROGRESS)
    done.coalesce(1).write.mode("append").parquet(f"{store_dir}/progress/loaded")
    return len(found)


def _date_of(batch: int) -> dt.date | None:
    """The batch date of a batch key (None for records without a date)."""
    return None if batch == -(2**31) else dt.date(1970, 1, 1) + dt.timedelta(days=batch)


def _follow(query: StreamingQuery, spark: SparkSession, store_dir: str, load: Callable, quiet_s: float) -> None:
    """Loads dates as they go quiet while the stream runs, and the rest when it has ended."""
    while not query.awaitTermination(max(1, int(quiet_s))):
        if query.lastProgress:
            load_open_dates(spark, store_dir, load, quiet_s)
    load_open_dates(spark, store_dir, load)


def run_breadcrumb_stream(
    messages_stream: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    profile: str = "intended",
    zone: str = ZONE,
    quiet_s: float = IDLE_GAP_SECONDS,
) -> None:
    """Runs the breadcrumb job over a stream of topic records until the stream ends."""

    def load(records: DataFrame, run_id: str, dates: list) -> None:
        run_breadcrumb_job(records, store_dir, profile, zone, run_id=run_id, dates=dates)

    query = start_landing(messages_stream, store_dir, checkpoint_dir, trigger)
    _follow(query, messages_stream.sparkSession, store_dir, load, quiet_s)


def run_stop_stream(
    messages_stream: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    profile: str = "intended",
    quiet_s: float = IDLE_GAP_SECONDS,
) -> None:
    """Runs the stop-event job over a stream of topic records until the stream ends."""

    def load(records: DataFrame, run_id: str, dates: list) -> None:
        run_stop_job(records, store_dir, profile, run_id=run_id, dates=dates)

    query = start_landing(messages_stream, store_dir, checkpoint_dir, trigger)
    _follow(query, messages_stream.sparkSession, store_dir, load, quiet_s)


def start_topic_reader(messages_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Copies a topic stream, from the earliest offset, into a Parquet table of records.

    Each micro-batch is written under its epoch id, so a replayed epoch
    replaces its own files; read_records gives each record once.
    """

    def process(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df.select(*MESSAGE.fieldNames()).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    writer = messages_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


#: What a reader of the topic gets, the record's place first.
READ_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records a topic reader wrote, one row per (topic, partition, offset).

    Copies are found by as many tasks as read the files, if those are more than the
    session's shuffle partitions: the share of a task does not grow with the topic.
    """
    rows = spark.read.schema(MESSAGE).option("basePath", out_dir).parquet(out_dir).select(*MESSAGE.fieldNames())
    tasks = rows.rdd.getNumPartitions()
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, *RECORD_ID)
    return distinct_records(rows).select(*READ_COLUMNS)
