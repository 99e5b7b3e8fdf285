"""Incremental ingestion of landed daily dumps into BreadCrumb and Trip.

A file stream over the dump folder records in its checkpoint which files it
has processed: a restart skips them, and a newly landed file is read on the
next run. Each file is one batch; its elements arrive in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import CRUMB_FIELDS, ZONE
from ..plans.crumb_job import load_decoded
from ..plans.feed_job import read_dumps

LANDED = "path string, modificationTime timestamp, length long, content binary"
#: Readings of a dump count as sent this many a second, in file order.
SEND_RATE = 10_000


def dumps_as_decoded(dumps: DataFrame) -> DataFrame:
    """Dump elements as decoded readings: the batch is the dump's date, arrival its file order."""
    start = F.unix_micros(F.to_timestamp("dump_date"))
    return dumps.select(
        F.lit(0).alias("partition"),
        F.col("element_no").cast("bigint").alias("offset"),
        F.col("dump_date").alias("batch_date"),
        F.timestamp_micros(start + F.col("element_no") * (1_000_000 // SEND_RATE)).alias("sent_at"),
        *CRUMB_FIELDS,
    )


def start_dump_backfill(
    spark: SparkSession,
    dump_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    trigger: dict | None = None,
    zone: str = ZONE,
) -> StreamingQuery:
    """Starts (or resumes) the backfill over the dump folder.

    The stream only tells which files are new; each is then read by as many tasks as it has blocks.
    Files that are not JSON arrays are listed under `bad_files`.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(LANDED)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(dump_dir)
        .select("path")
    )

    def process(landed: DataFrame, epoch_id: int) -> None:
        dumps, bad = read_dumps(spark, [row.path for row in landed.collect()])
        bad.write.mode("overwrite").parquet(f"{store_dir}/bad_files/epoch={epoch_id}")
        load_decoded(dumps_as_decoded(dumps), store_dir, "intended", zone, run_id=f"epoch-{epoch_id}")

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
