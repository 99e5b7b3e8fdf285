"""Idle-gap batches: a batch closes after a silence longer than the gap.

Records are first counted per key and gap-wide time bucket. Two records in one
bucket are less than a gap apart, so a bucket never splits; batches are runs
of occupied buckets whose neighbours are at most a gap apart. The window then
runs over one row per occupied bucket, never over the records, so a key that
holds a whole day's feed still spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import IDLE_GAP_SECONDS


def idle_gap_batches(records: DataFrame, gap_seconds: int = IDLE_GAP_SECONDS) -> DataFrame:
    """One row per batch: key, first_sent, last_sent, records."""
    gap_micros = gap_seconds * 1_000_000
    keyed = records.select(
        F.col("key").cast("string").alias("key"),
        F.col("key").isNull().alias("_null_key"),
        F.col("timestamp"),
        F.floor(F.unix_micros("timestamp") / F.lit(gap_micros)).alias("_bucket"),
    )
    buckets = keyed.groupBy("key", "_null_key", "_bucket").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    order = Window.partitionBy("key", "_null_key").orderBy("_bucket")
    prev_last = F.lag("_last").over(order)
    starts = buckets.withColumn(
        "_new",
        F.when(
            prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) > gap_micros), 1
        ).otherwise(0),
    ).withColumn("_batch", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("key", "_null_key", "_batch").agg(
        F.min("_first").alias("first_sent"), F.max("_last").alias("last_sent"), F.sum("_n").alias("records")
    ).select("key", "first_sent", "last_sent", F.col("records").cast("bigint"))
