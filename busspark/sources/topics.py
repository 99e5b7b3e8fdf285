"""Message topics as DataFrames.

A topic record has the columns a Kafka source returns: key, value, topic,
partition, offset and timestamp. Offline, the same records come from Parquet
files of that shape, read in batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import MESSAGE

RECORD_ID = ["topic", "partition", "offset"]


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Topic records landed as Parquet."""
    return spark.read.schema(MESSAGE).parquet(path)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record.

    Rows that share (topic, partition, offset) are copies of one record, equal
    in every column, so a whole-row distinct keeps exactly one of them. It runs
    as a hash aggregate (binary columns are grouping keys, not buffers, so no
    sort fallback); partial aggregation drops copies before the shuffle, and
    the record id spreads rows evenly over the cluster.
    """
    return messages.select(*[c for c in messages.columns]).distinct()


def subscribe(
    spark: SparkSession, bootstrap_servers: str, topic: str, options: dict | None = None
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset when no position is stored.

    Needs the spark-sql-kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def stream_topic_files(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream topic records landed as Parquet files in a folder, oldest first."""
    reader = spark.readStream.schema(MESSAGE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
