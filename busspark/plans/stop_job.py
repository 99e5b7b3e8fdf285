"""The stop-event job: topic -> decode -> validate -> type -> Stop, plus dated snapshots."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages, stop_events
from ..operators.batches import BATCH_KEY
from ..schemas import STOP
from ..session import drop_stage, new_run_dir, table_path, write_run_table
from ..sources.files import dates_of, read_dated, write_by_date
from ..sources.topics import read_topic_table

STOP_TOPIC = "stop_messages"
STOP_COLUMNS = ["batch_date", "trip_id", "route_id", "service_key", "direction"]


def stop_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, table_path(tables_dir, STOP_TOPIC))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_stop_events(stop_messages(spark, tables_dir))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_events.type_stop_events(decoded(spark, tables_dir))


def validated(spark: SparkSession, tables_dir: str, profile: str = "intended") -> DataFrame:
    return stop_events.validate_stop_events(typed(spark, tables_dir), profile)


def stop_table(validated_df: DataFrame) -> DataFrame:
    """Distinct Stop rows per batch (nulls equal)."""
    return stop_events.stop_rows(validated_df).distinct()


def snapshot_rows(validated_df: DataFrame) -> DataFrame:
    """A batch's validated stops as written to its dated snapshot, repeats included."""
    return stop_events.stop_rows(validated_df).withColumnRenamed("batch_date", "snapshot_date")


def write_snapshots(validated_df: DataFrame, path: str, dates: list | None = None) -> None:
    """One JSON snapshot per date; null fields written out; a batch written again replaces its date."""
    write_by_date(snapshot_rows(validated_df), path, "snapshot_date", fmt="json", options={"ignoreNullFields": "false"}, dates=dates)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return read_dated(spark, path, STOP, "snapshot_date", fmt="json").select(
        "snapshot_date", "trip_id", "route_id", "service_key", "direction"
    )


def run_stop_job(
    messages_df: DataFrame,
    store_dir: str,
    profile: str = "intended",
    run_id: str | None = None,
    dates: list | None = None,
) -> dict[str, str]:
    """Runs the stop job over every batch and writes its tables: dead_letters,
    events (the clean ones), rejected (the others, with their rule),
    rule_report, Stop and dated JSON snapshots, each replaced per batch_date
    when a batch is written again."""
    spark = messages_df.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    paths = {n: f"{store_dir}/{n}" for n in ["dead_letters", "events", "rejected", "rule_report", "Stop", "snapshots"]}
    stage = f"{store_dir}/events_stage/run={run_id}"
    classified = messages.classify(messages_df, messages.RAW_STOP).persist(StorageLevel.MEMORY_AND_DISK)
    dates = dates_of(classified, "batch_date") if dates is None else dates
    write_by_date(
        classified.filter(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "batch_date", "reason", F.col("value").alias("payload")
        ),
        paths["dead_letters"],
        "batch_date",
        dates=dates,
    )
    good = messages.decode_records(classified, messages.RAW_STOP, messages.STOP_FIELDS)
    checked = stop_events.validate_stop_events(stop_events.type_stop_events(good), profile)
    checked.write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(checked.schema).parquet(stage)
    clean = staged.drop(BATCH_KEY).filter(F.col("outcome") == "kept")
    rejected = staged.drop(BATCH_KEY).filter(F.col("outcome") != "kept")
    write_by_date(clean, paths["events"], "batch_date", dates=dates)
    write_by_date(rejected, paths["rejected"], "batch_date", dates=dates)
    if profile == "intended":
        write_by_date(stop_events.stop_rule_report(staged), paths["rule_report"], "batch_date", dates=dates)
    write_by_date(stop_table(staged), paths["Stop"], "batch_date", dates=dates)
    write_snapshots(staged, paths["snapshots"], dates)
    classified.unpersist()
    drop_stage(spark, stage)
    return paths


def read_stop_table(spark: SparkSession, path: str) -> DataFrame:
    return read_dated(spark, path, STOP, "batch_date").select(*STOP_COLUMNS)


def _job(spark: SparkSession, tables_dir: str, profile: str) -> tuple[dict[str, str], SparkSession]:
    store = new_run_dir(spark, f"stop-{profile}")
    return run_stop_job(stop_messages(spark, tables_dir), store, profile), spark


def stop_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop after loading every batch of the topic (intended rules)."""
    paths, _ = _job(spark, tables_dir, "intended")
    return read_dated(spark, paths["Stop"], STOP, "batch_date").select(*STOP_COLUMNS)


def stop_load_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop as the legacy loader's batch-wide rules would have loaded it."""
    paths, _ = _job(spark, tables_dir, "observed")
    return read_dated(spark, paths["Stop"], STOP, "batch_date").select(*STOP_COLUMNS)


def snapshot_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated JSON snapshots written by the stop job, read back."""
    paths, _ = _job(spark, tables_dir, "intended")
    return read_snapshots(spark, paths["snapshots"])


def kept_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop rows of every batch, computed without writing the job's tables."""
    return stop_table(validated(spark, tables_dir))


# --------------------------------------------------------------- steps as tables


def decode_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir)


def stop_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows set aside, written to their own table and read back."""
    return write_run_table(spark, messages.dead_letters(stop_messages(spark, tables_dir)), "stop-dead-letters")


def type_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).drop("sent_at")


def stop_rule_service_key_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded(spark, tables_dir).withColumn("service_code", F.col("service_key"))
    return d.filter(stop_events.code_present()).select("partition", "offset")


def stop_rule_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).filter(stop_events.direction_valid()).select("partition", "offset", "direction")


def stop_rule_service_key_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded(spark, tables_dir)
    return d.filter(F.col("service_key").isin(*stop_events.VALID_CODES)).select("partition", "offset", "service_key")


def stop_rule_trip_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).filter(F.col("trip_id").isNotNull()).select("partition", "offset", "trip_id")


def stop_rule_single_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_events.route_conflicts(typed(spark, tables_dir))


def trip_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_events.trip_routes(typed(spark, tables_dir)).select("batch_date", "trip_id", "rows", "n_routes")


def service_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_events.service_key_counts(decoded(spark, tables_dir)).select(
        "batch_date", "service_key", "n", "winner", "greatest"
    )


def validate_stop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated(spark, tables_dir, "intended").select("partition", "offset", "batch_date", "outcome")


def validate_stop_events_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated(spark, tables_dir, "observed").select("partition", "offset", "batch_date", "outcome")


def stop_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_events.stop_rule_report(validated(spark, tables_dir, "intended"))
