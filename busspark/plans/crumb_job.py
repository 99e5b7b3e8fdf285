"""The breadcrumb job: topic -> decode -> type -> validate -> BreadCrumb and Trip.

Every public function taking (spark, tables_dir) reads the folder's
crumb_messages table and returns one result table; run_breadcrumb_job also
writes the job's tables below a store folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ZONE
from ..operators import crumb_rules, messages, readings
from ..operators.batches import BATCH_KEY
from ..schemas import BREADCRUMB, TRIP
from ..session import drop_stage, new_run_dir, table_path, write_run_table
from ..sources.files import dates_of, read_dated, write_by_date
from ..sources.topics import read_topic_table

CRUMB_TOPIC = "crumb_messages"

TABLES = ["dead_letters", "typing_quarantine", "readings", "rejected", "rule_report", "BreadCrumb", "Trip"]
BREADCRUMB_COLUMNS = ["batch_date", "tstamp", "latitude", "longitude", "direction", "speed", "trip_id"]
TRIP_COLUMNS = ["batch_date", "trip_id", "route_id", "vehicle_id", "service_key", "direction"]


def crumb_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, table_path(tables_dir, CRUMB_TOPIC))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_breadcrumbs(crumb_messages(spark, tables_dir))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.type_breadcrumbs(decoded(spark, tables_dir))


def validated(spark: SparkSession, tables_dir: str, profile: str = "intended") -> DataFrame:
    return crumb_rules.validate_breadcrumbs(typed(spark, tables_dir), profile)


# --------------------------------------------------------------- the job


def breadcrumb_table(kept: DataFrame, zone: str = ZONE) -> DataFrame:
    """Distinct BreadCrumb rows per batch (nulls equal)."""
    return kept.select("batch_date", *readings.breadcrumb_columns(zone)).distinct()


def trip_table(kept: DataFrame, zone: str = ZONE) -> DataFrame:
    """Distinct Trip rows per batch, placeholder route and direction."""
    return kept.select("batch_date", *readings.trip_columns(zone)).distinct()


def run_breadcrumb_job(
    messages_df: DataFrame,
    store_dir: str,
    profile: str = "intended",
    zone: str = ZONE,
    run_id: str | None = None,
    dates: list | None = None,
) -> dict[str, str]:
    """Runs the whole job over every batch in `messages_df` and writes its tables.

    Tables (one folder each, partitioned by batch_date; a batch written again
    replaces that batch only, so a rerun leaves the tables unchanged):
    dead_letters, typing_quarantine, readings (the clean ones), rejected (the
    others, with the rule that dropped them), rule_report, BreadCrumb and
    Trip. Each record is parsed once: its typed reading, or why it has none, is
    staged for the steps after it.
    """
    classified = messages.classify(messages_df, messages.RAW_CRUMB)
    records = messages.with_members(classified, messages.RAW_CRUMB, messages.CRUMB_FIELDS)
    return _load(records, store_dir, profile, zone, run_id, dates)


def load_decoded(
    good: DataFrame,
    store_dir: str,
    profile: str = "intended",
    zone: str = ZONE,
    run_id: str | None = None,
    dates: list | None = None,
) -> dict[str, str]:
    """The job from decoded readings on: typing quarantine, validation, report and loads.

    `good` has partition, offset, batch_date, sent_at and the fourteen texts;
    arrival order is (sent_at, partition, offset). `dates` lists the batch dates
    being loaded, by default those of `good`; a table that keeps nothing of a date
    loses that date's old rows.
    """
    return _load(good, store_dir, profile, zone, run_id, dates)


def _load(
    records: DataFrame, store_dir: str, profile: str, zone: str, run_id: str | None, dates: list | None
) -> dict[str, str]:
    """Types, validates and loads records with their members; those with a reason become dead letters.

    Two tables are staged, which cuts the lineage, and removed at the end:
    records_stage/<run_id> with every record typed, and readings_stage/<run_id>
    with the validated readings.
    """
    spark = records.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    paths = {
        name: f"{store_dir}/{name}"
        for name in TABLES
    }

    def staged(df: DataFrame, name: str) -> tuple[DataFrame, str]:
        path = f"{store_dir}/{name}/run={run_id}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path), path

    rejects = tuple(name for name in ("topic", "reason", "payload") if name in records.columns)
    outcome, typed_path = staged(
        readings.parsed_readings(readings.with_parse_outcome(records), others=(*rejects, "bad_field", "bad_value")),
        "records_stage",
    )
    dates = dates_of(outcome, "batch_date") if dates is None else dates
    good = outcome.filter(F.col("bad_field").isNull())
    if rejects:
        dead = outcome.filter(F.col("reason").isNotNull()).select(*messages.DEAD_LETTER_COLUMNS)
        write_by_date(dead, paths["dead_letters"], "batch_date", dates=dates)
        good = good.filter(F.col("reason").isNull())
    write_by_date(readings.unparsed_readings(outcome), paths["typing_quarantine"], "batch_date", dates=dates)

    checked = crumb_rules.validate_breadcrumbs(
        good.select(*readings.TYPED_COLUMNS), profile, materialize_input=False
    ).drop(BATCH_KEY)
    checked, checked_path = staged(checked, "readings_stage")
    kept = crumb_rules.kept(checked)
    write_by_date(kept, paths["readings"], "batch_date", dates=dates)
    write_by_date(crumb_rules.rejected(checked), paths["rejected"], "batch_date", dates=dates)

    if profile == "intended":
        write_by_date(crumb_rules.rule_report(crumb_rules.with_batch_key(checked)), paths["rule_report"], "batch_date", dates=dates)
    write_by_date(breadcrumb_table(kept, zone), paths["BreadCrumb"], "batch_date", dates=dates)
    write_by_date(trip_table(kept, zone), paths["Trip"], "batch_date", dates=dates)
    drop_stage(spark, typed_path)
    drop_stage(spark, checked_path)
    return paths


def read_breadcrumb_table(spark: SparkSession, path: str) -> DataFrame:
    return read_dated(spark, path, BREADCRUMB, "batch_date").select(*BREADCRUMB_COLUMNS)


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    return read_dated(spark, path, TRIP, "batch_date").select(*TRIP_COLUMNS)


def _job_output(spark: SparkSession, tables_dir: str, table: str, profile: str) -> DataFrame:
    store = new_run_dir(spark, f"breadcrumb-{profile}")
    paths = run_breadcrumb_job(crumb_messages(spark, tables_dir), store, profile)
    schema = BREADCRUMB if table == "BreadCrumb" else TRIP
    cols = BREADCRUMB_COLUMNS if table == "BreadCrumb" else TRIP_COLUMNS
    return read_dated(spark, paths[table], schema, "batch_date").select(*cols)


def breadcrumb_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BreadCrumb after loading every batch of the topic (intended rules)."""
    return _job_output(spark, tables_dir, "BreadCrumb", "intended")


def breadcrumb_load_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BreadCrumb as the legacy loader's batch-wide rules would have loaded it."""
    return _job_output(spark, tables_dir, "BreadCrumb", "observed")


def trip_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip after loading every batch of the topic (intended rules)."""
    return _job_output(spark, tables_dir, "Trip", "intended")


def kept_breadcrumbs(spark: SparkSession, tables_dir: str, zone: str = ZONE) -> DataFrame:
    """BreadCrumb rows of every batch, computed without writing the job's tables."""
    return breadcrumb_table(crumb_rules.kept(validated(spark, tables_dir)), zone)


def kept_trips(spark: SparkSession, tables_dir: str, zone: str = ZONE) -> DataFrame:
    return trip_table(crumb_rules.kept(validated(spark, tables_dir)), zone)


# --------------------------------------------------------------- steps as tables


def decode_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir)


def crumb_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows set aside, written to their own table and read back."""
    return write_run_table(spark, messages.dead_letters(crumb_messages(spark, tables_dir)), "crumb-dead-letters")


def type_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir)


def typing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows set aside, written to their own table and read back."""
    return write_run_table(spark, readings.typing_quarantine(decoded(spark, tables_dir)), "typing-quarantine")


def crumb_speed_mph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.speed_mph(decoded(spark, tables_dir))


def crumb_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.event_times(typed(spark, tables_dir))


def crumb_day_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.day_classes(typed(spark, tables_dir))


def breadcrumb_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.breadcrumb_rows(typed(spark, tables_dir))


def trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.trip_rows(typed(spark, tables_dir))


def unvalidated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.unvalidated_tables(readings.type_breadcrumbs(decoded(spark, tables_dir), keep_velocity=True))


def encode_crumb_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.encode_crumb_messages(decoded(spark, tables_dir))


# --------------------------------------------------------------- rules as tables


def rule_require_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).filter(crumb_rules.has_position()).select("partition", "offset")


def rule_speed_heading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        typed(spark, tables_dir)
        .filter(crumb_rules.speed_heading_mismatch())
        .select(
            "partition",
            "offset",
            "batch_date",
            "speed_missing",
            F.col("direction").isNull().alias("direction_missing"),
        )
    )


def rule_speed_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).filter(crumb_rules.below_speed_limit()).select("partition", "offset", "speed")


def rule_monotonic_odometer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.monotonic_odometer_failures(typed(spark, tables_dir)).select(
        "batch_date", "trip_id", "readings", "first_fall_offset"
    )


def rule_heading_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).filter(crumb_rules.heading_in_range()).select("partition", "offset", "direction")


def rule_repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.repeated_reading_groups(typed(spark, tables_dir)).drop(BATCH_KEY)


def rule_satellite_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.satellite_mean_warnings(typed(spark, tables_dir))


def rule_trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.trip_distance_warnings(typed(spark, tables_dir))


def rule_single_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.single_vehicle_warnings(typed(spark, tables_dir))


def rule_nonnegative_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir).filter(crumb_rules.nonnegative_time()).select("partition", "offset", "act_time")


def odometer_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.odometer_steps(typed(spark, tables_dir))


def trip_quality_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.trip_quality_stats(typed(spark, tables_dir))


def validate_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.outcomes(validated(spark, tables_dir, "intended"))


def validate_breadcrumbs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.outcomes(validated(spark, tables_dir, "observed"))


def crumb_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crumb_rules.rule_report(validated(spark, tables_dir, "intended"))


def archive_raw(decoded_df: DataFrame, archive_dir: str) -> None:
    """Saves each day's unvalidated feed as JSON under its batch date.

    Writing a date again replaces that date's folder only; null members are
    written out so the archive reads back unchanged.
    """
    cols = ["batch_date", "partition", "offset", *messages.CRUMB_FIELDS]
    write_by_date(decoded_df.select(*cols), archive_dir, "batch_date", fmt="json", options={"ignoreNullFields": "false"})


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())] + messages.RAW_CRUMB.fields
    )
    return read_dated(spark, archive_dir, schema, "batch_date", fmt="json").select(
        "batch_date", "partition", "offset", *messages.CRUMB_FIELDS
    )


def archive_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the decoded feed by date, rewrites the first date, and reads the archive back."""
    archive_dir = f"{new_run_dir(spark, 'raw-archive')}/archive"
    feed = decoded(spark, tables_dir)
    archive_raw(feed, archive_dir)
    first = feed.agg(F.min("batch_date")).first()[0]
    if first is not None:
        archive_raw(feed.filter(F.col("batch_date") == F.lit(first)), archive_dir)
    return read_archive(spark, archive_dir)
