"""Reports over the topics and the loaded readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batching, crumb_rules, messages, pages, stop_events, timetable, trip_profiles
from ..session import new_run_dir
from ..sources.topics import distinct_records
from . import crumb_job, page_job, stop_job, visit_job


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that reached the topic after the morning following their operating day."""
    t = crumb_job.typed(spark, tables_dir).filter(
        F.col("service_date").isNotNull() & F.col("batch_date").isNotNull()
    )
    late = t.withColumn("days_late", (F.datediff("batch_date", "service_date") - 1).cast("int")).filter(
        F.col("days_late") >= 1
    )
    return late.groupBy("service_date", "days_late").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("trip_id").alias("trips")
    )


def trips_split_across_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose readings arrived in two or more batches."""
    t = crumb_job.typed(spark, tables_dir).filter(F.col("trip_id").isNotNull() & F.col("batch_date").isNotNull())
    per_batch = t.groupBy("trip_id", "batch_date").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_batch.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.sum("_n").alias("readings"),
        )
        .filter(F.col("n_batches") >= 2)
    )


def approx_distinct_vehicles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles per operating day, estimated with HyperLogLog++ (1% target error)."""
    t = crumb_job.typed(spark, tables_dir).filter(F.col("service_date").isNotNull() & F.col("vehicle_id").isNotNull())
    return t.groupBy("service_date").agg(
        F.approx_count_distinct("vehicle_id", 0.01).cast("double").alias("vehicles_est"),
        F.count(F.lit(1)).alias("readings"),
    )


def vehicle_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odometer distance per vehicle and operating day from validated readings."""
    kept = crumb_rules.kept(crumb_job.validated(spark, tables_dir)).filter(
        F.col("service_date").isNotNull()
        & F.col("vehicle_id").isNotNull()
        & F.col("trip_id").isNotNull()
        & F.col("meters").isNotNull()
    )
    per_trip = kept.groupBy("service_date", "vehicle_id", "trip_id").agg(
        (F.max("meters") - F.min("meters")).alias("span"), F.count(F.lit(1)).alias("_n")
    )
    return per_trip.groupBy("service_date", "vehicle_id").agg(
        F.sum("span").cast("bigint").alias("distance_m"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("_n").cast("bigint").alias("readings"),
    )


def trip_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip over every loaded batch: first and last reading, duration, readings, batches."""
    rows = crumb_job.kept_breadcrumbs(spark, tables_dir).filter(F.col("trip_id").isNotNull())
    per_batch = rows.groupBy("trip_id", "batch_date").agg(
        F.min("tstamp").alias("_first"), F.max("tstamp").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    out = per_batch.groupBy("trip_id").agg(
        F.min("_first").alias("first_tstamp"),
        F.max("_last").alias("last_tstamp"),
        F.sum("_n").cast("bigint").alias("readings"),
        F.count(F.lit(1)).alias("batches"),
    )
    return out.select(
        "trip_id",
        "first_tstamp",
        "last_tstamp",
        (F.unix_seconds("last_tstamp") - F.unix_seconds("first_tstamp")).alias("duration_s"),
        "readings",
        "batches",
    )


def approx_speed_quantiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile speed per route, from validated readings of trips with one route.

    percentile_approx with accuracy 10,000 keeps the rank error near 0.01%.
    """
    routes = timetable.single_routes(stop_job.kept_stops(spark, tables_dir))
    speeds = crumb_job.kept_breadcrumbs(spark, tables_dir).filter(F.col("speed").isNotNull())
    joined = speeds.select("trip_id", "speed").join(routes, on="trip_id", how="inner")
    return joined.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("speed", 0.5, 10000).alias("p50"),
        F.percentile_approx("speed", 0.9, 10000).alias("p90"),
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records carrying byte-identical key and value, grouped by their SHA-256."""
    hashed = crumb_job.crumb_messages(spark, tables_dir).filter(F.col("value").isNotNull())
    hashed = hashed.withColumn("value_sha256", F.sha2(F.col("value"), 256)).drop("value")
    keyed = distinct_records(hashed).select(
        F.col("key").cast("string").alias("key"),
        F.col("key").isNull().alias("_null_key"),
        "value_sha256",
        F.struct("timestamp", "partition", "offset").alias("_arrival"),
    )
    groups = keyed.groupBy("key", "_null_key", "value_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.min("_arrival").alias("_first")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "key",
        "value_sha256",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def idle_gap_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer batches of the breadcrumb topic: runs of records with no silence over 10 s."""
    return batching.idle_gap_batches(distinct_records(crumb_job.crumb_messages(spark, tables_dir).drop("value")))


def _topic_counts(raw: DataFrame) -> DataFrame:
    classified = messages.classify(raw)
    per_record = classified.groupBy("topic", "batch_date").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("reason").isNull()).alias("decoded"),
        F.count_if(F.col("reason").isNotNull()).alias("dead_letters"),
    )
    rows = raw.groupBy(
        "topic", messages.batch_date(F.col("key")).alias("batch_date")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    r = rows.alias("r")
    p = per_record.alias("p")
    cond = [F.col("p.topic").eqNullSafe(F.col("r.topic")), F.col("p.batch_date").eqNullSafe(F.col("r.batch_date"))]
    return p.join(r, cond, "inner").select(
        F.col("p.topic").alias("topic"),
        F.col("p.batch_date").alias("batch_date"),
        "received",
        "decoded",
        "dead_letters",
        (F.col("_rows") - F.col("received")).alias("repeated_rows"),
    )


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and batch: records received, decoded and set aside, and repeated input rows."""
    crumbs = _topic_counts(crumb_job.crumb_messages(spark, tables_dir))
    stops = _topic_counts(stop_job.stop_messages(spark, tables_dir))
    return crumbs.unionByName(stops)


def trip_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed percentiles and the stationary share of every trip, from validated readings."""
    return trip_profiles.speed_profile(crumb_rules.kept(crumb_job.validated(spark, tables_dir)))


def crumb_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch balanced from the topic to the written BreadCrumb table.

    received = dead_letters + quarantined + rejected + merged + loaded in every
    row; merged counts kept readings that equal another of their batch in the table.
    """
    topic = crumb_job.crumb_messages(spark, tables_dir)
    paths = crumb_job.run_breadcrumb_job(topic, new_run_dir(spark, "load-audit"))
    received = distinct_records(topic).select(messages.batch_date(F.col("key")).alias("batch_date"))
    stages = {"received": received} | {
        name: spark.read.schema("batch_date date").parquet(paths[table])
        for name, table in [
            ("dead_letters", "dead_letters"),
            ("quarantined", "typing_quarantine"),
            ("rejected", "rejected"),
            ("kept", "readings"),
            ("loaded", "BreadCrumb"),
        ]
    }
    counts = [
        rows.groupBy("batch_date").count().withColumn("stage", F.lit(name)) for name, rows in stages.items()
    ]
    total = {name: F.coalesce(F.sum(F.when(F.col("stage") == name, F.col("count"))), F.lit(0)) for name in stages}
    merged = (total["kept"] - total["loaded"]).alias("merged")
    return reduce(DataFrame.unionByName, counts).groupBy("batch_date").agg(
        *[total[name].alias(name) for name in ["received", "dead_letters", "quarantined", "rejected"]],
        merged,
        total["loaded"].alias("loaded"),
    )


def route_schedule_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far buses run off their timetable, per route and hour of the operating day."""
    return timetable.schedule_deviation(crumb_job.typed(spark, tables_dir), stop_job.kept_stops(spark, tables_dir))


def route_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between successive departures of each route and direction."""
    return timetable.headways(crumb_job.typed(spark, tables_dir), stop_job.kept_stops(spark, tables_dir))


def daily_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, vehicles, distance, time in service and passengers per operating day and route."""
    return timetable.daily_service(
        crumb_job.typed(spark, tables_dir),
        stop_job.kept_stops(spark, tables_dir),
        visit_job.stop_visit_load(spark, tables_dir),
    )


def stop_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the fetched pages against those that reached the topic."""
    extracted = pages.extract_stop_events(page_job.stop_pages(spark, tables_dir))
    return stop_events.reconcile_feed(extracted, stop_job.typed(spark, tables_dir))
