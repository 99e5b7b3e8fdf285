"""Jobs over the stored BreadCrumb, Trip and Stop tables, and the trip view."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import store
from ..schemas import STORED_BREADCRUMB, STORED_TRIP
from ..session import new_run_dir, read_table, write_run_table
from ..sources import tables
from ..sources.files import append_table, read_json_records
from . import crumb_job, stop_job

TRIP_ORDER = ["batch_date", "trip_id", "route_id", "vehicle_id", "service_key", "direction"]
VIEW_COLUMNS = ["trip_id", "route_id", "vehicle_id", "service_key", "direction"]


def _stores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "trip_store"), read_table(spark, tables_dir, "stop_store")


def fixed_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip view over the stored tables, published as view `fixed_trip`."""
    trip, stop = _stores(spark, tables_dir)
    return store.publish_view(store.fixed_trip(trip, stop, "intended"), "fixed_trip")


def fixed_trip_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip view keeping Trip's placeholder route, published as `fixed_trip_observed`."""
    trip, stop = _stores(spark, tables_dir)
    return store.publish_view(store.fixed_trip(trip, stop, "observed"), "fixed_trip_observed")


def latest_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Trip table without repeats, written as a new table and read back."""
    return write_run_table(spark, store.latest_trip_rows(read_table(spark, tables_dir, "trip_store")), "trip-latest")


def latest_breadcrumb_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_run_table(
        spark, store.latest_breadcrumb_rows(read_table(spark, tables_dir, "breadcrumb_store")), "breadcrumb-latest"
    )


def latest_stop_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_run_table(spark, store.latest_stop_rows(read_table(spark, tables_dir, "stop_store")), "stop-latest")


def store_cleanup_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes repeated Trip and Stop rows, writes the cleaned tables, then serves the view `fixed_trip_clean`."""
    trip, stop = _stores(spark, tables_dir)
    run = new_run_dir(spark, "store-cleanup")
    store.latest_trip_rows(trip).write.mode("overwrite").parquet(f"{run}/Trip")
    store.latest_stop_rows(stop).write.mode("overwrite").parquet(f"{run}/Stop")
    clean_trip = spark.read.parquet(f"{run}/Trip")
    clean_stop = spark.read.parquet(f"{run}/Stop")
    return store.publish_view(store.fixed_trip(clean_trip, clean_stop, "intended"), "fixed_trip_clean")


def trips_without_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    trip, stop = _stores(spark, tables_dir)
    return store.trips_without_stops(trip, stop)


def service_day_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    trip, stop = _stores(spark, tables_dir)
    return store.service_day_mismatch(trip, stop)


def service_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    trip, stop = _stores(spark, tables_dir)
    return store.service_type_violations({"stop_store": stop, "trip_store": trip})


def export_tables_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports stored Trip and BreadCrumb as JSON Lines; returns the Trip export read back."""
    run = new_run_dir(spark, "export")
    trip = read_table(spark, tables_dir, "trip_store")
    crumbs = read_table(spark, tables_dir, "breadcrumb_store")
    trip.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{run}/Trip")
    crumbs.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{run}/BreadCrumb")
    return read_json_records(spark, f"{run}/Trip", STORED_TRIP)


def read_exported_breadcrumbs(spark: SparkSession, path: str) -> DataFrame:
    return read_json_records(spark, path, STORED_BREADCRUMB)


def append_distinct_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies the stored Stop table, then appends each batch's distinct stops to it."""
    run = new_run_dir(spark, "stop-append")
    path = f"{run}/Stop"
    cols = ["trip_id", "route_id", "service_key", "direction"]
    read_table(spark, tables_dir, "stop_store").select(*cols).write.mode("overwrite").parquet(path)
    batches = stop_job.kept_stops(spark, tables_dir).select(*cols)
    append_table(batches, path)
    return spark.read.parquet(path).select(*cols)


def upsert_stop_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges every validated stop batch into the stored Stop table, newest row per trip."""
    feed = stop_job.validated(spark, tables_dir).filter(F.col("outcome") == "kept")
    feed = feed.select(
        "batch_date",
        "sent_at",
        "partition",
        "offset",
        "trip_id",
        "route_id",
        F.col("service_label").alias("service_key"),
        "direction",
    )
    merged = store.merge_stops(store.stop_state(read_table(spark, tables_dir, "stop_store")), feed)
    return write_run_table(spark, merged, "stop-upsert").drop("newness")


def assign_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows of every loaded batch with ids 1..n in load order."""
    rows = crumb_job.kept_trips(spark, tables_dir)
    return store.assign_ids(rows, TRIP_ORDER, start=1).select("id", *TRIP_ORDER)


def assign_ids_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends loaded Trip rows to the stored table, continuing its id sequence."""
    stored = read_table(spark, tables_dir, "trip_store")
    last = stored.agg(F.max("id")).first()[0] or 0
    appended = store.assign_ids(crumb_job.kept_trips(spark, tables_dir), TRIP_ORDER, start=last + 1).select(
        "id", *TRIP_ORDER
    )
    run = new_run_dir(spark, "trip-append")
    stored.withColumn("batch_date", F.lit(None).cast("date")).select("id", *TRIP_ORDER).write.mode(
        "overwrite"
    ).parquet(f"{run}/Trip")
    append_table(appended, f"{run}/Trip")
    return spark.read.parquet(f"{run}/Trip").filter(F.col("id") > last)


def fixed_trip_from_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads both topics, then joins their Trip and Stop tables into the view."""
    trip = crumb_job.trip_load(spark, tables_dir)
    stop = stop_job.stop_load(spark, tables_dir)
    view = trip.select("trip_id", "vehicle_id").join(
        stop.select("trip_id", "route_id", "service_key", "direction"), on="trip_id", how="inner"
    )
    return store.publish_view(view.select(*VIEW_COLUMNS), "fixed_trip_from_topics")


def rebuild_stop_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed catalog table Stop, recreated and loaded with the stored stop rows."""
    return tables.rebuild_stop_table(read_table(spark, tables_dir, "stop_store"), f"stop_{uuid.uuid4().hex[:12]}")


def speed_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per map cell, day class and local hour, from the stored readings without repeats."""
    return store.speed_map(store.latest_breadcrumb_rows(read_table(spark, tables_dir, "breadcrumb_store")))


def export_trip_paths(crumbs: DataFrame, stops: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the stored trips' paths as a table and as GeoJSON, one Feature a line."""
    paths = {name: f"{out_dir}/{name}" for name in ["paths", "geojson"]}
    found = store.trip_paths(store.latest_breadcrumb_rows(crumbs), store.latest_stop_rows(stops))
    found.write.parquet(paths["paths"])
    written = crumbs.sparkSession.read.schema(found.schema).parquet(paths["paths"])
    store.line_features(written).write.option("ignoreNullFields", "false").json(paths["geojson"])
    return paths


def trip_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trips' paths, exported as GeoJSON."""
    crumbs, stops = (read_table(spark, tables_dir, name) for name in ("breadcrumb_store", "stop_store"))
    return spark.read.parquet(export_trip_paths(crumbs, stops, new_run_dir(spark, "trip-paths"))["paths"])
