"""The recovery job: trips dropped only because of how their readings were sent go back into the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crumb_rules, odometer_causes
from ..operators.batches import batch_key
from ..schemas import BREADCRUMB, TRIP
from ..session import new_run_dir, write_run_table
from ..sources.files import read_dated
from . import crumb_job


def _add_new_trips(rows: DataFrame, path: str, schema) -> None:
    """Appends rows of trips that the table does not hold in the same batch."""
    key = [batch_key(F.col("batch_date")).alias("_batch"), "trip_id"]
    held = read_dated(rows.sparkSession, path, schema, "batch_date").select(*key).distinct()
    new = rows.withColumn("_batch", key[0]).join(held, ["_batch", "trip_id"], "left_anti").drop("_batch")
    new.hint("rebalance", F.col("batch_date")).write.mode("append").partitionBy("batch_date").parquet(path)


def run_recovery(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Adds recoverable trips to the BreadCrumb and Trip tables of a breadcrumb job, and returns their BreadCrumb rows.

    `paths` is what the breadcrumb job returned; its rejected readings are the input. A trip that a table
    already holds for a batch is not added again, so a rerun, or one after a run that stopped halfway, leaves
    both tables the same. Loading a batch again replaces it: run the recovery after it.
    """
    rejected = spark.read.parquet(paths["rejected"])
    found = write_run_table(spark, odometer_causes.recoverable_readings(rejected), "recovered-readings")
    crumbs = crumb_job.breadcrumb_table(found)
    _add_new_trips(crumbs, paths["BreadCrumb"], BREADCRUMB)
    _add_new_trips(crumb_job.trip_table(found), paths["Trip"], TRIP)
    return crumbs


def recover_dropped_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The BreadCrumb rows that the recovery job adds after loading every batch."""
    topic = crumb_job.crumb_messages(spark, tables_dir)
    return run_recovery(spark, crumb_job.run_breadcrumb_job(topic, new_run_dir(spark, "recovery")))


def odometer_drop_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the odometer rule dropped each trip."""
    return odometer_causes.odometer_drop_causes(crumb_rules.rejected(crumb_job.validated(spark, tables_dir)))
