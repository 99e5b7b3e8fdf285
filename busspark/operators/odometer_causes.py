"""Why the odometer rule dropped a trip, and which trips can be brought back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrival import arrival_key, with_previous
from .batches import BATCH_KEY
from .crumb_rules import TRIP_KEY, apply_later_rules, kept, with_batch_key
from .readings import READING_FIELDS

#: Causes that lie in how readings were sent, not in the odometer.
RECOVERABLE = ("resent", "disordered")


def _falls(steps: DataFrame, low: str, before: str, name: str) -> DataFrame:
    return steps.groupBy(*TRIP_KEY).agg(F.count_if(F.col(low) < F.col(before)).alias(name))


def _causes(keyed: DataFrame) -> DataFrame:
    # Copies collapse first: what follows sees each reading once, at its first arrival.
    firsts = (
        keyed.groupBy(BATCH_KEY, *READING_FIELDS)
        .agg(F.min(arrival_key()).alias("_first"), F.first("batch_date").alias("batch_date"), F.count(F.lit(1)).alias("copies"))
        .select("*", "_first.*")
    )
    totals = firsts.groupBy(*TRIP_KEY).agg(
        F.first("batch_date").alias("batch_date"),
        F.sum("copies").alias("readings"),
        F.count_if(F.col("meters").isNull()).alias("missing"),
    )
    arrived = _falls(with_previous(firsts, TRIP_KEY, "meters"), "meters", "prev_meters", "arrival_falls")
    # Equal times are ordered by meters, so only the extremes of neighbouring times can fall.
    moments = firsts.where("act_time >= 0").groupBy(*TRIP_KEY, "act_time").agg(
        F.min("meters").alias("low"), F.max("meters").alias("high")
    )
    before = F.lag("high").over(Window.partitionBy(*TRIP_KEY).orderBy("act_time"))
    ordered = _falls(moments.withColumn("before", before), "low", "before", "time_falls")
    cause = (
        F.when(F.col("missing") > 0, "missing")
        .when(F.col("arrival_falls") == 0, "resent")
        .when(F.coalesce("time_falls", F.lit(0)) == 0, "disordered")
        .otherwise("fall")
    )
    return totals.join(arrived, TRIP_KEY).join(ordered, TRIP_KEY, "left").select(
        *TRIP_KEY, "batch_date", "readings", cause.alias("cause")
    )


def odometer_drop_causes(rejected: DataFrame) -> DataFrame:
    """Every trip of a batch that the odometer rule dropped, with its readings and the first cause that holds.

    missing: a reading has no odometer. resent: the odometer never falls once
    readings sent again are left out. disordered: it never falls in the order of the
    readings' own times. fall: it really falls. `rejected` holds typed readings with the
    `outcome` of validation. Readings are ordered by time per trip over distinct times, of which a day has a bounded number.
    """
    dropped = rejected.where(F.col("outcome") == "monotonic_odometer")
    return _causes(with_batch_key(dropped)).select("batch_date", "trip_id", "readings", "cause")


def recoverable_readings(rejected: DataFrame) -> DataFrame:
    """Readings of trips dropped only for how they were sent, after the drop rules that follow the odometer rule."""
    dropped = with_batch_key(rejected.where(F.col("outcome") == "monotonic_odometer"))
    trips = _causes(dropped).where(F.col("cause").isin(*RECOVERABLE)).select(*TRIP_KEY)
    again = dropped.join(trips, TRIP_KEY, "left_semi").withColumn("outcome", F.lit(None).cast("string"))
    return kept(apply_later_rules(again).fillna("kept", ["outcome"])).drop(BATCH_KEY)
