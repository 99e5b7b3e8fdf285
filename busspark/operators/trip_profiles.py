"""Speed profiles of trips, to spot broken velocity sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (10, 50, 90)


def speed_profile(readings: DataFrame) -> DataFrame:
    """Exact speed percentiles, stationary share and share of blank speeds per trip.

    The p-th percentile of n readings is the speed at rank p * n / 100, rounded
    up. Readings are counted per trip and speed first; feeds report whole metres per
    second, so even the largest trip leaves a few rows to rank.
    """
    counted = (
        readings.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id", "speed")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("speed_missing").alias("blank"))
    )
    trip = Window.partitionBy("trip_id")
    ranked = counted.withColumns(
        {
            "readings": F.sum("n").over(trip),
            "reached": F.sum("n").over(trip.orderBy("speed").rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    # reached >= p * n / 100 holds first at the wanted rank.
    at = {p: F.min(F.when(F.col("reached") * 100 >= F.col("readings") * p, F.col("speed"))) for p in PERCENTILES}
    return ranked.groupBy("trip_id").agg(
        F.first("readings").alias("readings"),
        *[found.alias(f"p{p}") for p, found in at.items()],
        (F.coalesce(F.sum(F.when(F.col("speed") == 0, F.col("n"))), F.lit(0)) / F.first("readings")).alias("stationary_share"),
        (F.sum("blank") / F.first("readings")).alias("blank_share"),
    )
