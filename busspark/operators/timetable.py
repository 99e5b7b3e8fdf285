"""Service reports: how trips keep their timetable, follow each other and fill a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import MAX_TRIP_SPAN_M

PERCENTILES = (10, 50, 90)


def single_routes(stops: DataFrame) -> DataFrame:
    """`trip_id` and `route_id` of every trip whose stop rows name exactly one route."""
    named = stops.dropna(subset=["trip_id", "route_id"])
    routes = named.groupBy("trip_id").agg(F.min("route_id").alias("route_id"), F.max("route_id").alias("_last"))
    return routes.where("route_id = _last").drop("_last")


def single_directed_routes(stops: DataFrame) -> DataFrame:
    """`trip_id`, `route_id` and `direction` of every trip whose stop rows agree on both; nulls count as values."""
    pairs = stops.where("trip_id IS NOT NULL").select("trip_id", "route_id", "direction").distinct()
    found = pairs.groupBy("trip_id").agg(
        F.first("route_id").alias("route_id"), F.first("direction").alias("direction"), F.count(F.lit(1)).alias("_pairs")
    )
    return found.where("_pairs = 1 AND route_id IS NOT NULL").drop("_pairs")


def schedule_deviation(typed: DataFrame, stops: DataFrame) -> DataFrame:
    """Seconds off the timetable per route and hour of the operating day: mean and exact percentiles.

    The p-th percentile of n readings is the value at rank p * n / 100, rounded up. Readings are counted per
    trip, hour and value before they meet their route, so a trip with a large share of the feed is
    spread over the tasks that read it, and only distinct values are ranked.
    """
    timed = typed.dropna(subset=["trip_id", "schedule_deviation"]).where("act_time >= 0")
    counted = timed.groupBy("trip_id", F.floor(F.col("act_time") / 3600).alias("hour"), "schedule_deviation").agg(
        F.count(F.lit(1)).alias("n")
    )
    routed = counted.join(single_routes(stops), "trip_id")
    key = ["route_id", "hour"]
    trips = routed.groupBy(*key).agg(F.count_distinct("trip_id").alias("trips"))
    values = routed.groupBy(*key, "schedule_deviation").agg(F.sum("n").alias("n"))
    cell = Window.partitionBy(*key)
    ranked = values.withColumns(
        {
            "readings": F.sum("n").over(cell),
            "reached": F.sum("n").over(cell.orderBy("schedule_deviation").rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    at = [
        F.min(F.when(F.col("reached") * 100 >= F.col("readings") * p, F.col("schedule_deviation"))).alias(f"p{p}_s")
        for p in PERCENTILES
    ]
    mean = F.sum(F.col("schedule_deviation") * F.col("n")) / F.sum("n")
    found = ranked.groupBy(*key).agg(F.sum("n").alias("readings"), mean.alias("mean_s"), *at)
    return found.join(trips, key).select(*key, "readings", "trips", "mean_s", *[f"p{p}_s" for p in PERCENTILES])


def headways(typed: DataFrame, stops: DataFrame) -> DataFrame:
    """Every trip's departure, and the seconds since the departure before it on its route and direction.

    A trip departs with its first reading of an operating day. Readings sent again change nothing.
    """
    starts = (
        typed.dropna(subset=["service_date", "trip_id"])
        .where("act_time >= 0")
        .groupBy("service_date", "trip_id")
        .agg(F.min("act_time").alias("departure_s"))
    )
    line = Window.partitionBy("service_date", "route_id", "direction").orderBy("departure_s", "trip_id")
    return starts.join(single_directed_routes(stops), "trip_id").select(
        "service_date",
        "trip_id",
        "route_id",
        "direction",
        "departure_s",
        (F.col("departure_s") - F.lag("departure_s").over(line)).alias("headway_s"),
    )


def daily_service(typed: DataFrame, stops: DataFrame, visits: DataFrame, max_m: int = MAX_TRIP_SPAN_M) -> DataFrame:
    """Trips, vehicles, time in service, distance and passengers boarded per operating day and route.

    A run is one vehicle on one trip of a day. Its distance is its odometer's span, or 0 beyond `max_m`. Trips without a
    single route share the row of route null. Pages do not tell the day, so passengers of trips
    that ran on several days are left out; those of a trip that several vehicles ran count once.
    """
    runs = (
        typed.dropna(subset=["service_date", "vehicle_id", "trip_id"])
        .where("act_time >= 0")
        .groupBy("service_date", "vehicle_id", "trip_id")
        .agg(
            (F.max("act_time") - F.min("act_time")).alias("service_s"),
            (F.max("meters") - F.min("meters")).alias("span"),
        )
    )
    boarded = visits.where("trip_id IS NOT NULL").groupBy("trip_id").agg(F.sum("ons").alias("ons"))
    one_day = (
        runs.groupBy("trip_id")
        .agg(
            F.min("service_date").alias("service_date"),
            F.max("service_date").alias("_last"),
            F.min("vehicle_id").alias("vehicle_id"),
        )
        .where("service_date = _last")
        .drop("_last")
    )
    run = ["service_date", "vehicle_id", "trip_id"]
    full = runs.join(one_day.join(boarded, "trip_id"), run, "left").join(single_routes(stops), "trip_id", "left")
    return full.groupBy("service_date", "route_id").agg(
        F.count_distinct("trip_id").alias("trips"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum("service_s").alias("service_s"),
        F.sum(F.when(F.col("span") <= max_m, F.col("span")).otherwise(0)).alias("distance_m"),
        F.sum(F.coalesce("ons", F.lit(0))).alias("ons"),
    )
