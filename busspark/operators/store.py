"""Stored tables: latest-row selection, the trip view, surrogate ids and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ZONE
from ..functions import as_service_type, day_class, local_wall_clock


def latest_rows(df: DataFrame, keys: list[str], order: str = "id") -> DataFrame:
    """Keeps the row with the largest `order` per non-null key; rows with a null key all stay.

    A row is dropped when another row has the same non-null keys and a larger
    order value. One aggregation with max_by (partial aggregation handles hot
    keys), no self-join.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    cols = df.columns
    newest = (
        df.filter(~any_null)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )
    return newest.unionByName(df.filter(any_null))


def latest_trip_rows(trip_store: DataFrame) -> DataFrame:
    return latest_rows(trip_store, ["trip_id", "route_id"])


def latest_breadcrumb_rows(breadcrumb_store: DataFrame) -> DataFrame:
    return latest_rows(breadcrumb_store, ["trip_id", "tstamp"])


def latest_stop_rows(stop_store: DataFrame) -> DataFrame:
    return latest_rows(stop_store, ["trip_id"])


def fixed_trip(trip: DataFrame, stop: DataFrame, profile: str = "intended") -> DataFrame:
    """Which vehicle ran each trip, on what service day, route and direction.

    Inner equi-join on trip_id: null ids never match, unmatched trips vanish,
    repeated rows multiply. intended takes the route from Stop; observed keeps
    the Trip table's placeholder route. A service label outside the service
    type fails the job.
    """
    if profile not in ("intended", "observed"):
        raise ValueError(f"unknown profile {profile!r}")
    t = trip.select("trip_id", F.col("route_id").alias("_trip_route"), "vehicle_id")
    s = stop.select("trip_id", F.col("route_id").alias("_stop_route"), "service_key", "direction")
    joined = t.join(s, on="trip_id", how="inner")
    route = F.col("_stop_route") if profile == "intended" else F.col("_trip_route")
    return joined.select(
        "trip_id",
        route.alias("route_id"),
        "vehicle_id",
        as_service_type(F.col("service_key")).alias("service_key"),
        "direction",
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Registers the result as a named temporary view and returns it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def trips_without_stops(trip: DataFrame, stop: DataFrame) -> DataFrame:
    """Stored trips the trip view drops because no stop row matches them."""
    stop_trips = stop.select("trip_id").filter(F.col("trip_id").isNotNull())
    return (
        trip.filter(F.col("trip_id").isNotNull())
        .join(stop_trips, on="trip_id", how="left_anti")
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("trip_rows"),
            F.sort_array(F.collect_set("vehicle_id")).alias("vehicles"),
        )
    )


def service_day_mismatch(trip: DataFrame, stop: DataFrame) -> DataFrame:
    """Trips whose GPS day class differs from their stop row's service label.

    Both sides are counted per (trip, label) before the join, so a trip with
    many rows does not multiply rows in the shuffle.
    """
    t = (
        trip.filter(F.col("trip_id").isNotNull() & F.col("service_key").isNotNull())
        .groupBy("trip_id", F.col("service_key").alias("trip_service_key"))
        .agg(F.count(F.lit(1)).alias("_t"))
    )
    s = (
        stop.filter(F.col("trip_id").isNotNull() & F.col("service_key").isNotNull())
        .groupBy("trip_id", F.col("service_key").alias("stop_service_key"))
        .agg(F.count(F.lit(1)).alias("_s"))
    )
    return (
        t.join(s, on="trip_id", how="inner")
        .filter(F.col("trip_service_key") != F.col("stop_service_key"))
        .select("trip_id", "trip_service_key", "stop_service_key", (F.col("_t") * F.col("_s")).alias("pairs"))
    )


def service_type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows whose label would break the three-value service type."""
    from ..config import SERVICE_LABELS

    parts = [
        df.filter(F.col("service_key").isNotNull() & ~F.col("service_key").isin(*SERVICE_LABELS)).select(
            F.lit(name).alias("table_name"), "id", "service_key"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    return l.join(r, cond, "inner").select(
        *[F.col(f"_l.{c}") for c in left.columns],
        *[F.col(f"_r.{c}") for c in right.columns if c not in keys],
    )


def assign_ids(df: DataFrame, order: list[str], start: int = 1) -> DataFrame:
    """Adds id: start + the 0-based rank of each row in `order` (ascending, nulls first).

    Rows must be distinct on `order`. The rank is built in three levels so no
    window spans the whole table: a running total over the first key's groups
    (one row per value), a running total of second-key groups within each first
    key, and a row number within each second-key group.
    """
    k1, k2, rest = order[0], order[1], order[2:]
    asc = [F.col(c).asc_nulls_first() for c in order]
    level1 = df.groupBy(k1).agg(F.count(F.lit(1)).alias("_n1"))
    level1 = level1.select(
        k1, (F.sum("_n1").over(Window.orderBy(asc[0]).rowsBetween(Window.unboundedPreceding, -1))).alias("_o1")
    ).fillna(0, ["_o1"])
    level2 = df.groupBy(k1, k2).agg(F.count(F.lit(1)).alias("_n2"))
    w2 = Window.partitionBy(k1).orderBy(asc[1]).rowsBetween(Window.unboundedPreceding, -1)
    level2 = level2.select(k1, k2, F.sum("_n2").over(w2).alias("_o2")).fillna(0, ["_o2"])
    offsets = _null_safe_join(level2, level1, [k1])
    ranked = df.withColumn("_rn", F.row_number().over(Window.partitionBy(k1, k2).orderBy(*asc[2:] or asc)))
    with_offsets = _null_safe_join(ranked, offsets, [k1, k2])
    return with_offsets.select(
        (F.lit(start) + F.col("_o1") + F.col("_o2") + F.col("_rn") - 1).cast("bigint").alias("id"),
        *df.columns,
    )


STOP_STATE = ["trip_id", "route_id", "service_key", "direction", "source", "batch_date"]


def stop_state(stored: DataFrame) -> DataFrame:
    """Stored Stop rows with their `newness`, ready for merge_stops: any feed row is newer."""
    return stored.select(
        "trip_id",
        "route_id",
        "service_key",
        "direction",
        F.lit("store").alias("source"),
        F.lit(None).cast("date").alias("batch_date"),
        F.struct(
            F.lit(0).alias("tier"),
            F.lit(None).cast("int").alias("batch"),
            F.col("id").alias("id"),
            F.lit(None).cast("timestamp").alias("sent_at"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
        ).alias("newness"),
    )


def merge_stops(state: DataFrame, feed: DataFrame) -> DataFrame:
    """Merges feed batches into a Stop table that keeps each row's `newness`.

    Each trip keeps its newest row: stored rows by id, then feed batches in
    date order, within a batch by arrival. Rows with a null trip id stay, one
    row each. The result is a state again: merging batches one by one or all
    at once gives the same table, and merging a batch again changes nothing.
    """
    from .batches import batch_key

    arrived = feed.withColumn("source", F.lit("feed")).select(
        *STOP_STATE,
        F.struct(
            F.lit(1).alias("tier"),
            batch_key(F.col("batch_date")).alias("batch"),
            F.lit(None).cast("bigint").alias("id"),
            F.col("sent_at"),
            F.col("partition"),
            F.col("offset"),
        ).alias("newness"),
    )
    rows = state.select(*STOP_STATE, "newness").unionByName(arrived)
    newest = (
        rows.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.max_by(F.struct(*STOP_STATE, "newness"), F.col("newness")).alias("_row"))
        .select("_row.*")
    )
    return newest.unionByName(rows.filter(F.col("trip_id").isNull()).distinct())


def speed_map(crumbs: DataFrame, zone: str = ZONE) -> DataFrame:
    """Mean speed per map cell of a thousandth of a degree, day class and local hour.

    Coordinates are taken as decimals of six places, so that a cell's edge does
    not depend on rounding. Rows without time, place or speed are left out.
    """
    needed = ["latitude", "longitude", "speed"]
    present = crumbs.dropna(subset=["tstamp", *needed])  # drops NaN too

    def cell(degrees: str):
        return F.floor(F.col(degrees).cast("decimal(18,6)") * 1000).cast("bigint")

    return present.groupBy(
        cell("latitude").alias("lat_cell"),
        cell("longitude").alias("lon_cell"),
        day_class(F.col("tstamp"), zone).alias("day_class"),
        F.hour(local_wall_clock(F.col("tstamp"), zone)).alias("local_hour"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("mean_speed"))


def trip_paths(crumbs: DataFrame, stops: DataFrame) -> DataFrame:
    """The line each trip drew on the map, with its route and direction.

    `crumbs` and `stops` hold one row per trip and time, and per trip. Readings without a time or a finite
    position are left out, and so are trips with fewer than two others: a line needs two
    points. A path is one value of its row, so a trip's positions meet in one task.
    """
    finite = [F.abs(F.col(name)) < float("inf") for name in ("latitude", "longitude")]  # NaN is above infinity
    placed = crumbs.dropna(subset=["trip_id", "tstamp"]).where(finite[0] & finite[1])
    lines = placed.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("tstamp").alias("first_tstamp"),
        F.max("tstamp").alias("last_tstamp"),
        F.sort_array(F.collect_list(F.struct("tstamp", "longitude", "latitude"))).alias("placed"),
    )
    path = F.transform("placed", lambda at: F.array(at["longitude"], at["latitude"])).alias("path")
    routes = stops.where("trip_id IS NOT NULL").select("trip_id", "route_id", "direction")
    return lines.where("points > 1").join(routes, "trip_id", "left").select(
        "trip_id", "route_id", "direction", "points", "first_tstamp", "last_tstamp", path
    )


def line_features(paths: DataFrame) -> DataFrame:
    """Trip paths as GeoJSON Features: a LineString each, the other columns as properties."""
    return paths.select(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), F.col("path").alias("coordinates")).alias("geometry"),
        F.struct(*[name for name in paths.columns if name != "path"]).alias("properties"),
    )
