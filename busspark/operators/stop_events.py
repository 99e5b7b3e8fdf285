"""Typing stop events and the six stop-event rules, per batch.

Rules run in order on the previous survivors: service_key_present,
direction, service_key_domain, trip_id, single_route, uniform_service_key.
The observed profile differs in the last two, which then act on the whole
batch only when some trip or code disagrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import SERVICE_CODES
from ..functions import decode_service_key, parse_whole_number
from .batches import BATCH_KEY, batch_key

STOP_RULES = [
    "service_key_present",
    "direction",
    "service_key_domain",
    "trip_id",
    "single_route",
    "uniform_service_key",
]

VALID_CODES = list(SERVICE_CODES)


def type_stop_events(decoded: DataFrame) -> DataFrame:
    """Whole numbers from text such as 164 or 164.0; codes kept and decoded to day labels."""
    return decoded.select(
        "partition",
        "offset",
        "batch_date",
        "sent_at",
        parse_whole_number(F.col("trip_id"), "bigint").alias("trip_id"),
        parse_whole_number(F.col("route_num"), "int").alias("route_id"),
        parse_whole_number(F.col("direction"), "int").alias("direction"),
        F.col("service_key").alias("service_code"),
        decode_service_key(F.col("service_key")).alias("service_label"),
    )


def code_present():
    k = F.col("service_code")
    return k.isNotNull() & ~k.isin("", "nan")


def direction_valid():
    """Direction 0 (out) or 1 (back); null is not valid."""
    return F.coalesce(F.col("direction").isin(0, 1), F.lit(False))


def code_in_domain():
    """Exactly W, S or U; null is not in the domain."""
    return F.coalesce(F.col("service_code").isin(*VALID_CODES), F.lit(False))


def trip_routes(typed: DataFrame) -> DataFrame:
    """Per (batch, trip): records and distinct non-null routes. Partial aggregation keeps it cheap."""
    return (
        typed.withColumn(BATCH_KEY, batch_key(F.col("batch_date")))
        .filter(F.col("trip_id").isNotNull())
        .groupBy(BATCH_KEY, "trip_id")
        .agg(
            F.first("batch_date").alias("batch_date"),
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set("route_id")).alias("routes"),
        )
        .withColumn("n_routes", F.size("routes").cast("bigint"))
    )


def route_conflicts(typed: DataFrame) -> DataFrame:
    """Trips of a batch that carry more than one distinct non-null route."""
    return trip_routes(typed).filter(F.col("n_routes") > 1).select("batch_date", "trip_id", "routes")


def service_key_counts(decoded_or_typed: DataFrame, code_col: str = "service_key") -> DataFrame:
    """Rows per batch and valid code; winner (most rows, ties to greatest) and greatest code."""
    codes = decoded_or_typed.filter(F.col(code_col).isin(*VALID_CODES)).withColumn(
        BATCH_KEY, batch_key(F.col("batch_date"))
    )
    counts = codes.groupBy(BATCH_KEY, F.col(code_col).alias("service_key")).agg(
        F.first("batch_date").alias("batch_date"), F.count(F.lit(1)).alias("n")
    )
    per_batch = Window.partitionBy(BATCH_KEY)
    return counts.select(
        BATCH_KEY,
        "batch_date",
        "service_key",
        "n",
        F.max(F.struct("n", "service_key")).over(per_batch).getField("service_key").alias("winner"),
        F.max("service_key").over(per_batch).alias("greatest"),
    )


def _mark(rows: DataFrame, rule: str, failed) -> DataFrame:
    alive = F.col("outcome").isNull()
    return rows.withColumn(
        "outcome", F.when(alive & F.coalesce(failed, F.lit(False)), F.lit(rule)).otherwise(F.col("outcome"))
    )


def validate_stop_events(typed: DataFrame, profile: str = "intended") -> DataFrame:
    """Every typed stop event with outcome: 'kept' or the rule that dropped it."""
    if profile not in ("intended", "observed"):
        raise ValueError(f"unknown profile {profile!r}")
    rows = typed.withColumn(BATCH_KEY, batch_key(F.col("batch_date"))).withColumn(
        "outcome", F.lit(None).cast("string")
    )
    rows = _mark(rows, "service_key_present", ~code_present())
    rows = _mark(rows, "direction", ~direction_valid())
    rows = _mark(rows, "service_key_domain", ~code_in_domain())
    rows = _mark(rows, "trip_id", F.col("trip_id").isNull())

    alive = rows.filter(F.col("outcome").isNull())
    routes = trip_routes(alive).select(BATCH_KEY, "trip_id", "n_routes")
    if profile == "intended":
        rows = rows.join(routes, on=[BATCH_KEY, "trip_id"], how="left")
        rows = _mark(rows, "single_route", F.col("n_routes") > 1).drop("n_routes")
    else:
        conflict = routes.groupBy(BATCH_KEY).agg(F.bool_or(F.col("n_routes") > 1).alias("_conflict"))
        rows = rows.join(routes, on=[BATCH_KEY, "trip_id"], how="left").join(
            F.broadcast(conflict), on=BATCH_KEY, how="left"
        )
        failed = F.coalesce(F.col("_conflict"), F.lit(False)) & (F.coalesce(F.col("n_routes"), F.lit(0)) != 1)
        rows = _mark(rows, "single_route", failed).drop("n_routes", "_conflict")

    alive = rows.filter(F.col("outcome").isNull())
    counts = service_key_counts(alive, "service_code")
    per_batch = counts.groupBy(BATCH_KEY).agg(
        F.first("winner").alias("_winner"),
        F.max("service_key").alias("_greatest"),
        F.count(F.lit(1)).alias("_codes"),
    )
    # One row per batch: broadcast rather than shuffling events by batch.
    rows = rows.join(F.broadcast(per_batch), on=BATCH_KEY, how="left")
    if profile == "intended":
        failed = F.col("service_code") != F.col("_winner")
    else:
        failed = (F.col("_codes") > 1) & (F.col("service_code") != F.col("_greatest"))
    rows = _mark(rows, "uniform_service_key", failed).drop("_winner", "_greatest", "_codes")
    return rows.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("kept")))


def stop_rule_report(validated: DataFrame) -> DataFrame:
    """Rows each rule dropped, per batch; every rule listed, zeros included."""
    per_batch = validated.groupBy(BATCH_KEY).agg(
        F.first("batch_date").alias("batch_date"),
        *[F.count_if(F.col("outcome") == r).alias(r) for r in STOP_RULES],
    )
    stack_args = ", ".join(f"'{r}', 'drop', cast(`{r}` as bigint)" for r in STOP_RULES)
    return per_batch.select(
        "batch_date", F.expr(f"stack({len(STOP_RULES)}, {stack_args}) as (rule, action, violations)")
    )


def stop_rows(validated: DataFrame) -> DataFrame:
    """Kept events shaped as Stop rows with their batch, repeats included."""
    return validated.filter(F.col("outcome") == "kept").select(
        "batch_date",
        "trip_id",
        "route_id",
        F.col("service_label").alias("service_key"),
        "direction",
    )


def reconcile_feed(extracted: DataFrame, typed: DataFrame) -> DataFrame:
    """Every trip of the fetched pages or the topic, with its records on each side and how the sides compare.

    outcome: only_pages or only_topic where the other side lacks the trip; equal
    where both hold the same set of route, direction and service code; else different. Nulls equal each other, and
    a code that is blank or 'nan' is null. Records are counted per distinct description
    first, so repeats never change an outcome and a trip sent often stays small.
    """
    names = ["trip_id", "route_id", "direction", "service_code"]
    sides = [
        extracted.withColumnsRenamed({"route_num": "route_id", "service_key": "service_code"}).select(*names, F.lit(1).alias("page")),
        typed.select(*names, F.lit(0).alias("page")),
    ]
    code = F.when(~F.trim("service_code").isin("", "nan"), F.col("service_code"))
    rows = sides[0].unionByName(sides[1]).where("trip_id IS NOT NULL").withColumn("service_code", code)
    described = rows.groupBy(*names).agg(F.count_if(F.col("page") == 1).alias("pages"), F.count_if(F.col("page") == 0).alias("topic"))
    trips = described.groupBy("trip_id").agg(
        F.sum("pages").alias("page_records"),
        F.sum("topic").alias("topic_records"),
        F.count_if((F.col("pages") == 0) | (F.col("topic") == 0)).alias("one_sided"),
    )
    outcome = (
        F.when(F.col("topic_records") == 0, "only_pages")
        .when(F.col("page_records") == 0, "only_topic")
        .when(F.col("one_sided") == 0, "equal")
        .otherwise("different")
    )
    return trips.select("trip_id", "page_records", "topic_records", outcome.alias("outcome"))
