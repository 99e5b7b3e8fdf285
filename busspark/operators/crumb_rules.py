"""Quality rules for GPS readings, per batch.

Drop rules run in order, each on the rows the previous ones left:
require_position, limit_speed, monotonic_odometer, limit_heading,
repeated_reading, nonnegative_time. Warning rules (speed_heading,
satellite_mean, trip_distance, single_vehicle) only report.

Two profiles:
  intended  the rule as its description states it (default);
  observed  the rows the legacy loader kept, where several rules
            act on the whole batch only when some row in it fails.

Per-trip rules group by (batch, trip) and drop rows through joins keyed on the
record or on small per-trip tables; per-batch switches of the observed profile
are one row per batch and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MAX_HEADING, MAX_SPEED_MPH, MAX_TRIP_SPAN_M, MIN_MEAN_SATELLITES
from ..session import new_run_dir
from .arrival import CHUNK, arrival_key, with_previous
from .batches import BATCH_KEY, batch_key
from .readings import READING_FIELDS

DROP_RULES = [
    "require_position",
    "limit_speed",
    "monotonic_odometer",
    "limit_heading",
    "repeated_reading",
    "nonnegative_time",
]

# Every rule in the order the job applies and reports them: (name, action, unit).
REPORT_RULES = [
    ("require_position", "drop", "rows"),
    ("speed_heading", "warn", "rows"),
    ("limit_speed", "drop", "rows"),
    ("monotonic_odometer", "drop", "trips"),
    ("limit_heading", "drop", "rows"),
    ("repeated_reading", "drop", "rows"),
    ("satellite_mean", "warn", "trips"),
    ("trip_distance", "warn", "trips"),
    ("single_vehicle", "warn", "trips"),
    ("nonnegative_time", "drop", "rows"),
]

TRIP_KEY = [BATCH_KEY, "trip_id"]


def with_batch_key(typed: DataFrame) -> DataFrame:
    return typed.withColumn(BATCH_KEY, batch_key(F.col("batch_date")))


# ---------------------------------------------------------------- row rules


def has_position():
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def speed_heading_mismatch():
    return F.col("speed_missing") != F.col("direction").isNull()


def below_speed_limit(max_mph: float = MAX_SPEED_MPH):
    return F.col("speed") < F.lit(max_mph)


def heading_in_range():
    d = F.col("direction")
    return d.isNull() | d.between(0, MAX_HEADING)


def nonnegative_time():
    return F.col("act_time") >= 0


# ---------------------------------------------------------------- trip rules


def odometer_steps(typed: DataFrame) -> DataFrame:
    """Each reading's odometer against the previous reading of its trip and batch, in arrival order."""
    rows = with_batch_key(typed).filter(F.col("trip_id").isNotNull())
    stepped = with_previous(rows, TRIP_KEY, "meters")
    return stepped.select(
        "partition",
        "offset",
        "batch_date",
        "trip_id",
        "meters",
        "prev_meters",
        (F.col("meters") - F.col("prev_meters")).alias("step"),
    )


def _odometer_failures(keyed: DataFrame) -> DataFrame:
    """(batch, trip) groups whose meters are null anywhere or fall at least once."""
    rows = keyed.filter(F.col("trip_id").isNotNull())
    stepped = with_previous(rows, TRIP_KEY, "meters")
    fall = F.col("meters") < F.col("prev_meters")
    return (
        stepped.groupBy(*TRIP_KEY)
        .agg(
            F.first("batch_date").alias("batch_date"),
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("meters").isNull()).alias("_nulls"),
            F.min(F.when(fall, arrival_key())).alias("_first_fall"),
        )
        .filter((F.col("_nulls") > 0) | F.col("_first_fall").isNotNull())
        .select(*TRIP_KEY, "batch_date", "readings", F.col("_first_fall.offset").alias("first_fall_offset"))
    )


def monotonic_odometer_failures(typed: DataFrame) -> DataFrame:
    return _odometer_failures(with_batch_key(typed)).drop(BATCH_KEY)


def _trip_stats(keyed: DataFrame) -> DataFrame:
    """Per (batch, trip): the figures the trip rules test, in one aggregation."""
    return (
        keyed.filter(F.col("trip_id").isNotNull())
        .groupBy(*TRIP_KEY)
        .agg(
            F.first("batch_date").alias("batch_date"),
            F.count(F.lit(1)).alias("readings"),
            F.avg("satellites").alias("mean_satellites"),
            (F.max("meters") - F.min("meters")).alias("span"),
            F.sort_array(F.collect_set("vehicle_id")).alias("vehicles"),
        )
        .withColumn("n_vehicles", F.size("vehicles").cast("bigint"))
    )


def trip_quality_stats(typed: DataFrame) -> DataFrame:
    return _trip_stats(with_batch_key(typed)).select(
        "batch_date", "trip_id", "readings", "mean_satellites", "span", "n_vehicles", "vehicles"
    )


def satellite_mean_warnings(typed: DataFrame, above: float = MIN_MEAN_SATELLITES) -> DataFrame:
    stats = _trip_stats(with_batch_key(typed))
    return stats.filter(F.col("mean_satellites") <= above).select("batch_date", "trip_id", "mean_satellites")


def trip_distance_warnings(typed: DataFrame, max_m: int = MAX_TRIP_SPAN_M) -> DataFrame:
    stats = _trip_stats(with_batch_key(typed))
    return stats.filter(F.col("span") > max_m).select("batch_date", "trip_id", "span")


def single_vehicle_warnings(typed: DataFrame) -> DataFrame:
    stats = _trip_stats(with_batch_key(typed))
    return stats.filter(F.col("n_vehicles") > 1).select("batch_date", "trip_id", "n_vehicles", "vehicles")


def repeated_reading_groups(typed: DataFrame) -> DataFrame:
    """Readings equal on all fourteen typed fields within a batch: the first and the group size.

    Partial aggregation collapses copies before the shuffle, so a hot group of
    copies costs one row per map task.
    """
    return (
        with_batch_key(typed)
        .groupBy(BATCH_KEY, *READING_FIELDS)
        .agg(
            F.min(arrival_key()).alias("_first"),
            F.first("batch_date").alias("batch_date"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            BATCH_KEY,
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            "batch_date",
            "copies",
        )
    )


# ---------------------------------------------------------------- validation


def _mark(rows: DataFrame, rule: str, failed) -> DataFrame:
    """Sets outcome to `rule` on rows still alive for which `failed` holds."""
    alive = F.col("outcome").isNull()
    return rows.withColumn(
        "outcome", F.when(alive & F.coalesce(failed, F.lit(False)), F.lit(rule)).otherwise(F.col("outcome"))
    )


def _batch_switch(rows: DataFrame, name: str, condition) -> DataFrame:
    """Joins a per-batch boolean computed over the rows still alive.

    One row per batch: broadcast, so the rows are not shuffled by batch.
    """
    alive = rows.filter(F.col("outcome").isNull())
    switch = alive.groupBy(BATCH_KEY).agg(condition.alias(name))
    return rows.join(F.broadcast(switch), on=BATCH_KEY, how="left")


def _mark_odometer(rows: DataFrame, cache: list | None = None) -> DataFrame:
    """Marks every alive reading of a (batch, trip) whose odometer is missing or falls.

    Failing trips are found from per-chunk figures and turned back into
    per-chunk flags, which join the readings on the chunk keys they are
    already partitioned by: the readings are shuffled once, by (batch, trip,
    time slice), however many readings one trip holds.
    """
    candidate = F.col("outcome").isNull() & F.col("trip_id").isNotNull()
    others = rows.filter(~candidate)
    stepped = with_previous(rows.filter(candidate), TRIP_KEY, "meters", keep_chunk=True, cache=cache)
    chunk_keys = [*TRIP_KEY, CHUNK]
    per_chunk = stepped.groupBy(*chunk_keys).agg(
        F.count_if(F.col("meters").isNull()).alias("_nulls"),
        F.count_if(F.col("meters") < F.col("prev_meters")).alias("_falls"),
    )
    failing = (
        per_chunk.groupBy(*TRIP_KEY)
        .agg(F.sum("_nulls").alias("_nulls"), F.sum("_falls").alias("_falls"))
        .filter((F.col("_nulls") > 0) | (F.col("_falls") > 0))
        .select(*TRIP_KEY)
    )
    flags = per_chunk.select(*chunk_keys).join(failing, on=TRIP_KEY, how="inner").withColumn(
        "_odometer_failed", F.lit(True)
    )
    marked = stepped.join(flags, on=chunk_keys, how="left")
    marked = _mark(marked, "monotonic_odometer", F.col("_odometer_failed"))
    return marked.drop("_odometer_failed", CHUNK, "prev_meters").unionByName(others)


def _mark_repeats(rows: DataFrame) -> DataFrame:
    alive = rows.filter(F.col("outcome").isNull())
    firsts = repeated_reading_groups(alive).select(
        BATCH_KEY, "partition", "offset", F.lit(True).alias("_first")
    )
    # A record is (batch, partition, offset): offsets restart per landed file.
    marked = rows.join(firsts, on=[BATCH_KEY, "partition", "offset"], how="left")
    return _mark(marked, "repeated_reading", F.col("_first").isNull()).drop("_first")


def apply_later_rules(rows: DataFrame) -> DataFrame:
    """Marks rows whose outcome is still null with the drop rules that follow the odometer rule."""
    rows = _mark_repeats(_mark(rows, "limit_heading", ~heading_in_range()))
    return _mark(rows, "nonnegative_time", ~nonnegative_time() | F.col("act_time").isNull())


def stage_boundary(df: DataFrame) -> DataFrame:
    """Writes a stage's rows as a Parquet table in the shared folder and reads it back.

    Each rule reads the survivors of the one before on both sides of a join;
    cutting the lineage here keeps plans linear in the number of rules and
    lets a lost executor resume from the last stage instead of the topic.
    One write job per stage (an eager checkpoint() would compute the rows
    twice: once to count them and once to save them).
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'validation-stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def validate_breadcrumbs(
    typed: DataFrame,
    profile: str = "intended",
    max_mph: float = MAX_SPEED_MPH,
    materialize_input: bool = True,
) -> DataFrame:
    """Every typed reading with outcome: 'kept' or the name of the rule that dropped it.

    materialize_input=False skips the first stage table, for input that is
    already persisted or cheap to recompute.
    """
    if profile not in ("intended", "observed"):
        raise ValueError(f"unknown profile {profile!r}")
    rows = with_batch_key(typed).withColumn("outcome", F.lit(None).cast("string"))
    if materialize_input:
        rows = stage_boundary(rows)

    if profile == "intended":
        rows = _mark(rows, "require_position", ~has_position())
    rows = _mark(rows, "limit_speed", ~below_speed_limit(max_mph) | F.col("speed").isNull())
    cached: list = []
    rows = stage_boundary(_mark_odometer(rows, cached))
    for df in cached:
        df.unpersist()

    if profile == "intended":
        rows = apply_later_rules(rows)
    else:
        d = F.col("direction")
        rows = _batch_switch(rows, "_bad_heading", F.bool_or((d < 0) | (d > MAX_HEADING)))
        strict = d.isNotNull() & (d > 0) & (d < MAX_HEADING + 1)
        rows = _mark(rows, "limit_heading", F.coalesce(F.col("_bad_heading"), F.lit(False)) & ~F.coalesce(strict, F.lit(False)))
        rows = stage_boundary(rows.drop("_bad_heading"))
        rows = stage_boundary(_mark_repeats(rows))
        t = F.col("act_time")
        rows = _batch_switch(
            rows, "_time_switch", F.bool_or(t < 0) | (F.count(t) == 0)
        )
        rows = _mark(
            rows,
            "nonnegative_time",
            F.coalesce(F.col("_time_switch"), F.lit(False)) & ~F.coalesce(t >= 0, F.lit(False)),
        )
        rows = rows.drop("_time_switch")

    return rows.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("kept")))


def outcomes(validated: DataFrame) -> DataFrame:
    return validated.select("partition", "offset", "batch_date", "outcome")


def kept(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("outcome") == "kept")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("outcome") != "kept")


def rule_report(validated: DataFrame) -> DataFrame:
    """Per batch and rule, the rows or trips violating it among the rows earlier drop rules left.

    Built from intended outcomes: a row reached rule k when it was not dropped
    before k. One aggregation per batch, then unpivoted, so batches with no
    violation still list every rule with zero.
    """
    rank = {name: i for i, name in enumerate(DROP_RULES)}
    stage = F.coalesce(
        *[F.when(F.col("outcome") == name, F.lit(i)) for name, i in rank.items()], F.lit(len(DROP_RULES))
    )
    rows = validated.withColumn("_stage", stage)
    reached_warn_trip = rows.filter(F.col("_stage") >= rank["nonnegative_time"])
    trip = (
        _trip_stats(reached_warn_trip)
        .groupBy(BATCH_KEY)
        .agg(
            F.count_if(F.col("mean_satellites") <= MIN_MEAN_SATELLITES).alias("satellite_mean"),
            F.count_if(F.col("span") > MAX_TRIP_SPAN_M).alias("trip_distance"),
            F.count_if(F.col("n_vehicles") > 1).alias("single_vehicle"),
        )
    )

    def dropped(name):
        return F.count_if(F.col("outcome") == name)

    per_batch = rows.groupBy(BATCH_KEY).agg(
        F.first("batch_date").alias("batch_date"),
        dropped("require_position").alias("require_position"),
        F.count_if((F.col("_stage") > rank["require_position"]) & speed_heading_mismatch()).alias(
            "speed_heading"
        ),
        dropped("limit_speed").alias("limit_speed"),
        F.count_distinct(F.when(F.col("outcome") == "monotonic_odometer", F.col("trip_id"))).alias(
            "monotonic_odometer"
        ),
        dropped("limit_heading").alias("limit_heading"),
        dropped("repeated_reading").alias("repeated_reading"),
        dropped("nonnegative_time").alias("nonnegative_time"),
    )
    wide = per_batch.join(trip, on=BATCH_KEY, how="left").na.fill(
        0, ["satellite_mean", "trip_distance", "single_vehicle"]
    )
    stack_args = ", ".join(
        f"'{name}', '{action}', '{unit}', cast(`{name}` as bigint)" for name, action, unit in REPORT_RULES
    )
    return wide.select(
        "batch_date",
        F.expr(f"stack({len(REPORT_RULES)}, {stack_args}) as (rule, action, unit, violations)"),
    )
