"""Decoding and encoding topic messages.

A payload is accepted when it is valid UTF-8 holding exactly one JSON object
and nothing after it. Spark's JSON reader ignores text after the first value,
so validity is tested by parsing the payload inside two wrappers, an array and
an object: any trailing text, bracket or comma breaks at least one of them.
All checks are JVM-side JSON functions; no payload leaves the executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import CRUMB_FIELDS, STOP_FIELDS
from ..schemas import RAW_CRUMB, RAW_STOP
from ..sources.topics import distinct_records

# Standard JSON only: no single quotes, NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Set by the JSON reader when a payload is not one well-formed object.
CORRUPT = "_corrupt_payload"

DEAD_LETTER_COLUMNS = ["topic", "partition", "offset", "batch_date", "reason", "payload"]


def payload_text(value: Column) -> Column:
    return value.cast("string")


def parse_payload(value: Column, schema: T.StructType) -> Column:
    """One strict parse of the payload into `schema` plus the corrupt-payload marker."""
    with_marker = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {**STRICT_JSON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    return F.from_json(payload_text(value), with_marker, options)


def _nothing_after(text: Column) -> Column:
    """No trailing text after the first JSON value: the value parses inside both an
    array and an object wrapper (a stray bracket or comma breaks at least one).
    An object whose only closing brace is its last character needs no such test."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    ends_once = text.startswith("{") & (F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1)
    return F.when(ends_once, True).otherwise(F.coalesce((in_array == 1) & in_object.isNotNull(), F.lit(False)))


def _single_strict_value(text: Column) -> Column:
    """Strictly valid JSON of any kind with nothing after it (used only for rejected payloads)."""
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce(
        in_array.isNotNull() & (F.size(in_array) == 1) & _nothing_after(text), F.lit(False)
    )


def payload_problem(value: Column, parsed: Column) -> Column:
    """Why a payload is not one JSON object, or null when it is.

    null_value, not_utf8, not_json (malformed, empty, trailing text) or
    not_object (valid JSON of another kind). `parsed` is parse_payload(value).
    Conditions are evaluated in order, so the costlier checks only run for the
    few payloads that fail the strict parse.
    """
    text = payload_text(value)
    corrupt = parsed.getField(CORRUPT).isNotNull()
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~corrupt & _nothing_after(text), F.lit(None).cast("string"))
        .when(~corrupt, F.lit("not_json"))
        .when(_single_strict_value(text), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def batch_date(key: Column) -> Column:
    """The message key read as an ISO date; null when absent or not a date."""
    return F.try_to_date(key.cast("string"), "yyyy-MM-dd")


def classify(messages: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Distinct records with batch date, parsed payload (`_json`) and problem (null when good)."""
    return classify_each(distinct_records(messages), schema)


def classify_each(messages: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """As classify, but a record read twice stays twice; needs no state on a stream."""
    parsed = parse_payload(F.col("value"), schema or T.StructType([]))
    records = messages.select(
        "topic",
        "partition",
        "offset",
        batch_date(F.col("key")).alias("batch_date"),
        F.col("timestamp").alias("sent_at"),
        "value",
        parsed.alias("_json"),
    )
    return records.withColumn("reason", payload_problem(F.col("value"), F.col("_json")))


#: A number outside quotes, after any run of strings and other text.
BARE_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-]++)*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def quoted_numbers(payload: Column) -> Column:
    """A JSON payload with each number as a string, so that a reader keeps its exact text."""
    return F.regexp_replace(payload, F.lit(BARE_NUMBER), F.lit('$1"$2"'))


def with_members(classified: DataFrame, schema: T.StructType, fields: list[str]) -> DataFrame:
    """Every record with its members as text; rejected ones have a reason and their payload instead.

    Payloads that hold a bare number are parsed again with their numbers
    quoted; the JSON reader would write 164.50 as 164.5. Reason and members pass through a
    generator (inline of a one-element array): predicates on them are then never
    pushed below it, so later filters cannot copy the JSON parse
    into their conditions once per reference.
    """
    text = payload_text(F.col("value"))
    exact = F.when(text.rlike(r"[:\[,]\s*-?[0-9]"), parse_payload(quoted_numbers(text), schema)).otherwise(F.col("_json"))
    good = F.col("reason").isNull()
    place = ["topic", "partition", "offset", "batch_date", "sent_at"]
    known = classified.select(
        *place, "reason", F.when(~good, F.col("value")).alias("payload"), F.when(good, exact).alias("_members")
    )
    return known.select(*place, F.inline(F.array(F.struct("reason", "payload", "_members")))).select(
        *place, "reason", "payload", *[F.col(f"_members.{name}").alias(name) for name in fields]
    )


def decode_records(classified: DataFrame, schema: T.StructType, fields: list[str]) -> DataFrame:
    """Good records with their members as text."""
    return with_members(classified, schema, fields).filter(F.col("reason").isNull()).drop("reason", "payload")


def decode_breadcrumbs(messages: DataFrame) -> DataFrame:
    """One row per good record: the fourteen reading members as text.

    Numbers keep their JSON text, null or missing members are null, other
    members are ignored.
    """
    return decode_records(classify(messages, RAW_CRUMB), RAW_CRUMB, CRUMB_FIELDS)


def decode_stop_events(messages: DataFrame) -> DataFrame:
    """One row per good record: trip_id, route_num, direction, service_key as text."""
    return decode_records(classify(messages, RAW_STOP), RAW_STOP, STOP_FIELDS)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Records whose payload is not one JSON object, with the reason and raw bytes."""
    return (
        classify(messages)
        .filter(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "batch_date", "reason", F.col("value").alias("payload"))
    )


def encode_crumb_messages(decoded: DataFrame) -> DataFrame:
    """Decoded readings back into messages keyed by the ISO batch date."""
    value = F.to_json(
        F.struct(*[F.col(f).cast("string").alias(f) for f in CRUMB_FIELDS]),
        {"ignoreNullFields": "false"},
    )
    return decoded.select(
        "partition",
        "offset",
        F.date_format("batch_date", "yyyy-MM-dd").alias("key"),
        value.alias("value"),
    )


def stop_record_json() -> Column:
    """JSON of one stop record: numbers as JSON integers, code as a string."""
    return F.to_json(
        F.struct(
            F.col("trip_id").cast("bigint").alias("trip_id"),
            F.col("route_num").cast("bigint").alias("route_num"),
            F.col("direction").cast("bigint").alias("direction"),
            F.col("service_key").cast("string").alias("service_key"),
        ),
        {"ignoreNullFields": "false"},
    )
