"""Service codes, day labels and the three-value service type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import SERVICE_LABELS


def decode_service_key(code: Column) -> Column:
    """W is Weekday, S is Saturday, and anything else (null included) is Sunday."""
    return (
        F.when(code == "W", F.lit("Weekday"))
        .when(code == "S", F.lit("Saturday"))
        .otherwise(F.lit("Sunday"))
    )


def service_type_rank(label: Column) -> Column:
    """1-based position of a label in the service type (Weekday 1 .. Sunday 3), else null."""
    pos = F.array_position(F.array(*[F.lit(x) for x in SERVICE_LABELS]), label)
    return F.when(pos > 0, pos)


def as_service_type(label: Column) -> Column:
    """Cast to the service type: null or one of the three labels, otherwise fail the job."""
    allowed = label.isNull() | label.isin(*SERVICE_LABELS)
    return F.when(allowed, label).otherwise(
        F.raise_error(F.concat(F.lit("invalid input value for service_type: "), label))
    )
