"""Speed units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MPH_PER_MPS


def fill_blank_speed(text: Column) -> Column:
    """A blank velocity means stationary; a missing member stays null."""
    return F.when(text == "", F.lit("0")).otherwise(text)


def mps_to_mph(mps: Column) -> Column:
    return mps.cast("double") * F.lit(MPH_PER_MPS)
