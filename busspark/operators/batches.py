"""Batch keys.

A batch is one key date. Records with no readable key form a batch of their
own, so the key used for grouping and joining is the day number of the date,
with a sentinel outside the date range for null. Joins on it stay plain
equi-joins, which lets Spark reuse an existing partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_KEY = "_batch"

# No date between years 1 and 9999 has this day number.
_NO_DATE = -(2**31)


def batch_key(batch_date: Column) -> Column:
    return F.coalesce(F.unix_date(batch_date), F.lit(_NO_DATE))
