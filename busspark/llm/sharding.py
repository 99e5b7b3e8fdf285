"""Reproducible shuffle of a table into shards whose places can be computed.

Every row gets a global number from 0 to n - 1. A keyed permutation of those
numbers (an alternating Feistel network with cycle walking) gives its place in
the shuffled order; shard and slot follow by division. Nothing is sorted
globally, and the row held by any shard and slot can be computed backwards.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6


def radices(rows: int) -> tuple[int, int]:
    """Two factors near the root of `rows` whose product exceeds it by as little as found."""
    root = isqrt(max(rows, 1) - 1) + 1
    return min(
        ((a, -(-max(rows, 1) // a)) for a in range(root, root + 1000)),
        key=lambda pair: pair[0] * pair[1],
    )


def _scramble(number: Column, a: int, b: int, seed: int, back: bool = False) -> Column:
    """One pass of the Feistel network over 0 .. a * b - 1, or its inverse."""
    halves = [F.pmod(number, F.lit(a)), F.call_function("div", number, F.lit(a))]
    sizes = (a, b)
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        side = step % 2
        key = F.pmod(F.xxhash64(halves[1 - side], F.lit(seed), F.lit(step)), F.lit(sizes[side]))
        moved = halves[side] - key if back else halves[side] + key
        halves[side] = F.pmod(moved, F.lit(sizes[side]))
    return halves[0] + halves[1] * F.lit(a)


def permuted(number: Column, rows: int, seed: int, back: bool = False) -> Column:
    """Place of a row number in the shuffled order of `rows` rows; `back` inverts it.

    The network permutes slightly more numbers than there are rows. A number
    that leaves the range walks on until it is back; it can meet each of the
    surplus numbers once at most, which bounds the walk.
    """
    a, b = radices(rows)
    first = _scramble(number, a, b, seed, back)
    surplus = a * b - rows
    if surplus <= 0:
        return first
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(surplus)),
        first,
        lambda place, _: F.when(place < rows, place).otherwise(_scramble(place, a, b, seed, back)),
    )
    return F.when(first < rows, first).otherwise(walked)


def numbered(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The key columns with a gapless global `row_number` from 0, fixed by the keys' values.

    Rows are counted per hash bucket (about the root of the row count of
    them), and a row's number is its bucket's start plus its rank there, so
    only bucket counts ever meet in one task.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(max(1, isqrt(rows))))
    rows_in = df.select(*keys, bucket.alias("_bucket"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows_in.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    return (
        rows_in.withColumn("_rank", rank)
        .join(starts, "_bucket")
        .select(*keys, (F.col("_start") + F.col("_rank") - 1).alias("row_number"))
    )


def shard_rows(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into `shards` shards whose row counts differ by one at most.

    Returns the key columns with `row_number`, `shard` and `slot` (gapless from
    0 in each shard). The same keys, shard count and seed give the same result
    in any run and partitioning. Null keys are ordinary values; rows equal in
    all keys are interchangeable; an empty table gives no rows. Other columns
    of `df` are ignored, so their names cannot clash.
    """
    rows = df.count()
    place = permuted(F.col("row_number"), rows, seed)
    return (
        numbered(df, keys, rows)
        .withColumn("_place", place)
        .select(
            *keys,
            "row_number",
            F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
            F.call_function("div", F.col("_place"), F.lit(shards)).alias("slot"),
        )
    )
