"""Order-dependent steps within a group, split so no group lands in one task.

A trip's readings must be compared in arrival order, but one trip number can
hold a large share of a day's feed. Rows are therefore cut into chunks of one
group and one slice of send time. Each chunk is ordered on its own; the last
reading of a chunk is then compared with the first of the next through a
per-chunk summary, which is small (one row per occupied time slice).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ["sent_at", "partition", "offset"]

# Width of one arrival chunk, in microseconds of send time.
CHUNK_MICROS = 1_000_000


def arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


CHUNK = "_chunk"


def with_previous(
    rows: DataFrame,
    group: list[str],
    value: str,
    chunk_micros: int = CHUNK_MICROS,
    keep_chunk: bool = False,
    cache: list | None = None,
) -> DataFrame:
    """Adds prev_<value>: the value of the row just before in the group's arrival order.

    Exact: inside a chunk a window supplies the predecessor; the first row of a
    chunk takes the last value of the group's previous occupied chunk. The
    result stays hash-partitioned by (group, chunk); keep_chunk keeps the
    chunk column so later joins on those keys need no further shuffle.

    The windowed rows are persisted (memory, then disk): the chunk summary and
    the boundary join read them with their partitioning, so the rows are
    shuffled once. Pass `cache` to collect the persisted frame for release
    once the result is materialised; a lost block is recomputed from lineage.
    """
    chunk = F.floor(F.unix_micros(F.col("sent_at")) / F.lit(chunk_micros)).alias("_chunk")
    keyed = rows.withColumn("_chunk", chunk)
    chunk_keys = [*group, "_chunk"]
    in_chunk = Window.partitionBy(*chunk_keys).orderBy(*ARRIVAL)
    keyed = keyed.withColumn("_prev_in_chunk", F.lag(value).over(in_chunk)).withColumn(
        "_first_in_chunk", F.row_number().over(in_chunk) == 1
    )
    if cache is not None:
        keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
        cache.append(keyed)
    summary = keyed.groupBy(*chunk_keys).agg(F.max_by(F.col(value), arrival_key()).alias("_last"))
    chunk_order = Window.partitionBy(*group).orderBy("_chunk")
    boundary = summary.select(
        *chunk_keys, F.lag("_last").over(chunk_order).alias("_prev_chunk_last")
    )
    joined = keyed.join(boundary, on=chunk_keys, how="left")
    prev = F.when(F.col("_first_in_chunk"), F.col("_prev_chunk_last")).otherwise(F.col("_prev_in_chunk"))
    out = joined.withColumn(f"prev_{value}", prev).drop("_prev_in_chunk", "_first_in_chunk", "_prev_chunk_last")
    return out if keep_chunk else out.drop(CHUNK)
