"""Exact deduplication by content hash, with a byte comparison inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def without_spaces(text: Column) -> Column:
    """The text less ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def content_hash(content: Column) -> Column:
    """128-bit hash of the content."""
    return F.unhex(F.md5(content))


def exact_groups(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = without_spaces,
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Group rows with equal normalised text and choose the one to keep.

    The longest original text stays, then the smallest id. Returns one row per
    input row: `id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the
    normalised text). Null text counts as empty, and all empty texts form one
    group. Null ids sort first. Of repeated rows with the same id each
    counts, and all that carry the kept id are marked kept. An empty table
    gives no rows. Other columns of `df` are ignored.

    Rows are grouped by hash alone. Only texts of hashes that occur more than
    once are then compared byte by byte; should two texts share a hash, their
    rows are grouped by the text itself.
    """
    texts = df.select(
        F.col(id_col).alias("id"),
        normalise(F.col(text_col)).alias("content"),
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("points"),
    ).withColumn("hash", hashed(F.col("content")))
    digests = texts.select(
        "id", "hash", "points", F.unhex(F.sha2("content", 256)).alias("sha")
    ).checkpoint()
    groups = (
        digests.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("size"), _first().alias("first"))
        .where("size > 1")
        .checkpoint()
    )
    suspects = texts.join(groups.select("hash"), "hash", "left_semi")
    collisions = (
        suspects.groupBy("hash", "content")
        .count()
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("texts"))
        .where("texts > 1")
        .select("hash")
        .checkpoint()
    )
    found = _marked(digests.join(groups, "hash", "left"))
    if collisions.isEmpty():
        return found
    collided = texts.join(collisions, "hash", "left_semi").withColumn(
        "sha", F.unhex(F.sha2("content", 256))
    )
    by_text = collided.groupBy("content").agg(
        F.count(F.lit(1)).alias("size"), _first().alias("first")
    )
    rest = digests.join(collisions, "hash", "left_anti").join(groups, "hash", "left")
    return _marked(rest).unionByName(_marked(collided.join(by_text, "content")))


def _first() -> Column:
    return F.min(F.struct((-F.col("points")).alias("points"), F.col("id").alias("id")))


def _marked(rows: DataFrame) -> DataFrame:
    """Rows with their group's size and first row; rows without a group stand alone."""
    alone = F.col("size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("first.id"))
    return rows.select(
        "id",
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
