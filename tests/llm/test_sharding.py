from collections import Counter

import pytest
from pyspark.sql import functions as F

from busspark.llm.sharding import permuted, radices, shard_rows
from tests.llm.rows import ODD, documents


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 100, 1009])
def test_places_are_a_permutation_that_can_be_undone(spark, rows):
    place = permuted(F.col("id"), rows, seed=5)
    found = (
        spark.range(rows)
        .select("id", place.alias("place"))
        .select("id", "place", permuted(F.col("place"), rows, 5, back=True).alias("undone"))
        .collect()
    )
    assert sorted(r.place for r in found) == list(range(rows))
    assert all(r.undone == r.id for r in found)


def test_radices_cover_the_rows_closely():
    for rows in (1, 10, 10**6 + 3, 10**11 + 7):
        a, b = radices(rows)
        assert rows <= a * b <= rows + max(2, rows**0.5 / 100)


def test_shards_are_level_gapless_and_independent_of_partitioning(spark):
    df = documents(spark, [f"text {i}" for i in range(103)] + ODD).select("doc_id", "text")
    first = shard_rows(df, ["doc_id", "text"], 10, seed=1).collect()
    again = shard_rows(df.repartition(7), ["doc_id", "text"], 10, seed=1).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in first} == {(r.doc_id, r.shard, r.slot) for r in again}
    counts = Counter(r.shard for r in first)
    assert len(first) == 113 and max(counts.values()) - min(counts.values()) <= 1
    assert all({r.slot for r in first if r.shard == s} == set(range(n)) for s, n in counts.items())
    assert [r.doc_id for r in sorted(first, key=lambda r: (r.slot, r.shard))] != sorted(r.doc_id for r in first)


def test_null_keys_repeated_rows_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, "a")] * 3 + [(1, None)] * 2, "doc_id long, text string")
    found = shard_rows(df, ["doc_id", "text"], 2).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert shard_rows(df.limit(0), ["doc_id"], 2).count() == 0
