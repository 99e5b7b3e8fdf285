"""Catalog Stop table: typed DDL, enforced label length, distinct appends."""

import pytest

from busspark.sources import tables


def test_reset_and_append_stop_table(spark):
    tables.reset_stop_table(spark, "stop_table_test")
    rows = spark.createDataFrame(
        [(1, 5, "Weekday", 0), (1, 5, "Weekday", 0), (2, None, "Sunday", 1)],
        "trip_id long, route_id int, service_key string, direction int",
    )
    tables.append_distinct(rows, "stop_table_test")
    tables.append_distinct(rows, "stop_table_test")
    got = sorted(tuple(r) for r in spark.table("stop_table_test").collect())
    assert got == sorted([(1, 5, "Weekday", 0), (2, None, "Sunday", 1)] * 2, key=lambda r: (r[0], r[1] or 0))
    too_long = spark.createDataFrame([(3, 1, "Wednesday-ish", 0)], rows.schema)
    with pytest.raises(Exception):
        tables.append_distinct(too_long, "stop_table_test")
    tables.reset_stop_table(spark, "stop_table_test")
    assert spark.table("stop_table_test").count() == 0
