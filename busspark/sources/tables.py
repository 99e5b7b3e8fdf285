"""Stored tables in a catalog or a relational database, and topic sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOP_TABLE_COLUMNS = "trip_id BIGINT, route_id INT, service_key VARCHAR(10), direction INT"


def reset_stop_table(spark: SparkSession, name: str) -> DataFrame:
    """Drops and recreates the empty typed Stop table as a managed catalog table.

    Dropping a managed table removes its data, so the new table starts empty.
    The service label is VARCHAR(10), which Spark enforces on write.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({STOP_TABLE_COLUMNS}) USING parquet")
    return spark.table(name)


def rebuild_stop_table(rows: DataFrame, name: str) -> DataFrame:
    """The Stop table dropped, created again and loaded with the distinct given rows as one batch.

    A service label of more than ten characters fails the load.
    """
    table = reset_stop_table(rows.sparkSession, name)
    append_distinct(rows.select(*table.columns), name)
    return rows.sparkSession.table(name)


def append_distinct(df: DataFrame, name: str) -> None:
    """Appends a batch's distinct rows to a catalog table (rows already stored are not checked)."""
    df.distinct().write.insertInto(name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """Scans a database table; the caller supplies connection options."""
    return spark.read.jdbc(url, table, properties=properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Appends distinct rows to a database table, creating it if absent.

    JDBC appends are at least once; follow them with the latest-row jobs.
    """
    df.distinct().write.mode("append").jdbc(url, table, properties=properties)


def publish(messages: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None) -> None:
    """Sends one message per row (columns key and value) to a Kafka topic.

    Needs the spark-sql-kafka connector on the classpath.
    """
    writer = (
        messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
