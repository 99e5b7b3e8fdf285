"""Landed files and written tables.

Writers partition by date and overwrite only the dates being written
(dynamic partition overwrite), so rerunning a day replaces that day and
leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists


def write_by_date(
    df: DataFrame, path: str, date_col: str, fmt: str = "parquet", options: dict | None = None, dates: list | None = None
) -> None:
    """Writes `df` partitioned by `date_col`, replacing only the dates present in `df`.

    `dates` lists further dates to replace: those that `df` has no rows for end up empty. Give the dates of
    the input, so that a rerun which keeps nothing of a date leaves none of its old rows.

    Rows are grouped by date first, so that a date gets few files; a large
    date is still split over several tasks.
    """
    written = Observation()
    writer = (
        df.hint("rebalance", F.col(date_col))
        .observe(written, F.collect_set(_folder(F.col(date_col))).alias("folders"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .format(fmt)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    if dates is None:
        return
    # Dynamic overwrite cannot replace a partition with nothing: an empty file does.
    spark = df.sparkSession
    empty = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != date_col]))
    missing = {NO_DATE if date is None else date.isoformat() for date in dates} - set(written.get["folders"])
    for folder in sorted(missing):
        if path_exists(spark, f"{path}/{date_col}={folder}"):
            empty.write.mode("overwrite").format(fmt).save(f"{path}/{date_col}={folder}")


#: The folder that Spark gives rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _folder(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit(NO_DATE))


def dates_of(df: DataFrame, date_col: str) -> list:
    """The distinct dates of a table, null included: a short list, one entry for each day."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends rows, creating the table if absent."""
    df.write.mode("append").format(fmt).save(path)


def read_dated(spark: SparkSession, path: str, schema: T.StructType, date_col: str, fmt: str = "parquet") -> DataFrame:
    """Reads a table written by write_by_date with its full schema, date column included."""
    full = T.StructType([f for f in schema.fields if f.name != date_col] + [T.StructField(date_col, T.DateType())])
    return spark.read.schema(full).format(fmt).load(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines with a fixed schema."""
    return spark.read.schema(schema).json(path)


def read_html_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per HTML file: page_id from the file name, the whole text, its length."""
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("html")
    )
    return files.select(
        F.regexp_extract("file_path", r"([0-9]+)\.html$", 1).cast("bigint").alias("page_id"),
        "html",
        F.char_length("html").cast("bigint").alias("n_chars"),
    )
