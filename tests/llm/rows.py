"""Small document tables made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, first: int = 0) -> DataFrame:
    """One row per text (or per (id, text) pair), with the other columns null."""
    rows = [text if isinstance(text, tuple) else (first + i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame([(i, text, None, None, None) for i, text in rows], SCHEMA)


#: Odd texts every operator must take.
ODD = [None, "", " \t\n", "a", "é😀", "x" * 50_000, "same text twice", "same text twice", "\x00\x1c▁ ", "12 34"]
