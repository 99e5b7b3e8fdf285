"""Prepare a document corpus for training: filter, deduplicate, decontaminate and tokenise.

Each stage takes the documents its predecessor kept. All but the last return
rows with the columns of `documents`; the last returns token ids
and checksums of the text before encoding and after decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busspark.llm import decontamination, exact_dedup, jaccard_join, jobs, toxicity
from busspark.session import new_run_dir, read_table

ROW = "_corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a row number that a scan of the same files repeats.

    Operators get it together with the id, so that rows with equal or null ids stay apart.
    """
    row = docs.withColumn(ROW, F.monotonically_increasing_id())
    return row.withColumn("_corpus_id", F.struct("doc_id", ROW))


def kept(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The documents whose row number is (`left_semi`) or is not (`left_anti`) among the rows'."""
    numbers = rows.select(F.col(f"id.{ROW}").alias(ROW)).distinct()
    return docs.join(numbers, ROW, how).drop(ROW, "_corpus_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    docs = numbered(docs)
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(docs, spark, tables_dir), "_corpus_id")
    return kept(docs, scored.where("score >= 0.5"), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    docs = numbered(docs)
    return kept(docs, exact_dedup.exact_groups(docs, "_corpus_id").where("kept"), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by shared five-word shingles."""
    docs = numbered(docs)
    return kept(docs, jaccard_join.near_duplicates(docs, "_corpus_id").where("kept"), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    docs = numbered(docs)
    benchmark = read_table(spark, tables_dir, "benchmark")
    return kept(docs, decontamination.find_passages(docs, benchmark, "_corpus_id"), "left_anti")


def code_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document as token ids, decoded again to compare checksums."""
    return jobs.coded_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("piece_coding", code_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`, each written to the shared folder and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
