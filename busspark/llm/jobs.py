"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busspark.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language,
    piece_sampling,
    pseudo_likelihood,
    repeated_text,
    sharding,
    token_counts,
    toxicity,
    whitening,
)
from busspark.session import read_table

SHARDS = 40
TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold, 0 to parts - 1, fixed by its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shard_rows(sized, sized.columns, SHARDS).select(
        *sized.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(3) == 1
    model = language.train_language_model(documents.where(~held_out))
    found = language.identify_languages(documents, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 2,048-token window."""
    counted = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")
    )
    return counted.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents equal but for white space, and which of each group stays."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with checksums of the text before and after."""
    return coded_pieces(read_table(spark, tables_dir, "documents"))


def coded_pieces(documents: DataFrame) -> DataFrame:
    """Documents encoded and decoded again: the pieces, and checksums of the original and the decoded text."""
    model = tokenizer_file("piece_bpe_32k.model")
    original = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    rows = documents.select(F.struct("doc_id", original).alias("id"), "text")
    decoded = piece_sampling.decode_rows(piece_sampling.sample_pieces(rows, model, "id"), model)
    return decoded.select(
        "id.doc_id",
        "pieces",
        F.size("pieces").alias("n_pieces"),
        "id.text_crc32",
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"),
    )


def toxicity_model(documents: DataFrame, spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A model learned from all labelled ones among the given documents."""
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.train_toxicity(toxicity.labelled_texts(documents, labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(5) == 0
    model = toxicity_model(documents.where(~held_out), spark, tables_dir)
    found = toxicity.score_toxicity(documents, model).withColumnRenamed("id", "doc_id")
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, verbatim or lightly edited."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_passages(documents, benchmark).withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def shingle_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    found = jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model trained on all of them."""
    documents = read_table(spark, tables_dir, "documents")
    model = pseudo_likelihood.train_masked_model(documents)
    return pseudo_likelihood.score_documents(documents, model).withColumnRenamed("id", "doc_id")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occur earlier."""
    found = repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.drop("kept").withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
