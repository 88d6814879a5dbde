"""Jobs over a folder of tables: each applies one operator to a whole table
and returns the result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockseal.llm import (
    decontamination, language_id, line_dedup, packing, quality_rules, repeated_passages, similarity_join, token_files,
    toxicity)
from blockseal.session import fresh_work_dir

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan of 2,048-token training sequences over all documents."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back and list
    each document's place, size and checksum."""
    folder = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), tokenizer_file(), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    rows = quality_rules.ledger(documents(spark, tables_dir))
    return rows.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.LENGTH_AND_REPETITION)).alias("base_failed"),
        quality_rules.passes(quality_rules.ALL_RULES).alias("kept"), "failed")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the place."""
    return decontamination.benchmark_overlaps(
        documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def _fold(parts: int):
    """Remainder of the checksum of doc_id as text, which sets rows aside."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out."""
    docs = documents(spark, tables_dir)
    return language_id.identify_languages(docs, _fold(5) != 0).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter are held out."""
    docs = documents(spark, tables_dir)
    lexicon = toxicity.learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), _fold(4) != 2)
    return toxicity.score_texts(docs, lexicon).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted", "clauses")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles."""
    return similarity_join.near_duplicate_components(documents(spark, tables_dir)).select(
        "doc_id", "n_shingles", "component_id", "class_id")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of 200 bytes that occur elsewhere leaves of
    every document."""
    return repeated_passages.cut_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")


def common_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing lines found in ten or more documents leaves of every
    document."""
    rows = line_dedup.drop_common_lines(documents(spark, tables_dir))
    return rows.select("doc.doc_id", "n_lines", F.size("dropped").cast("long").alias("n_dropped"),
                       F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
