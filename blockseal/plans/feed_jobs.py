"""Jobs over landed feed lines and corpus files.

Same calling convention as ``ledger_jobs``: (session, tables folder) in, a
DataFrame out; table-producing jobs write under a fresh folder in the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockseal.operators import corpus, feed
from blockseal.session import fresh_work_dir
from blockseal.sources import tables


def _lines(spark, tables_dir):
    return tables.feed_lines(spark, tables_dir)


def validate_feed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split landed lines into a clean table (one row per line_id) and a
    quarantine table (rejected lines with their reason). Lines are
    classified once and written once, partitioned by status: the folders
    ``status=clean`` and ``status=quarantine`` are the two tables."""
    out = out_dir or fresh_work_dir(spark, "validated-lines")
    classified = feed.classify_feed_lines(_lines(spark, tables_dir), tables.feeds(spark, tables_dir))
    staged = classified.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    staged.write.partitionBy("status").parquet(out)
    return (spark.read.schema(staged.schema).parquet(out).where(F.col("status") == "quarantine")
            .select("line_id", "feed_id", "reason"))


def dedupe_feed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the landed lines with one row per line_id."""
    out = out_dir or fresh_work_dir(spark, "deduped-lines")
    feed.dedupe_feed_lines(_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def feed_window_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_window_payloads(_lines(spark, tables_dir), tables.feeds(spark, tables_dir))


def event_window_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.event_window_payloads(_lines(spark, tables_dir), tables.feeds(spark, tables_dir))


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.payload_size_stats(_lines(spark, tables_dir), tables.feeds(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str, allowance_s: int = 10) -> DataFrame:
    return feed.late_line_report(_lines(spark, tables_dir), allowance_s)


def feed_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_throughput(_lines(spark, tables_dir))


def sender_delivery_report(spark: SparkSession, tables_dir: str, allowance_s: int = 10) -> DataFrame:
    return feed.sender_delivery_report(_lines(spark, tables_dir), allowance_s)


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.redelivery_report(_lines(spark, tables_dir))


def parse_transaction_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.parse_transaction_tag(_lines(spark, tables_dir))


def unknown_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.unknown_transactions(_lines(spark, tables_dir), tables.feeds(spark, tables_dir),
                                     tables.corpus_lines(spark, tables_dir))


def missing_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.missing_transactions(_lines(spark, tables_dir), tables.feeds(spark, tables_dir),
                                     tables.corpus_lines(spark, tables_dir))


def feed_active_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_active_seconds(_lines(spark, tables_dir))


def approx_distinct_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.approx_distinct_transactions(_lines(spark, tables_dir))


def replay_corpus_feed(spark: SparkSession, tables_dir: str, passes: int = 2) -> DataFrame:
    return corpus.replay_corpus_feed(tables.corpus_lines(spark, tables_dir), passes)


def corpus_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_line_stats(tables.corpus_lines(spark, tables_dir))
