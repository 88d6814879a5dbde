"""Plain UTF-8 text files as ordered lines.

A corpus file is read line by line, blank lines kept, and each line gets its
0-based position in its file. Lines are split on "\\n" only, so a trailing
"\\r" stays part of the line (stripping removes it later, as for any other
white space). Spark's line reader drops a leading byte-order mark.

Order within a file is recovered from the scan: the start offset of each
row's split, and an id that rises within a split. Lines are counted per split,
and the running sum of these counts says where each split's numbers begin, so
the lines of one large file are numbered by as many tasks as read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockseal.schemas import FEED_LINES


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_path, line_no, value) for every line of the given files."""
    raw = spark.read.option("lineSep", "\n").text(paths)
    scanned = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_id"),
        "value")
    split = ["file_path", "block_start"]
    counts = scanned.groupBy(*split).agg(F.min("scan_id").alias("first_id"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*split, (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first_id")).alias("shift"))
    return scanned.join(starts, split).select("file_path", (F.col("scan_id") + F.col("shift")).alias("line_no"), "value")


def corpus_from_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """A corpus_lines table from text files: corpus_id is the file's
    position in ``paths`` (1-based)."""
    ids = spark.createDataFrame([(p, i + 1) for i, p in enumerate(paths)], "path string, corpus_id bigint")
    lines = read_text_lines(spark, paths)
    norm = F.regexp_replace("file_path", "^file:(//)?", "")
    ids = ids.withColumn("path", F.regexp_replace("path", "^file:(//)?", ""))
    return (lines.join(F.broadcast(ids), norm == ids.path)
            .select("corpus_id", "line_no", "value"))


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited transactions arriving as text files: one row per
    line with its arrival time as ``received_at`` (processing time), in the
    shape of the feed_lines table. Text carries no record or feed id, so
    attach feed_id and a unique line_id before sealing: the sealing stream
    deduplicates on line_id."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("bigint").alias("feed_id"),
        F.lit(None).cast("string").alias("sender"), F.lit(None).cast("timestamp").alias("ts"),
        F.current_timestamp().alias("received_at"), "value").select(*[f.name for f in FEED_LINES.fields])


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited transactions from a TCP text feed, in the shape of
    the feed_lines table with the arrival time as ``received_at`` (attach
    feed_id and line_id before sealing, as for text files). The socket
    source keeps no offsets, so it cannot be replayed after a
    failure; landed files (``read_text_stream``) or a log-based source are
    the choice when blocks must survive restarts."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("bigint").alias("feed_id"),
        F.lit(None).cast("string").alias("sender"), F.lit(None).cast("timestamp").alias("ts"),
        F.current_timestamp().alias("received_at"), "value").select(*[f.name for f in FEED_LINES.fields])
