"""Receipts: which block seals a line, and where in its text the line stands.

Blocks carry no window, so windows and blocks meet by their text: the n-th
window of a feed with some text belongs to the n-th new block with that text.
A window whose block is not stored, or holds other lines, gives no receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blockseal.operators import feed
from blockseal.sources.ledger_store import ManifestTable

RECEIPTS = StructType([
    StructField("line_id", LongType()), StructField("feed_id", LongType()), StructField("seq_no", LongType()),
    StructField("hash", StringType()), StructField("first_char", LongType()),
])


def _digested(texts: DataFrame) -> DataFrame:
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).drop("text")


def _numbered(digested: DataFrame, order: str) -> DataFrame:
    """Adds each text's number among equal texts of the feed."""
    return digested.withColumn("nth", F.row_number().over(Window.partitionBy("feed_id", "digest").orderBy(order)))


def line_receipts(lines: DataFrame, feeds: DataFrame, blocks: DataFrame, time_col: str = "received_at") -> DataFrame:
    """A receipt for every line sealed by one of ``blocks``, the blocks made of
    ``lines`` by windows of ``time_col``. ``first_char`` counts code points."""
    # one shuffle by window serves the texts and the places of lines in them
    placed = feed.window_lines(lines, feeds, time_col).where(F.col("window_us").isNotNull())
    texts = placed.groupBy("feed_id", "window_us").agg(feed.ordered_concat([time_col, "line_id"]).alias("text"))
    windows = _numbered(_digested(texts), "window_us")
    stored = _numbered(_digested(blocks.where("seq_no > 0").select("feed_id", "seq_no", "hash", "text")).distinct(), "seq_no")
    sealed = windows.join(stored, ["feed_id", "digest", "nth"]).select("feed_id", "window_us", "seq_no", "hash")
    # only lengths are sorted and summed, not texts
    placed = placed.select("line_id", "feed_id", time_col, "window_us", F.length("value").cast("bigint").alias("chars"))
    before = Window.partitionBy("feed_id", "window_us").orderBy(time_col, "line_id").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("first_char", F.coalesce(F.sum("chars").over(before), F.lit(0).cast("bigint")))
            .join(sealed, ["feed_id", "window_us"]).select(*RECEIPTS.names))


def store_receipts(table: ManifestTable, receipts: DataFrame) -> None:
    """Add the receipts of lines that have none yet, in one commit."""
    if not table.exists():
        table.create()
    table.append_named(receipts.join(table.read().select("line_id"), "line_id", "left_anti"), "receipts")


def with_receipts(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per line; those without a receipt have NULLs."""
    once = feed.dedupe_feed_lines(lines, ["line_id", "feed_id"])
    # hashes travel as bytes, half as long as their digits; any other text as it is
    packed = F.unhex("hash")
    is_hex = F.lower(F.hex(packed)) == F.col("hash")
    short = receipts.select("line_id", "seq_no", "first_char", F.when(is_hex, packed).alias("packed"),
                            F.when(is_hex, None).otherwise(F.col("hash")).alias("plain"))
    return (once.join(short, "line_id", "left").withColumn("hash", F.coalesce(F.lower(F.hex("packed")), "plain"))
            .select(*RECEIPTS.names))
