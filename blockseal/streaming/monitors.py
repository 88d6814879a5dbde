"""Continuous monitors over the landed feed and the ledger.

* ``start_line_counts``: distinct lines, NULL values and latest arrival per
  feed, kept current as micro-batches arrive. Deduplication on line_id is
  keyed streaming state, so a redelivered record counts once even when its
  copy lands in a later micro-batch; the per-feed result is rewritten each
  batch (complete mode: one small row per feed).
* ``start_late_line_alerts``: one alert per line that arrived more than L
  seconds after it was sent. Only late lines enter the deduplication state,
  and the file sink with its checkpoint writes each alert exactly once
  across restarts.
* ``start_chain_audit``: audits ledger rows as they are appended. A row whose
  predecessor is missing waits for it in keyed streaming state and is reported
  again when it arrives, so no batch reads earlier rows.
  ``current_chain_audit`` gives the current result of every row.
* ``start_feed_silences``: when each feed fell silent for longer than its
  batch interval, silences that still last included (``feed_silences``).

Line counts and silences are kept in manifest tables (``sources/ledger_store.py``): every
attempt writes a fresh folder and one rename commits it, so a retried batch
replaces its own output and nothing is overwritten in place.
"""

from __future__ import annotations

import json
import sys
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from blockseal.functions.columns import GENESIS_PREVIOUS_HASH, epoch_micros
from blockseal.operators import audit
from blockseal.schemas import LEDGER
from blockseal.sources.ledger_store import ManifestTable


LINE_COUNTS = StructType([
    StructField("feed_id", LongType()), StructField("lines", LongType()),
    StructField("null_values", LongType()), StructField("last_received_at", TimestampType()),
])

LATE_ALERTS = StructType([
    StructField("line_id", LongType()), StructField("feed_id", LongType()), StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()), StructField("delay_us", LongType()),
])


def _table(spark: SparkSession, root: str, schema: StructType) -> ManifestTable:
    table = ManifestTable(spark, root, schema)
    if not table.exists():
        table.create()
    return table


def start_line_counts(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Exact counts: deduplication keeps every line_id seen in the state
    store (use the RocksDB state store provider for large feeds)."""
    counts = (lines.dropDuplicates(["line_id"])
              .groupBy("feed_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                   F.max("received_at").alias("last_received_at")))
    table = _table(lines.sparkSession, out_dir, LINE_COUNTS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def read_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result table as of the last committed micro-batch."""
    return ManifestTable(spark, out_dir, LINE_COUNTS).read_latest_batch()


def start_late_line_alerts(lines: DataFrame, out_dir: str, checkpoint: str, allowance_s: int = 60,
                           trigger: dict | None = None):
    delay = epoch_micros("received_at") - epoch_micros("ts")
    alerts = (lines.withColumn("delay_us", delay)
              .where(F.col("delay_us") > F.lit(allowance_s * 1_000_000))
              .dropDuplicates(["line_id"])
              .select("line_id", "feed_id", "ts", "received_at", "delay_us"))
    return (alerts.writeStream.format("parquet").outputMode("append")
            .option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def read_late_line_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LATE_ALERTS).parquet(out_dir)


BLOCK_CHECKS = "feed_id bigint, seq_no bigint, nonce bigint, hash string, hash_ok boolean, difficulty_ok boolean"
AUDIT_CHANGES = "block string, link_ok boolean, copies bigint"


def _follow_links(key, batches, state):
    """Results of the blocks that name one predecessor. The state holds whether
    that predecessor is stored and, until it is, the blocks waiting for it."""
    import pandas as pd

    _, seq_no, previous_hash = key
    stored, waiting = state.get if state.exists else (seq_no == 0 and previous_hash == GENESIS_PREVIOUS_HASH, "{}")
    waiting, new = json.loads(waiting), Counter()
    for batch in batches:
        stored = stored or bool(batch["block"].isna().any())
        new.update(batch["block"].dropna())
    changes = [(block, stored, n) for block, n in new.items()]
    if stored:
        for block, n in waiting.items():
            changes += [(block, False, -n), (block, True, n)]
        waiting = {}
    else:
        waiting = dict(Counter(waiting) + new)
    state.update((stored, json.dumps(waiting)))
    yield pd.DataFrame(changes, columns=["block", "link_ok", "copies"])


def start_chain_audit(ledger_rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Audit appended ledger rows into the Parquet table at ``out_dir``, a log
    of changes: ``copies`` says how many rows with a result came or went."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    checked = audit.with_soundness(ledger_rows.where(F.col("hash").isNotNull()))
    block = F.to_json(F.struct("feed_id", "seq_no", "nonce", "hash", "hash_ok", "difficulty_ok"))
    # a row asks for its predecessor and is one for the rows after it
    asks = F.struct("seq_no", "previous_hash", block.alias("block"))
    offers = F.struct((F.col("seq_no") + 1).alias("seq_no"), F.col("hash").alias("previous_hash"), F.lit(None).cast("string").alias("block"))
    changes = (checked.select("feed_id", F.explode(F.array(asks, offers)).alias("m")).select("feed_id", "m.*")
               .groupBy("feed_id", "seq_no", "previous_hash")
               .applyInPandasWithState(_follow_links, AUDIT_CHANGES, "stored boolean, waiting string", "append", GroupStateTimeout.NoTimeout))
    return (changes.writeStream.format("parquet").outputMode("append")
            .option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def current_chain_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest result of every audited row; equal rows stay repeated."""
    current = (spark.read.schema(AUDIT_CHANGES).parquet(out_dir).groupBy("block", "link_ok")
               .agg(F.sum("copies").alias("copies")).where("copies > 0"))
    return (current.select(F.from_json("block", BLOCK_CHECKS).alias("b"), "link_ok", F.explode(F.sequence(F.lit(1), "copies")))
            .select("b.*", "link_ok", (F.col("b.hash_ok") & F.col("b.difficulty_ok") & F.col("link_ok")).alias("valid")))


SPANS = StructType([StructField("feed_id", LongType()), StructField("first_us", LongType()), StructField("last_us", LongType())])


def _active_spans(pieces: DataFrame, feeds: DataFrame) -> DataFrame:
    """``pieces`` (see ``SPANS``) of each feed joined wherever no more than the
    feed's interval lies between them; those of unknown feeds become one."""
    gap = F.col("interval_s").cast("bigint") * 1_000_000
    # arrivals within one interval of the clock hold no silence, so a busy feed
    # brings one row an interval to the ordered pass
    slot = F.when(F.col("first_us") == F.col("last_us"), F.floor(F.col("first_us") / gap))
    known = pieces.join(feeds.select("feed_id", "interval_s"), "feed_id", "left").withColumn(
        "feed_id", F.when(F.col("interval_s").isNotNull(), F.col("feed_id")))
    merged = (known.groupBy("feed_id", "interval_s", slot.alias("slot"), F.when(slot.isNull() & gap.isNotNull(), F.col("first_us")).alias("own"))
              .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")))
    by_feed = Window.partitionBy("feed_id").orderBy("first_us", "last_us")
    reached = F.max("last_us").over(by_feed.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_us") - reached > gap, F.lit(False)).cast("int")
    return (merged.withColumn("begins", begins).withColumn("span", F.sum("begins").over(by_feed))
            .groupBy("feed_id", "span").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")).drop("span"))


def start_feed_silences(lines: DataFrame, feeds: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep, in the table at ``out_dir``, the spans in which each feed sent
    without a pause longer than its interval. Lines may come in any order."""
    spark = lines.sparkSession
    table = _table(spark, out_dir, SPANS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = table.latest_batch_entry(batch_id)
        at = F.unix_micros("received_at")
        pieces = batch.select("feed_id", at.alias("first_us"), at.alias("last_us")).where("first_us is not null")
        if last:
            pieces = pieces.unionByName(table.read_folder(last["name"]))
        table.append(_active_spans(pieces, feeds), batch_id)

    return (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def feed_silences(spark: SparkSession, feeds: DataFrame, out_dir: str) -> DataFrame:
    """Silences longer than the feed's interval, as of the last micro-batch.
    ``silent_until`` is NULL while one lasts, measured at the latest arrival
    of any feed."""
    spans = ManifestTable(spark, out_dir, SPANS).read_latest_batch()
    newest = spans.agg(F.max("last_us").alias("newest_us"))
    until = F.lead("first_us").over(Window.partitionBy("feed_id").orderBy("first_us"))
    silent = F.col("until_us").isNotNull() | (F.col("newest_us") - F.col("last_us") > F.col("interval_s").cast("bigint") * 1_000_000)
    return (spans.withColumn("until_us", until).join(feeds.select("feed_id", "interval_s"), "feed_id").join(F.broadcast(newest))
            .where(silent).select("feed_id", F.timestamp_micros("last_us").alias("silent_from"), F.timestamp_micros("until_us").alias("silent_until")))


def read_ledger_stream(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LEDGER)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


STREAM_FEED_LINE_COUNTS_SQL = """
SELECT feed_id, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS null_values,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM feed_lines) GROUP BY feed_id
"""

STREAM_LATE_LINE_ALERTS_SQL = """
SELECT DISTINCT line_id, feed_id, ts, received_at, epoch_us(received_at) - epoch_us(ts) AS delay_us
FROM feed_lines WHERE epoch_us(received_at) - epoch_us(ts) > 60000000
"""

STREAM_FEED_SILENCES_SQL = """
SELECT feed_id, received_at AS silent_from, next_at AS silent_until
FROM (SELECT feed_id, received_at, lead(received_at) OVER (PARTITION BY feed_id ORDER BY received_at) AS next_at,
             max(received_at) OVER () AS newest
      FROM feed_lines) JOIN feeds USING (feed_id)
WHERE epoch_us(coalesce(next_at, newest)) - epoch_us(received_at) > interval_s::BIGINT * 1000000
"""
