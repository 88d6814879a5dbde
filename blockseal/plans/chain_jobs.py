"""Jobs that mine blocks and write them to a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from blockseal.operators import audit, chain, feed, legacy, mining
from blockseal.plans.ledger_jobs import open_ledger
from blockseal.schemas import LEDGER, LEDGER_COLUMNS
from blockseal.session import FOLD_BATCH_CONF, checkpointed, conf_override, fresh_work_dir
from blockseal.sources import tables
from blockseal.sources.ledger_store import LedgerStore, ManifestTable
from blockseal.streaming import ledger_stream


def store_genesis(store: LedgerStore, feeds: DataFrame, **search_kwargs) -> DataFrame:
    """Mine genesis for every feed and store it for the feeds that have no
    stored block yet. Returns the genesis of every feed."""
    genesis = checkpointed(mining.mine_genesis(feeds, **search_kwargs))
    missing = genesis.join(store.read().select("feed_id").distinct(), "feed_id", "left_anti")
    if missing.limit(1).count() > 0:
        store.append_named(chain.genesis_rows(missing, -1), "genesis")
    return genesis


def mine_genesis(spark: SparkSession, tables_dir: str, ledger_root: str | None = None) -> DataFrame:
    """Genesis of every feed at its difficulty, stored into a copy of the
    ledger for feeds without blocks."""
    store = open_ledger(spark, tables_dir, ledger_root)
    return store_genesis(store, tables.feeds(spark, tables_dir))


def seal_feed_lines(lines: DataFrame, feeds: DataFrame, out_dir: str) -> DataFrame:
    """Backfill: a fresh chain per feed from event-time windows of its
    lines (late lines kept), written as a new ledger table at ``out_dir``."""
    spark = lines.sparkSession
    payloads = (feed.window_payloads(lines, feeds, "ts")
                .select("feed_id", F.unix_micros("window_start").alias("ord"), "text", "difficulty",
                        F.unix_micros("window_start").alias("window_us")))
    with conf_override(spark, FOLD_BATCH_CONF):
        blocks = chain.seal_new_chains(payloads, feeds.select("feed_id", "difficulty"))
        (blocks.withColumn("window_start", F.timestamp_micros("window_us")).drop("window_us")
         .write.parquet(out_dir))
    return spark.read.parquet(out_dir)


def seal_feed_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_work_dir(spark, "sealed-ledger")
    sealed = seal_feed_lines(tables.feed_lines(spark, tables_dir), tables.feeds(spark, tables_dir), out)
    return sealed.select("feed_id", "seq_no", "window_start", "nonce", "hash", "previous_hash", "text",
                         "difficulty")


def reseal_blocks(ledger: DataFrame, feeds: DataFrame, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Rebuild every chain from the payloads of its intact rows (those whose
    hash is that of their fields) at its feed's difficulty, numbered without
    gaps after a new genesis. Writes the chains to ``out_dir`` and the stored
    rows whose hash does not fit to ``quarantine_dir``. Rows without a hash
    hold no payload and are in neither."""
    spark = ledger.sparkSession
    checked = audit.with_soundness(ledger.where(F.col("hash").isNotNull()))
    checked.where(~F.col("hash_ok")).select(*LEDGER_COLUMNS).write.parquet(quarantine_dir)
    intact = checked.where("hash_ok").select("feed_id", "seq_no", "text").distinct()
    settings = feeds.select("feed_id", "difficulty").join(intact.select("feed_id").distinct(), "feed_id", "left_semi")
    order = Window.partitionBy("feed_id").orderBy("seq_no", "text")
    # window_us is carried along with each payload; here it holds the stored number
    payloads = (intact.where("seq_no > 0").join(settings, "feed_id")
                .select("feed_id", F.row_number().over(order).cast("bigint").alias("ord"), "text", "difficulty",
                        F.col("seq_no").alias("window_us")))
    with conf_override(spark, FOLD_BATCH_CONF):
        (chain.seal_new_chains(payloads, settings)
         .withColumn("old_seq_no", F.coalesce("window_us", F.lit(0).cast("bigint"))).drop("window_us")
         .write.parquet(out_dir))
    return spark.read.parquet(out_dir)


def reseal_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  quarantine_dir: str | None = None) -> DataFrame:
    resealed = reseal_blocks(tables.ledger_blocks(spark, tables_dir), tables.feeds(spark, tables_dir),
                             out_dir or fresh_work_dir(spark, "resealed-ledger"),
                             quarantine_dir or fresh_work_dir(spark, "broken-blocks"))
    return resealed.select("feed_id", "seq_no", "old_seq_no", "nonce", "hash", "previous_hash", "text", "difficulty")


LINE_IDS = StructType([StructField("line_id", LongType())])
NEW_BLOCKS = StructType([*LEDGER.fields, StructField("window_start", TimestampType())])


def extend_ledger(store: LedgerStore, lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Seal the lines that no earlier run has sealed into event-time windows
    on top of the stored chains, and return the new blocks. The ids of sealed
    lines are committed with their blocks, so a run that fails seals nothing
    and a repeated one adds nothing. Lines that come after their window was
    sealed make a further block for it. A ledger extended this way takes no
    stream."""
    store.claim("bounded runs")
    last = store.latest_batch_entry() or {"batch_id": -1}
    batch_id, sealed = last["batch_id"] + 1, last.get("sealed_lines", [])
    if sealed:  # all runs' ids in one scan, however many runs there were
        lines = lines.join(store.read_folder(f"{{{','.join(sealed)}}}", LINE_IDS), "line_id", "left_anti")
    payloads = feed.window_payloads(lines, feeds, "ts").persist()
    try:
        rows = ledger_stream.build_blocks(store, payloads, feeds, batch_id, preview=False)
        if rows is None:
            return store.spark.createDataFrame([], NEW_BLOCKS)
        ids = feed.usable_lines(lines, feeds).select("line_id")
        state = {"sealed_lines": [*sealed, store.write_folder(ids, f"sealed-lines-{batch_id}", LINE_IDS)]}
        with conf_override(store.spark, FOLD_BATCH_CONF):
            return store.read_folder(store.append(rows, batch_id, extra=state, schema=NEW_BLOCKS), NEW_BLOCKS)
    finally:
        payloads.unpersist()


def extend_ledger_event_time(spark: SparkSession, tables_dir: str, ledger_root: str | None = None) -> DataFrame:
    """Extend the stored chains with the landed feed lines, late ones included."""
    blocks = extend_ledger(open_ledger(spark, tables_dir, ledger_root), tables.feed_lines(spark, tables_dir),
                           tables.feeds(spark, tables_dir))
    return blocks.select("feed_id", "seq_no", "window_start", "nonce", "hash", "previous_hash", "text",
                         "difficulty", "mine_duration")


QUARANTINE = StructType([
    StructField("oid", StringType()), StructField("feed_id", LongType()), StructField("reason", StringType()),
    StructField("doc", StringType()), StructField("exported_at", TimestampType()),
])


def import_blockinfo(docs: DataFrame, store: LedgerStore, quarantine_dir: str) -> DataFrame:
    """Load the document-store export into the ledger: rejected documents go
    to the quarantine table with their reason (each run commits the export's
    rejects as the table's new version), winning documents whose
    (feed_id, seq_no) the ledger lacks are appended with NULL hash fields.
    Running it again imports nothing new, since every imported key then has
    a ledger row."""
    spark = docs.sparkSession
    parsed = legacy.parse_blockinfo_docs(docs)
    quarantine = ManifestTable(spark, quarantine_dir, QUARANTINE)
    if not quarantine.exists():
        quarantine.create()
    quarantine.replace(parsed.where(F.col("status") != "accepted")
                       .select("oid", "feed_id", F.col("status").alias("reason"), "doc", "exported_at"))
    new = checkpointed(legacy.import_candidates(docs, store.read()))
    if new.limit(1).count() == 0:
        return new
    name = store.append_named(new.select("feed_id", "seq_no", "nonce", "mine_duration"), "import")
    imported = store.read_folder(name).select("feed_id", "seq_no", "nonce", "mine_duration")
    return imported.join(new.select("feed_id", "seq_no", "oid"), ["feed_id", "seq_no"])


def import_legacy_blockinfo(spark: SparkSession, tables_dir: str, ledger_root: str | None = None) -> DataFrame:
    store = open_ledger(spark, tables_dir, ledger_root)
    quarantine = fresh_work_dir(spark, "blockinfo-quarantine")
    return import_blockinfo(tables.blockinfo_docs(spark, tables_dir), store, quarantine)


def blockinfo_docs_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.blockinfo_docs_profile(tables.blockinfo_docs(spark, tables_dir))


def legacy_ledger_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.legacy_ledger_reconcile(tables.blockinfo_docs(spark, tables_dir),
                                          tables.ledger_blocks(spark, tables_dir),
                                          tables.feeds(spark, tables_dir))
