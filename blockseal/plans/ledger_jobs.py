"""Jobs over the stored ledger.

Each job takes a session and the folder holding the input tables
(``<tables_dir>/<table>.parquet``) and returns a DataFrame. Jobs whose
purpose is to produce a table write it under a fresh folder inside the
session's shared checkpoint folder (or ``out_dir`` when given) and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockseal.operators import audit, ledger_index, ledger_stats, mining
from blockseal.session import fresh_work_dir
from blockseal.sources import tables
from blockseal.sources.ledger_store import LedgerStore


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.ledger_blocks(spark, tables_dir)


def nonce_by_seq(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Nonce of block k in every chain."""
    return ledger_stats.nonce_by_seq(_ledger(spark, tables_dir), k)


def fastest_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.fastest_block(_ledger(spark, tables_dir))


def avg_mine_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.avg_mine_duration(_ledger(spark, tables_dir))


def total_mine_duration(spark: SparkSession, tables_dir: str, lo: int | None = None,
                        hi: int | None = None) -> DataFrame:
    return ledger_stats.total_mine_duration(_ledger(spark, tables_dir), lo, hi)


def nonce_range_count(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 1002) -> DataFrame:
    return ledger_stats.nonce_range_count(_ledger(spark, tables_dir), lo, hi)


def nonce_range_filter(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 1002) -> DataFrame:
    return ledger_stats.nonce_range_filter(_ledger(spark, tables_dir), lo, hi)


def first_n_blocks(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return ledger_stats.first_n_blocks(_ledger(spark, tables_dir), n)


def first_n_duration(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return ledger_stats.first_n_duration(_ledger(spark, tables_dir), n)


def avg_nonce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.avg_nonce(_ledger(spark, tables_dir))


def ledger_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.ledger_report(_ledger(spark, tables_dir))


def chain_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.chain_heads(_ledger(spark, tables_dir))


def mining_time_by_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.mining_time_by_difficulty(_ledger(spark, tables_dir))


def mine_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.mine_duration_quantiles(_ledger(spark, tables_dir))


def hash_rate_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.hash_rate_estimate(_ledger(spark, tables_dir))


def cumulative_mine_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.cumulative_mine_duration(_ledger(spark, tables_dir))


def slowest_blocks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ledger_stats.slowest_blocks(_ledger(spark, tables_dir), k)


def nonce_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.nonce_histogram(_ledger(spark, tables_dir))


def leading_zero_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.leading_zero_histogram(_ledger(spark, tables_dir))


def mining_time_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.mining_time_regression(_ledger(spark, tables_dir))


def chain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.chain_audit(_ledger(spark, tables_dir))


def chain_resume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.chain_resume_check(_ledger(spark, tables_dir))


def mining_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_stats.mining_backlog(_ledger(spark, tables_dir), tables.feeds(spark, tables_dir))


def chain_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.chain_gaps(_ledger(spark, tables_dir))


def duplicate_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_blocks(_ledger(spark, tables_dir))


def orphan_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.orphan_blocks(_ledger(spark, tables_dir))


def fork_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.fork_points(_ledger(spark, tables_dir))


def longest_valid_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.longest_valid_chain(_ledger(spark, tables_dir))


def block_confirmations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.block_confirmations(_ledger(spark, tables_dir))


def index_ledger_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The block and place of every sealed transaction. Writes two tables under
    ``out_dir``: ``transactions``, in the order of ``value``, so that a search
    reads few row groups, and ``unsplit``, the blocks whose text is no run of
    their feed's transactions."""
    out = out_dir or fresh_work_dir(spark, "transaction-index")
    payloads = ledger_index.sound_payloads(_ledger(spark, tables_dir))
    found = ledger_index.split_payloads(payloads, tables.feeds(spark, tables_dir), tables.corpus_lines(spark, tables_dir))
    order = ["value", "feed_id", "seq_no", "position"]
    found.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{out}/transactions")
    found = spark.read.parquet(f"{out}/transactions")
    block = ["feed_id", "seq_no", "hash"]
    payloads.select(*block).join(found.where("position = 0").select(*block), block, "left_anti").write.parquet(f"{out}/unsplit")
    return found


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_summary(_ledger(spark, tables_dir))


def block_by_hash_prefix(spark: SparkSession, tables_dir: str, prefix: str = "000") -> DataFrame:
    return audit.block_by_hash_prefix(_ledger(spark, tables_dir), prefix)


def ledger_feed_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.ledger_feed_mismatch(_ledger(spark, tables_dir), tables.feeds(spark, tables_dir))


def minimal_nonce_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.minimal_nonce_audit(_ledger(spark, tables_dir))


def difficulty_sweep(spark: SparkSession, tables_dir: str, difficulties=(3, 5, 7)) -> DataFrame:
    return mining.difficulty_sweep(_ledger(spark, tables_dir), difficulties)


def block_record(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three-field export of the ledger as a Parquet table."""
    out = out_dir or fresh_work_dir(spark, "block-record")
    ledger_stats.block_record(_ledger(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def open_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> LedgerStore:
    """A writable ledger store whose first version is the input ledger
    table, attached in place (not copied): new blocks, imports and
    compactions are written as new folders of the store."""
    store = LedgerStore(spark, root or fresh_work_dir(spark, "ledger"))
    return store.create(attach=[tables.table_path(tables_dir, "ledger_blocks")])


def compact_ledger_store(store: LedgerStore) -> DataFrame:
    """Rewrite the stored ledger without exact repeated rows. The distinct
    rows are written as a new folder first and swapped in by one manifest
    commit, so readers see either the old or the new table."""
    store.compact()
    return store.read()


def compact_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return compact_ledger_store(open_ledger(spark, tables_dir, root))


COMPACT_LEDGER_SQL = "SELECT DISTINCT * FROM ledger_blocks"
