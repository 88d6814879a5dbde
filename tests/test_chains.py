"""Hand-made chains whose right answers are written out here."""

import hashlib

from pyspark.sql import functions as F

from blockseal.operators import audit, ledger_stats
from blockseal.schemas import LEDGER

from conftest import rows_of


def block(seq_no, text, nonce, previous_hash, feed_id=1, seconds=0):
    digest = hashlib.sha256(f"{seq_no}{text}{nonce}{previous_hash}".encode()).hexdigest()
    return (feed_id, seq_no, nonce, seconds, digest, previous_hash, text, 0, None)


def frame(spark, rows):
    names = ["feed_id", "seq_no", "nonce", "mine_duration", "hash", "previous_hash", "text", "difficulty", "batch_id"]
    dicts = [dict(zip(names, r)) for r in rows]
    return spark.createDataFrame([tuple(d[f.name] for f in LEDGER.fields) for d in dicts], LEDGER)


def test_blocks_with_one_hash_and_two_predecessors(spark):
    # "0" + text + nonce + previous hash read the same: 1|20 + "0" and 1|2 + "00"
    genesis, twin = block(0, "a", 20, "0"), block(0, "a", 2, "00")
    assert genesis[4] == twin[4]
    child = block(1, "b", 5, genesis[4])
    for first in ([genesis, twin], [twin, genesis]):
        assert rows_of(audit.longest_valid_chain(frame(spark, [*first, child]))) == [(1, 1, child[4])]


def test_hand_made_chain_audits(spark):
    a = block(0, "g", 1, "0")
    b, fork = block(1, "b", 2, a[4]), block(1, "c", 3, a[4])
    orphan = block(4, "d", 4, "f" * 64)
    ledger = frame(spark, [a, b, b, fork, orphan])
    assert rows_of(audit.fork_points(ledger)) == [(1, a[4], 0, 2)]
    assert rows_of(audit.orphan_blocks(ledger)) == [(1, 4, orphan[4], "f" * 64)]
    assert rows_of(audit.duplicate_blocks(ledger)) == [(1, 1, 3, 2, 2)]
    assert rows_of(audit.chain_gaps(ledger)) == [(1, 2, 3, 2)]
    assert rows_of(audit.audit_summary(ledger)) == [(1, 5, 0, 0, 1, 1, 2, 1)]


def test_long_chains_do_not_depend_on_exchange_reuse(spark):
    n = 1_000_000
    rows = spark.range(n).selectExpr("id % 2 AS feed_id", "id * 2 AS seq_no", "id AS nonce", "1L AS mine_duration")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            totals = ledger_stats.cumulative_mine_duration(rows)
            assert totals.where("rank != running_total OR rank != nonce div 2 + 1").count() == 0
            assert totals.count() == n
            gaps = audit.chain_gaps(rows)
            assert gaps.count() == n - 1 and gaps.where("missing != 3 AND gap_start != 0").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_means_and_fits_of_constant_columns(spark):
    rows = spark.range(400_000).selectExpr("id % 400 AS feed_id", "id AS seq_no", "4000000001 + id % 400 AS nonce", "id % 7 AS mine_duration")
    assert ledger_stats.mining_time_regression(rows.repartition(8)).where("slope IS NOT NULL").count() == 0
    # 2,400,008 blocks: the mean is exactly .125 above a whole number
    nonces = spark.range(2_400_008).selectExpr("1 AS feed_id", "IF(id % 8 = 0, 4294967001, 4294967000) AS nonce")
    assert rows_of(ledger_stats.avg_nonce(nonces)) == [(1, 4294967000.12)]
