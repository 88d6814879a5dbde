import pytest
from pyspark.sql import functions as F

from blockseal.operators import audit, ledger_stats as ls
from blockseal.sources import tables

from conftest import assert_same, duck_for, rows_of, tables_dir

CASES = [
    (ls.block_record, ls.BLOCK_RECORD_SQL),
    (ls.nonce_by_seq, ls.NONCE_BY_SEQ_SQL),
    (ls.fastest_block, ls.FASTEST_BLOCK_SQL),
    (ls.avg_mine_duration, ls.AVG_MINE_DURATION_SQL),
    (ls.total_mine_duration, ls.TOTAL_MINE_DURATION_SQL),
    (ls.nonce_range_count, ls.NONCE_RANGE_COUNT_SQL),
    (ls.nonce_range_filter, ls.NONCE_RANGE_FILTER_SQL),
    (ls.first_n_blocks, ls.FIRST_N_BLOCKS_SQL),
    (ls.first_n_duration, ls.FIRST_N_DURATION_SQL),
    (ls.avg_nonce, ls.AVG_NONCE_SQL),
    (ls.ledger_report, ls.LEDGER_REPORT_SQL),
    (ls.chain_heads, ls.CHAIN_HEADS_SQL),
    (ls.mining_time_by_difficulty, ls.MINING_TIME_BY_DIFFICULTY_SQL),
    (ls.hash_rate_estimate, ls.HASH_RATE_ESTIMATE_SQL),
    (ls.cumulative_mine_duration, ls.CUMULATIVE_MINE_DURATION_SQL),
    (ls.slowest_blocks, ls.SLOWEST_BLOCKS_SQL),
    (ls.nonce_histogram, ls.NONCE_HISTOGRAM_SQL),
    (ls.leading_zero_histogram, ls.LEADING_ZERO_HISTOGRAM_SQL),
    (ls.mining_time_regression, ls.MINING_TIME_REGRESSION_SQL),
    (audit.chain_audit, audit.CHAIN_AUDIT_SQL),
    (audit.chain_gaps, audit.CHAIN_GAPS_SQL),
    (audit.duplicate_blocks, audit.DUPLICATE_BLOCKS_SQL),
    (audit.orphan_blocks, audit.ORPHAN_BLOCKS_SQL),
    (audit.fork_points, audit.FORK_POINTS_SQL),
    (audit.longest_valid_chain, audit.LONGEST_VALID_CHAIN_SQL),
    (audit.audit_summary, audit.AUDIT_SUMMARY_SQL),
    (lambda led: audit.block_by_hash_prefix(led, "000"), audit.BLOCK_BY_HASH_PREFIX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[1].split()[0] + str(i) for i, c in enumerate(CASES)])
def test_against_sql(spark, scale, fn, sql):
    d = tables_dir(scale)
    ledger = tables.ledger_blocks(spark, d)
    assert_same(fn(ledger), duck_for(d), sql, tol_digits=5)


def test_mismatch_against_sql(spark):
    d = tables_dir("odd")
    out = audit.ledger_feed_mismatch(tables.ledger_blocks(spark, d), tables.feeds(spark, d))
    assert_same(out, duck_for(d), audit.LEDGER_FEED_MISMATCH_SQL)


def _small_ledger(spark, rows):
    return spark.createDataFrame(
        [(1, s, n, m) for s, n, m in rows], "feed_id bigint, seq_no bigint, nonce bigint, mine_duration bigint")


FIXED = [(0, 0, 4), (1, 1001, 0), (2, 1002, 7), (3, 4294967295, 0),
         (4, 17, 12), (5, 500, 3), (6, 65536, 1), (8, 2, 9)]


def test_ledger_questions_on_hand_made_ledger(spark):
    led = _small_ledger(spark, FIXED)
    assert rows_of(ls.nonce_by_seq(led, 2)) == [(1, 1002)]
    assert rows_of(ls.nonce_by_seq(led, 7)) == []
    assert rows_of(ls.fastest_block(led)) == [(1, 1, 1001, 0)]
    assert rows_of(ls.avg_mine_duration(led)) == [(1, 4.5)]
    assert rows_of(ls.total_mine_duration(led)) == [(1, 36)]
    assert rows_of(ls.total_mine_duration(led, 2, 5)) == [(1, 19)]
    assert rows_of(ls.total_mine_duration(led, 100, 200)) == [(1, None)]
    assert rows_of(ls.nonce_range_count(led, 0, 1002)) == [(1, 5)]
    assert rows_of(ls.first_n_duration(led, 3)) == [(1, 11)]
    assert rows_of(ls.first_n_duration(led, 8)) == [(1, 36)]
    assert rows_of(ls.first_n_duration(led, 100)) == [(1, 36)]
    assert rows_of(ls.avg_nonce(led)) == [(1, 536879419.12)]


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (0.375, 0.38), (2.675, 2.67),
                                            (0.025, 0.03), (1.005, 1.0)])
def test_round_half_even_on_binary_value(spark, value, expected):
    from blockseal.functions.columns import round2_half_even

    df = spark.createDataFrame([(value,)], "x double").select(round2_half_even("x").alias("r"))
    assert df.first().r == expected
    assert round(value, 2) == expected


def test_nonce_range_reaches_scan(spark):
    d = tables_dir("sf0.01")
    plan = ls.nonce_range_filter(tables.ledger_blocks(spark, d))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(nonce,0)" in plan


def test_histograms_exact_at_powers_of_two(spark):
    led = _small_ledger(spark, [(0, 0, 0), (1, 1, 0), (2, 7, 0), (3, 8, 0), (4, 4294967295, 0)])
    led = led.withColumn("difficulty", F.lit(None).cast("int"))
    got = rows_of(ls.nonce_histogram(led))
    assert got == sorted([(None, 0, 1), (None, 1, 1), (None, 3, 2), (None, 32, 1)], key=repr)


def test_gaps_and_running_totals_across_partitions(spark):
    seqs = {1: [0, 1, 1, 5, 6, 7, 20, 21, 50] + list(range(60, 400)), 2: [3, 4], 3: [0]}
    rows = [(f, s, s * 7 % 13, s % 5) for f, ss in seqs.items() for s in ss]
    led = spark.createDataFrame(rows, "feed_id bigint, seq_no bigint, nonce bigint, mine_duration bigint")
    gaps = rows_of(audit.chain_gaps(led))
    assert gaps == sorted([(1, 2, 4, 3), (1, 8, 19, 12), (1, 22, 49, 28), (1, 51, 59, 9), (2, 0, 2, 3)], key=repr)
    got = rows_of(ls.cumulative_mine_duration(led))
    want = []
    for f, ss in seqs.items():
        ordered = sorted((s, s * 7 % 13, s % 5) for s in ss)
        total = 0
        for i, (s, n, m) in enumerate(ordered, 1):
            total += m
            want.append((f, i, s, n, m, total))
    assert got == sorted(want, key=repr)


def test_chain_heads_rules(spark):
    rows = [
        (1, 0, 5, 0, "0a", None, 3), (1, 4, 5, 0, "ff", None, None), (1, 4, 6, 0, "0b", None, 7),
        (1, 4, 7, 0, None, None, None),
        (2, 0, 1, 0, None, None, None), (2, 3, 1, 0, None, None, None),
    ]
    led = spark.createDataFrame(
        rows, "feed_id bigint, seq_no bigint, nonce bigint, mine_duration bigint, hash string, "
              "previous_hash string, batch_id bigint")
    got = rows_of(ls.chain_heads(led))
    assert got == [(1, 4, 5, "0b", 7, 4), (2, 3, 4, None, None, 2)]
