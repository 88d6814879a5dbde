"""Chains that are extended or rebuilt, followed block by block in plain Python."""

import hashlib
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blockseal.operators import audit, feed, ledger_stats
from blockseal.plans import chain_jobs, ledger_jobs
from blockseal.sources import tables

from conftest import assert_same, duck_for, rows_of, tables_dir


def digest(seq_no, text, nonce, previous_hash):
    return hashlib.sha256(f"{seq_no}{text}{nonce}{previous_hash}".encode()).hexdigest()


def follow(rows, seq_no, previous_hash, difficulty):
    """Check numbers, links and smallest nonces of one chain's new blocks."""
    for r in sorted(rows, key=lambda r: r.seq_no):
        assert (r.seq_no, r.previous_hash, r.difficulty) == (seq_no, previous_hash, difficulty)
        zeros, nonce = "0" * difficulty, 0
        while not digest(seq_no, r.text, nonce, previous_hash).startswith(zeros):
            nonce += 1
        assert (r.nonce, r.hash) == (nonce, digest(seq_no, r.text, nonce, previous_hash))
        seq_no, previous_hash = seq_no + 1, r.hash


def by_feed(df):
    chains = defaultdict(list)
    for r in df.collect():
        chains[r.feed_id].append(r)
    return chains


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_against_sql(spark, scale):
    d = tables_dir(scale)
    ledger, feeds = tables.ledger_blocks(spark, d), tables.feeds(spark, d)
    assert_same(audit.chain_resume_check(ledger), duck_for(d), audit.CHAIN_RESUME_CHECK_SQL)
    assert_same(ledger_stats.mining_backlog(ledger, feeds), duck_for(d), ledger_stats.MINING_BACKLOG_SQL)
    missing = feed.missing_transactions(tables.feed_lines(spark, d), feeds, tables.corpus_lines(spark, d))
    assert_same(missing, duck_for(d), feed.MISSING_TRANSACTIONS_SQL)


def test_backlog_across_pieces_of_a_chain(spark):
    # intervals of 10 s; the second batch takes 25 s, the last two lie in a later piece
    seconds = {1: 0, 2: 25, 3: 1, 70_000: 1, 70_001: 0}
    ledger = spark.createDataFrame([(1, s, 5, d, None, None, None, None, None) for s, d in seconds.items()],
                                   "feed_id long, seq_no long, nonce long, mine_duration long, hash string, "
                                   "previous_hash string, text string, difficulty int, batch_id long")
    feeds = spark.createDataFrame([(1, 10)], "feed_id long, interval_s int")
    # ends: 10, 45, 46, 47, 50
    assert rows_of(ledger_stats.mining_backlog(ledger, feeds)) == [(1, 5, 2, 15, 0)]


def test_resealed_chains(spark):
    d = tables_dir("sf0.001")
    ledger, feeds = tables.ledger_blocks(spark, d), tables.feeds(spark, d)
    broken = tempfile.mkdtemp(prefix="broken-") + "/b"
    chains = by_feed(chain_jobs.reseal_ledger(spark, d, quarantine_dir=broken))
    intact, bad = defaultdict(set), 0
    for r in ledger.where("hash IS NOT NULL").collect():
        if None not in (r.text, r.previous_hash) and r.hash == digest(r.seq_no, r.text, r.nonce, r.previous_hash):
            intact[r.feed_id].add((r.seq_no, r.text))
        else:
            bad += 1
    difficulty = {r.feed_id: r.difficulty for r in feeds.collect()}
    assert set(chains) == set(intact) & set(difficulty)
    for feed_id, rows in chains.items():
        wanted = sorted((s, t.encode()) for s, t in intact[feed_id] if s > 0)
        got = [(r.old_seq_no, r.text.encode()) for r in sorted(rows, key=lambda r: r.seq_no)]
        assert got == [(0, b"Genesis block"), *wanted]
        follow(rows, 0, "0", difficulty[feed_id])
    assert spark.read.parquet(broken).count() == bad


def test_runs_extend_the_ledger_by_new_lines_only(spark):
    d = tables_dir("sf0.001")
    store = ledger_jobs.open_ledger(spark, d, tempfile.mkdtemp(prefix="ledger-") + "/l")
    lines, feeds = tables.feed_lines(spark, d).where("hour(ts) < 1"), tables.feeds(spark, d)
    early = F.col("line_id") % 3 != 0
    stored = store.read().count()
    settings = {r.feed_id: r.difficulty for r in feeds.collect()}
    for landed in (lines.where(early), lines):
        heads = {r.feed_id: r for r in ledger_stats.chain_heads(store.read()).collect()}
        todo = landed if landed is not lines else lines.where(~early)
        new = chain_jobs.extend_ledger(store, landed, feeds)
        assert rows_of(new.where("window_start IS NOT NULL").select("feed_id", "window_start", "text")) == rows_of(
            feed.event_window_payloads(todo, feeds).select("feed_id", "window_start", "text"))
        for feed_id, rows in by_feed(new).items():
            head = heads.get(feed_id)
            follow(rows, head.next_seq_no if head else 0, (head.head_hash if head else None) or "0", settings[feed_id])
        stored += new.count()
    assert chain_jobs.extend_ledger(store, lines, feeds).count() == 0
    assert store.read().count() == stored
