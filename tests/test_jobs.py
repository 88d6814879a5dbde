import tempfile

from pyspark.sql import functions as F

from blockseal.plans import chain_jobs, feed_jobs, ledger_jobs
from blockseal.sources import tables

from conftest import rows_of, tables_dir


def test_compaction_swaps_whole_table(spark):
    d = tables_dir("odd")
    store = ledger_jobs.open_ledger(spark, d, tempfile.mkdtemp(prefix="ledger-") + "/l")
    old_view = store.read()
    old_rows = rows_of(old_view)
    compacted = ledger_jobs.compact_ledger_store(store)
    assert rows_of(compacted) == sorted(set(old_rows), key=repr)
    assert len(rows_of(compacted)) < len(old_rows)
    # a reader that opened the previous version keeps reading it whole
    assert rows_of(old_view) == old_rows
    assert len(store.entries()) == 1


def test_validation_writes_clean_and_quarantine_tables(spark):
    d = tables_dir("odd")
    out = tempfile.mkdtemp(prefix="validated-") + "/v"
    rejected = feed_jobs.validate_feed_lines(spark, d, out)
    clean = spark.read.parquet(out).where("status = 'clean'")
    distinct_ids = tables.feed_lines(spark, d).select("line_id").distinct().count()
    assert clean.count() + rejected.count() == distinct_ids
    assert clean.select("line_id").distinct().count() == clean.count()
    assert clean.where(F.col("reason").isNotNull()).count() == 0


def test_quantiles_within_rank_bound(spark):
    import math

    for scale in ("sf0.01", "odd"):
        ledger = tables.ledger_blocks(spark, tables_dir(scale))
        got = {r.difficulty: r for r in ledger_jobs.mine_duration_quantiles(spark, tables_dir(scale)).collect()}
        groups = {}
        for r in ledger.select("difficulty", "mine_duration").collect():
            groups.setdefault(r.difficulty, []).append(r.mine_duration)
        assert got.keys() == groups.keys()
        for d, values in groups.items():
            values.sort()
            n = len(values)
            row = got[d]
            assert row.rows == n
            assert row.p50 <= row.p90 <= row.p99
            for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert any(abs(i - q * n) <= 0.01 * n + 1 for i in ranks), (d, q, v)
            assert not math.isnan(row.p50)


def test_sealed_chains_match_brute_force(spark):
    import hashlib

    from blockseal.operators import feed as fd

    from conftest import duck_for

    d = tables_dir("sf0.001")
    sealed = chain_jobs.seal_feed_windows(spark, d, tempfile.mkdtemp(prefix="sealed-") + "/s").collect()
    windows = duck_for(d).execute(
        f"SELECT feed_id, window_start, text FROM ({fd.EVENT_WINDOW_PAYLOADS_SQL}) ORDER BY feed_id, window_start"
    ).fetchall()
    difficulty = {r.feed_id: r.difficulty for r in tables.feeds(spark, d).collect()}

    def mine(seq, text, prev, dif):
        n = 0
        while True:
            h = hashlib.sha256(f"{seq}{text}{n}{prev}".encode()).hexdigest()
            if h.startswith("0" * dif):
                return n, h
            n += 1

    expected = []
    by_feed = {}
    for f, ws, text in windows:
        by_feed.setdefault(f, []).append((ws, text))
    for f, dif in difficulty.items():
        nonce, prev = mine(0, "Genesis block", "0", dif)
        expected.append((f, 0, None, nonce, prev, "0", "Genesis block", dif))
        for seq, (ws, text) in enumerate(by_feed.get(f, []), start=1):
            nonce, h = mine(seq, text, prev, dif)
            expected.append((f, seq, ws.replace(tzinfo=None) if ws else None, nonce, h, prev, text, dif))
            prev = h
    got = sorted(((r.feed_id, r.seq_no, r.window_start, r.nonce, r.hash, r.previous_hash, r.text, r.difficulty)
                  for r in sealed), key=lambda t: (t[0], t[1]))
    assert got == sorted(expected, key=lambda t: (t[0], t[1]))
