import tempfile

import pytest
from pyspark.sql import functions as F

from blockseal.operators import audit, feed
from blockseal.sources import tables

from conftest import assert_same, duck_for, rows_of, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_confirmations(spark, scale):
    assert_same(audit.block_confirmations(tables.ledger_blocks(spark, tables_dir(scale))), duck_for(tables_dir(scale)), audit.BLOCK_CONFIRMATIONS_SQL)


def test_confirmations_of_forks_and_jumps(spark):
    # made-up chain: a fork after b, whose shorter branch is harder, and a jump to f
    rows = [(1, 0, "a", "0", 1), (1, 1, "b", "a", 1), (1, 2, "c", "b", 3), (1, 2, "d", "b", 1), (1, 3, "e", "d", None), (1, 3, "e", "d", None),
            (1, 9, "f", "e", 1), (1, 4, "g", "none", 1), (1, 5, None, "g", 1), (2, 5, "h", "g", 2)]
    ledger = spark.createDataFrame(rows, "feed_id bigint, seq_no bigint, hash string, previous_hash string, difficulty int")
    got = {r[2]: r[3:] for r in rows_of(audit.block_confirmations(ledger))}
    assert got == {"a": (4, 4128.0), "b": (3, 4112.0), "c": (0, 4096.0), "d": (2, 32.0), "e": (1, 16.0), "f": (0, 16.0), "g": (0, 16.0), "h": (0, 256.0)}


def test_texts_are_shuffled_once(spark):
    feeds = spark.range(1, 3).selectExpr("id AS feed_id", "15 AS interval_s", "1 AS difficulty")
    lines = spark.range(20).selectExpr("id AS line_id", "1 + id % 2 AS feed_id", "timestamp_seconds(id) AS ts",
                                       "timestamp_seconds(id) AS received_at", "concat('line ', id) AS value")
    plan = feed.window_payloads(lines, F.broadcast(feeds), "received_at")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
