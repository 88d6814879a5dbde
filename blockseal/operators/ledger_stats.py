"""Questions about the stored ledger, answered per chain (feed_id).

Every function takes the ledger as a DataFrame with at least the columns it
names and returns a lazy DataFrame. Grouped answers use partial (map-side)
aggregation, so a chain that holds a large share of all blocks is reduced in
every input partition before anything is shuffled. Per-row rankings use
``row_number`` windows; with a ``rank <= n`` filter Spark inserts a partial
group limit before the shuffle.

Each ``*_SQL`` constant states the same result in SQL over a view named
``ledger_blocks`` (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockseal.functions.columns import leading_zeros, log2_bucket, round2_half_even
from blockseal.schemas import LEDGER_COLUMNS

RECORD_COLUMNS = ["feed_id", "seq_no", "nonce", "mine_duration"]
BLOCK_ORDER = ["seq_no", "nonce", "mine_duration"]
PIECE_BLOCKS = 65_536  # sequence numbers of one piece of a long chain


def chain_piece():
    """Number of the piece of its chain that a row lies in."""
    return F.floor(F.col("seq_no") / F.lit(PIECE_BLOCKS)).alias("part")


def _exact_mean(col: str):
    """Mean of a bigint column as the double nearest the exact mean. Sums up
    to 2^53 are exact doubles, so their quotient is rounded once; larger ones
    are divided as decimals, with 14 digits after the point."""
    total, n = F.sum(F.col(col).cast("decimal(38,0)")), F.count(col)
    exact = (total.try_cast("decimal(24,0)") / n.cast("decimal(14,0)")).cast("double")
    quotient = total.cast("double") / n.cast("double")
    return F.when(F.abs(total) <= F.lit(1 << 53), quotient).otherwise(F.coalesce(exact, quotient))


def block_record(ledger: DataFrame) -> DataFrame:
    """The three-field block record of every stored row, with its chain."""
    return ledger.select(*RECORD_COLUMNS)


BLOCK_RECORD_SQL = "SELECT feed_id, seq_no, nonce, mine_duration FROM ledger_blocks"


def nonce_by_seq(ledger: DataFrame, k: int = 2) -> DataFrame:
    """Nonce of block ``k`` in every chain that has one (smallest if repeated)."""
    return (ledger.where(F.col("seq_no") == F.lit(k))
            .groupBy("feed_id").agg(F.min("nonce").alias("nonce")))


NONCE_BY_SEQ_SQL = """
SELECT feed_id, min(nonce) AS nonce FROM ledger_blocks WHERE seq_no = 2 GROUP BY feed_id
"""


def fastest_block(ledger: DataFrame) -> DataFrame:
    """Per chain, the block with the smallest mining time; ties go to the
    smallest seq_no, then nonce. Computed as a min over a struct, so it is a
    plain partial aggregation rather than a sort."""
    best = F.min(F.struct("mine_duration", "seq_no", "nonce")).alias("b")
    return (ledger.groupBy("feed_id").agg(best)
            .select("feed_id", "b.seq_no", "b.nonce", "b.mine_duration"))


FASTEST_BLOCK_SQL = """
SELECT feed_id, seq_no, nonce, mine_duration FROM (
  SELECT feed_id, seq_no, nonce, mine_duration,
         row_number() OVER (PARTITION BY feed_id ORDER BY mine_duration, seq_no, nonce) AS rn
  FROM ledger_blocks) WHERE rn = 1
"""


def avg_mine_duration(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("feed_id").agg(_exact_mean("mine_duration").alias("avg_mine_duration"))


AVG_MINE_DURATION_SQL = """
SELECT feed_id, avg(mine_duration)::DOUBLE AS avg_mine_duration FROM ledger_blocks GROUP BY feed_id
"""


def total_mine_duration(ledger: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Sum of mining time per chain over rows with lo <= seq_no < hi (each
    bound optional); NULL for a chain with no row in range."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("seq_no") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("seq_no") < F.lit(hi))
    return ledger.groupBy("feed_id").agg(
        F.sum(F.when(cond, F.col("mine_duration"))).cast("bigint").alias("total_mine_duration"))


TOTAL_MINE_DURATION_SQL = """
SELECT feed_id, sum(mine_duration)::BIGINT AS total_mine_duration FROM ledger_blocks GROUP BY feed_id
"""


def _nonce_in_range(lo: int, hi: int):
    return (F.col("nonce") >= F.lit(lo)) & (F.col("nonce") < F.lit(hi))


def nonce_range_count(ledger: DataFrame, lo: int = 0, hi: int = 1002) -> DataFrame:
    """Per chain, the number of blocks with lo <= nonce < hi."""
    return ledger.groupBy("feed_id").agg(
        F.count(F.when(_nonce_in_range(lo, hi), F.lit(1))).alias("blocks"))


NONCE_RANGE_COUNT_SQL = """
SELECT feed_id, count(*) FILTER (WHERE nonce >= 0 AND nonce < 1002) AS blocks
FROM ledger_blocks GROUP BY feed_id
"""


def nonce_range_filter(ledger: DataFrame, lo: int = 0, hi: int = 1002) -> DataFrame:
    """Stored rows with lo <= nonce < hi; the range reaches the Parquet scan
    as pushed filters."""
    return ledger.where(_nonce_in_range(lo, hi)).select(*RECORD_COLUMNS)


NONCE_RANGE_FILTER_SQL = """
SELECT feed_id, seq_no, nonce, mine_duration FROM ledger_blocks WHERE nonce >= 0 AND nonce < 1002
"""


def _ranked(ledger: DataFrame, *order) -> DataFrame:
    w = Window.partitionBy("feed_id").orderBy(*order)
    return ledger.withColumn("rank", F.row_number().over(w).cast("bigint"))


def first_n_blocks(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The first n stored rows of each chain by (seq_no, nonce, mine_duration)."""
    return (_ranked(ledger.select(*RECORD_COLUMNS), *BLOCK_ORDER)
            .where(F.col("rank") <= F.lit(n))
            .select("feed_id", "rank", *BLOCK_ORDER))


FIRST_N_BLOCKS_SQL = """
SELECT * FROM (
  SELECT feed_id,
         row_number() OVER (PARTITION BY feed_id ORDER BY seq_no, nonce, mine_duration) AS rank,
         seq_no, nonce, mine_duration
  FROM ledger_blocks) WHERE rank <= 100
"""


def first_n_duration(ledger: DataFrame, n: int = 100) -> DataFrame:
    """Total mining time of the first n stored rows of each chain."""
    return (first_n_blocks(ledger, n).groupBy("feed_id")
            .agg(F.sum("mine_duration").cast("bigint").alias("total_mine_duration")))


FIRST_N_DURATION_SQL = """
SELECT feed_id, sum(mine_duration)::BIGINT AS total_mine_duration FROM (
  SELECT feed_id, mine_duration,
         row_number() OVER (PARTITION BY feed_id ORDER BY seq_no, nonce, mine_duration) AS rank
  FROM ledger_blocks) WHERE rank <= 100 GROUP BY feed_id
"""


def avg_nonce(ledger: DataFrame) -> DataFrame:
    """Mean nonce per chain, rounded to two decimals, halves to even on the
    mean's binary value."""
    return ledger.groupBy("feed_id").agg(round2_half_even(_exact_mean("nonce")).alias("avg_nonce"))


AVG_NONCE_SQL = """
SELECT feed_id, printf('%.2f', avg(nonce)::DOUBLE)::DOUBLE AS avg_nonce FROM ledger_blocks GROUP BY feed_id
"""


def ledger_report(ledger: DataFrame) -> DataFrame:
    """One summary row per chain over all stored rows."""
    agg = ledger.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq_no").alias("distinct_seq"),
        F.max("seq_no").alias("head_seq_no"),
        F.sum("mine_duration").cast("bigint").alias("total_mine_duration"),
        F.min("mine_duration").alias("min_mine_duration"),
        _exact_mean("mine_duration").alias("avg_mine_duration"),
        round2_half_even(_exact_mean("nonce")).alias("avg_nonce"),
        F.count(F.when(_nonce_in_range(0, 1002), F.lit(1))).alias("low_nonce_blocks"),
        F.count(F.when(F.col("hash").isNull(), F.lit(1))).alias("legacy_rows"),
    )
    return agg


LEDGER_REPORT_SQL = """
SELECT feed_id, count(*) AS rows, count(DISTINCT seq_no) AS distinct_seq,
       max(seq_no) AS head_seq_no, sum(mine_duration)::BIGINT AS total_mine_duration,
       min(mine_duration) AS min_mine_duration, avg(mine_duration)::DOUBLE AS avg_mine_duration,
       printf('%.2f', avg(nonce)::DOUBLE)::DOUBLE AS avg_nonce,
       count(*) FILTER (WHERE nonce >= 0 AND nonce < 1002) AS low_nonce_blocks,
       count(*) FILTER (WHERE hash IS NULL) AS legacy_rows
FROM ledger_blocks GROUP BY feed_id
"""


def chain_heads(ledger: DataFrame) -> DataFrame:
    """Each chain's stored head: highest seq_no, the smallest non-NULL hash
    at it, the next seq_no, the last committed batch and the row count. The
    head row is picked with a min over (-seq_no, hash IS NULL, hash), which
    aggregates partially instead of sorting."""
    head = F.min(F.struct(
        (-F.col("seq_no")).alias("neg_seq"),
        F.col("hash").isNull().alias("no_hash"),
        F.col("hash").alias("hash"),
    )).alias("h")
    return (ledger.groupBy("feed_id")
            .agg(head, F.max("batch_id").alias("last_batch_id"), F.count(F.lit(1)).alias("rows"))
            .select("feed_id",
                    (-F.col("h.neg_seq")).alias("head_seq_no"),
                    (-F.col("h.neg_seq") + F.lit(1)).alias("next_seq_no"),
                    F.col("h.hash").alias("head_hash"),
                    "last_batch_id", "rows"))


CHAIN_HEADS_SQL = """
WITH h AS (SELECT feed_id, max(seq_no) AS head_seq_no, max(batch_id) AS last_batch_id,
                  count(*) AS rows FROM ledger_blocks GROUP BY feed_id)
SELECT h.feed_id, h.head_seq_no, h.head_seq_no + 1 AS next_seq_no,
       (SELECT min(l.hash) FROM ledger_blocks l
         WHERE l.feed_id = h.feed_id AND l.seq_no = h.head_seq_no) AS head_hash,
       h.last_batch_id, h.rows
FROM h
"""


def mining_time_by_difficulty(ledger: DataFrame) -> DataFrame:
    """Block count, mean and maximum mining time and mean nonce per
    difficulty; NULL (legacy rows) is one group."""
    return ledger.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("blocks"),
        _exact_mean("mine_duration").alias("avg_mine_duration"),
        F.max("mine_duration").alias("max_mine_duration"),
        _exact_mean("nonce").alias("avg_nonce"),
    )


MINING_TIME_BY_DIFFICULTY_SQL = """
SELECT difficulty, count(*) AS blocks, avg(mine_duration)::DOUBLE AS avg_mine_duration,
       max(mine_duration) AS max_mine_duration, avg(nonce)::DOUBLE AS avg_nonce
FROM ledger_blocks GROUP BY difficulty
"""


def mine_duration_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of mining time per difficulty. Rank error is
    at most rows/accuracy; the sketch merges partially, so no group is ever
    gathered in one place."""
    q = F.percentile_approx("mine_duration", [0.5, 0.9, 0.99], accuracy).alias("q")
    return (ledger.groupBy("difficulty").agg(F.count(F.lit(1)).alias("rows"), q)
            .select("difficulty", "rows",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def hash_rate_estimate(ledger: DataFrame) -> DataFrame:
    """Hashes per second per chain: a search from 0 that stops at ``nonce``
    tries nonce + 1 values; only blocks with a measured time count."""
    timed = F.col("mine_duration") > F.lit(0)
    agg = ledger.groupBy("feed_id").agg(
        F.coalesce(F.sum(F.when(timed, F.col("nonce") + F.lit(1))), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.sum(F.when(timed, F.col("mine_duration"))), F.lit(0)).cast("bigint").alias("seconds"),
    )
    return agg.withColumn(
        "hashes_per_second",
        F.when(F.col("seconds") > 0, F.col("attempts").cast("double") / F.col("seconds").cast("double")))


HASH_RATE_ESTIMATE_SQL = """
SELECT feed_id, coalesce(sum(nonce + 1) FILTER (WHERE mine_duration > 0), 0)::BIGINT AS attempts,
       coalesce(sum(mine_duration) FILTER (WHERE mine_duration > 0), 0)::BIGINT AS seconds,
       CASE WHEN coalesce(sum(mine_duration) FILTER (WHERE mine_duration > 0), 0) > 0
            THEN (sum(nonce + 1) FILTER (WHERE mine_duration > 0))::DOUBLE
                 / (sum(mine_duration) FILTER (WHERE mine_duration > 0))::DOUBLE END AS hashes_per_second
FROM ledger_blocks GROUP BY feed_id
"""


def cumulative_mine_duration(ledger: DataFrame) -> DataFrame:
    """Running total of mining time along each chain, row by row in
    (seq_no, nonce, mine_duration) order; repeats are separate rows.

    A window per chain would sort a whole chain in one task. Instead a chain
    is cut into pieces of PIECE_BLOCKS sequence numbers; a small table of the
    pieces' totals gives each piece its offset, and rows are ranked inside
    their piece only. Ties are exact repeats, so their order does not change
    the output."""
    ordered = ledger.select(*RECORD_COLUMNS, chain_piece())
    pieces = ordered.groupBy("feed_id", "part").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mine_duration").alias("s"))
    before = Window.partitionBy("feed_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("feed_id", "part",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank0"),
                            F.coalesce(F.sum("s").over(before), F.lit(0)).alias("sum0"))
    local = Window.partitionBy("feed_id", "part").orderBy(*BLOCK_ORDER)
    local_run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (ordered.withColumn("r", F.row_number().over(local))
              .withColumn("run", F.sum("mine_duration").over(local_run)))
    return (ranked.join(offsets, ["feed_id", "part"])
            .select("feed_id", (F.col("rank0") + F.col("r")).cast("bigint").alias("rank"), *BLOCK_ORDER,
                    (F.col("sum0") + F.col("run")).cast("bigint").alias("running_total")))


CUMULATIVE_MINE_DURATION_SQL = """
SELECT feed_id,
       row_number() OVER w AS rank, seq_no, nonce, mine_duration,
       (sum(mine_duration) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_total
FROM ledger_blocks
WINDOW w AS (PARTITION BY feed_id ORDER BY seq_no, nonce, mine_duration)
"""


def mining_backlog(ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per chain, how long sealed batches had to wait for the miner.

    Batch i is ready after i intervals and is mined once the batch before it
    has ended. With ``lead`` = the time at which batch i is ready less the
    mining time of all batches before it, its wait is the largest lead so far
    less its own. Both running values are stitched from pieces of a chain, so
    no task orders a whole chain. Exact copies of a stored row count once;
    texts are compared by their SHA-256."""
    blocks = (ledger.where(F.col("seq_no") > 0).withColumn("text", F.sha2("text", 256))
              .select(*LEDGER_COLUMNS).distinct())
    ready = F.col("rank") * F.col("interval_s")
    mined_before = F.col("running_total") - F.col("mine_duration")
    steps = (cumulative_mine_duration(blocks).join(feeds.select("feed_id", "interval_s"), "feed_id")
             .select("feed_id", "rank", (ready - mined_before).alias("lead"), chain_piece()))
    before = Window.partitionBy("feed_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (steps.groupBy("feed_id", "part").agg(F.max("lead").alias("highest"))
               .select("feed_id", "part", F.max("highest").over(before).alias("highest_before")))
    so_far = Window.partitionBy("feed_id", "part").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waits = (steps.withColumn("highest", F.max("lead").over(so_far)).join(earlier, ["feed_id", "part"])
             .select("feed_id", "rank", (F.greatest("highest", "highest_before") - F.col("lead")).alias("wait")))
    return waits.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("blocks"), F.count(F.when(F.col("wait") > 0, 1)).alias("delayed_blocks"),
        F.max("wait").alias("max_wait_s"), F.max_by("wait", "rank").alias("last_wait_s"))


MINING_BACKLOG_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM ledger_blocks WHERE seq_no > 0),
b AS (SELECT feed_id, mine_duration, interval_s::BIGINT AS interval_s,
             row_number() OVER (PARTITION BY feed_id ORDER BY seq_no, nonce, mine_duration) AS i
      FROM d JOIN feeds USING (feed_id)),
w AS (SELECT feed_id, i, 0::BIGINT AS wait, interval_s + mine_duration AS ended FROM b WHERE i = 1
      UNION ALL
      SELECT b.feed_id, b.i, greatest(w.ended - b.i * b.interval_s, 0),
             greatest(w.ended, b.i * b.interval_s) + b.mine_duration
      FROM w JOIN b ON b.feed_id = w.feed_id AND b.i = w.i + 1)
SELECT feed_id, count(*) AS blocks, count(*) FILTER (WHERE wait > 0) AS delayed_blocks,
       max(wait) AS max_wait_s, arg_max(wait, i) AS last_wait_s
FROM w GROUP BY feed_id
"""


def slowest_blocks(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Top k slowest-mined rows of every chain."""
    return (_ranked(ledger.select(*RECORD_COLUMNS), F.col("mine_duration").desc(), "seq_no", "nonce")
            .where(F.col("rank") <= F.lit(k))
            .select("feed_id", "rank", *BLOCK_ORDER))


SLOWEST_BLOCKS_SQL = """
SELECT * FROM (
  SELECT feed_id,
         row_number() OVER (PARTITION BY feed_id ORDER BY mine_duration DESC, seq_no, nonce) AS rank,
         seq_no, nonce, mine_duration
  FROM ledger_blocks) WHERE rank <= 10
"""


def nonce_histogram(ledger: DataFrame) -> DataFrame:
    """Rows per (difficulty, floor(log2(nonce + 1)))."""
    return (ledger.groupBy("difficulty", log2_bucket("nonce").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("blocks")))


NONCE_HISTOGRAM_SQL = """
SELECT difficulty, (length(bin(nonce + 1)) - 1)::INTEGER AS bucket, count(*) AS blocks
FROM ledger_blocks GROUP BY ALL
"""


def leading_zero_histogram(ledger: DataFrame) -> DataFrame:
    """Rows per (chain, number of leading zeros of the stored hash)."""
    return (ledger.where(F.col("hash").isNotNull())
            .groupBy("feed_id", leading_zeros("hash").alias("zeros"))
            .agg(F.count(F.lit(1)).alias("blocks")))


LEADING_ZERO_HISTOGRAM_SQL = """
SELECT feed_id, (length(hash) - length(ltrim(hash, '0')))::INTEGER AS zeros, count(*) AS blocks
FROM ledger_blocks WHERE hash IS NOT NULL GROUP BY ALL
"""


def mining_time_regression(ledger: DataFrame) -> DataFrame:
    """Least-squares line mine_duration ~ nonce per chain. Population
    covariance and variance merge partially, so the fit is one pass."""
    agg = ledger.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("nonce", "mine_duration").alias("cxy"),
        F.var_pop("nonce").alias("vx"),
        F.avg(F.col("nonce").cast("double")).alias("mx"),
        F.avg(F.col("mine_duration").cast("double")).alias("my"),
        (F.min("nonce") < F.max("nonce")).alias("varies"),
    )
    slope = F.when(F.col("varies"), F.col("cxy") / F.col("vx"))
    return (agg.withColumn("slope", slope)
            .withColumn("intercept", F.when(F.col("slope").isNull(), F.col("my"))
                        .otherwise(F.col("my") - F.col("slope") * F.col("mx")))
            .select("feed_id", "n", "slope", "intercept"))


MINING_TIME_REGRESSION_SQL = """
SELECT feed_id, count(*) AS n,
       CASE WHEN var_pop(nonce) > 0 THEN covar_pop(nonce, mine_duration) / var_pop(nonce) END AS slope,
       CASE WHEN var_pop(nonce) > 0
            THEN avg(mine_duration) - covar_pop(nonce, mine_duration) / var_pop(nonce) * avg(nonce)
            ELSE avg(mine_duration) END AS intercept
FROM ledger_blocks GROUP BY feed_id
"""
