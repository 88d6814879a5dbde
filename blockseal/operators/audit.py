"""Integrity checks over the stored ledger.

A block is sound when its stored hash equals the digest of its fields and
meets its difficulty; it is linked when a stored block of the same chain one
sequence number lower carries the hash it names as previous. All checks are
joins and aggregations keyed by (feed_id, seq_no, hash), so a chain holding
most of the blocks still spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockseal.functions.columns import GENESIS_PREVIOUS_HASH, block_digest, meets_difficulty
from blockseal.operators.ledger_stats import chain_heads, chain_piece
from blockseal.schemas import LEDGER_COLUMNS
from blockseal.session import checkpointed

HEX_PREFIX_PATTERN = r"\A[0-9a-fA-F]{1,64}\z"


def _false_if_null(c):
    return F.coalesce(c, F.lit(False))


def with_soundness(ledger: DataFrame) -> DataFrame:
    """Add hash_ok and difficulty_ok; a check needing a NULL field is false."""
    digest = block_digest("seq_no", "text", "nonce", "previous_hash")
    return (ledger
            .withColumn("hash_ok", _false_if_null(F.col("hash") == digest))
            .withColumn("difficulty_ok", _false_if_null(meets_difficulty("hash", "difficulty"))))


def _is_genesis_link():
    return (F.col("seq_no") == F.lit(0)) & (F.col("previous_hash") == F.lit(GENESIS_PREVIOUS_HASH))


def chain_audit(ledger: DataFrame) -> DataFrame:
    """One row per stored row with a hash: hash_ok, difficulty_ok, link_ok
    and valid. Repeats stay repeated: the predecessor side is made distinct
    before the join, so the join never multiplies rows."""
    audited = with_soundness(ledger.where(F.col("hash").isNotNull()))
    predecessors = (ledger.where(F.col("hash").isNotNull())
                    .select("feed_id",
                            (F.col("seq_no") + F.lit(1)).alias("seq_no"),
                            F.col("hash").alias("previous_hash"))
                    .distinct()
                    .withColumn("has_pred", F.lit(True)))
    joined = audited.join(predecessors, ["feed_id", "seq_no", "previous_hash"], "left")
    link_ok = _false_if_null(_is_genesis_link()) | F.col("has_pred").isNotNull()
    return (joined.withColumn("link_ok", link_ok)
            .withColumn("valid", F.col("hash_ok") & F.col("difficulty_ok") & F.col("link_ok"))
            .select("feed_id", "seq_no", "nonce", "hash", "hash_ok", "difficulty_ok", "link_ok", "valid"))


CHAIN_AUDIT_SQL = """
SELECT *, hash_ok AND difficulty_ok AND link_ok AS valid FROM (
  SELECT l.feed_id, l.seq_no, l.nonce, l.hash,
         coalesce(l.hash = sha256(l.seq_no::VARCHAR || l.text || l.nonce::VARCHAR || l.previous_hash),
                  false) AS hash_ok,
         coalesce(starts_with(l.hash, repeat('0', l.difficulty)), false) AS difficulty_ok,
         coalesce(l.seq_no = 0 AND l.previous_hash = '0', false)
           OR EXISTS (SELECT 1 FROM ledger_blocks p WHERE p.feed_id = l.feed_id
                      AND p.seq_no = l.seq_no - 1 AND p.hash = l.previous_hash) AS link_ok
  FROM ledger_blocks l WHERE l.hash IS NOT NULL)
"""


def chain_resume_check(ledger: DataFrame) -> DataFrame:
    """Per chain, the hash its next block links to and whether that head is
    sound: "valid", "broken", or "no_hash" for heads without a hash, after
    which the next block links to "0". The audit reads the top two blocks of
    every chain only: a head's own checks need no more."""
    heads = chain_heads(ledger).select("feed_id", "head_seq_no", "next_seq_no", "head_hash")
    top = (ledger.join(heads.select("feed_id", "head_seq_no"), "feed_id")
           .where(F.col("seq_no") >= F.col("head_seq_no") - 1).select(*LEDGER_COLUMNS))
    sound = (chain_audit(top).where("valid")
             .select("feed_id", F.col("seq_no").alias("head_seq_no"), F.col("hash").alias("head_hash"))
             .distinct().withColumn("sound", F.lit(True)))
    return (heads.join(sound, ["feed_id", "head_seq_no", "head_hash"], "left")
            .select("feed_id", "next_seq_no",
                    F.coalesce("head_hash", F.lit(GENESIS_PREVIOUS_HASH)).alias("next_previous_hash"),
                    F.when(F.col("head_hash").isNull(), "no_hash").when(F.col("sound"), "valid")
                    .otherwise("broken").alias("status")))


CHAIN_RESUME_CHECK_SQL = f"""
WITH a AS ({CHAIN_AUDIT_SQL}),
h AS (SELECT feed_id, max(seq_no) AS top FROM ledger_blocks GROUP BY feed_id),
n AS (SELECT h.feed_id, h.top, min(l.hash) AS hash FROM h JOIN ledger_blocks l
      ON l.feed_id = h.feed_id AND l.seq_no = h.top GROUP BY ALL)
SELECT feed_id, top + 1 AS next_seq_no, coalesce(hash, '0') AS next_previous_hash,
       CASE WHEN hash IS NULL THEN 'no_hash'
            WHEN EXISTS (SELECT 1 FROM a WHERE a.feed_id = n.feed_id AND a.seq_no = n.top
                         AND a.hash = n.hash AND a.valid) THEN 'valid' ELSE 'broken' END AS status
FROM n
"""


def chain_gaps(ledger: DataFrame) -> DataFrame:
    """Maximal runs of sequence numbers in [0, head] that no stored row has.

    The distinct stored numbers (plus a -1 sentinel per chain, exposing a
    gap before the first row) are cut into pieces of a fixed length, so a
    long chain is split over many partitions. Inside a piece each number
    looks up its successor with ``lead``; the last number of a piece takes
    the first number of the chain's next piece, found in a small table with
    one row per piece."""
    present = ledger.where(F.col("seq_no") >= 0).select("feed_id", "seq_no").distinct()
    sentinel = ledger.select("feed_id").distinct().withColumn("seq_no", F.lit(-1).cast("bigint"))
    ordered = present.unionByName(sentinel).select("*", chain_piece())
    firsts = ordered.groupBy("feed_id", "part").agg(F.min("seq_no").alias("first_seq"))
    following = firsts.select(
        "feed_id", "part",
        F.lead("first_seq").over(Window.partitionBy("feed_id").orderBy("part")).alias("next_piece"))
    steps = (ordered.withColumn("next_in_piece",
                                F.lead("seq_no").over(Window.partitionBy("feed_id", "part").orderBy("seq_no")))
             .join(following, ["feed_id", "part"])
             .withColumn("next_seq", F.coalesce("next_in_piece", "next_piece")))
    return (steps.where(F.col("next_seq") - F.col("seq_no") > 1)
            .select("feed_id",
                    (F.col("seq_no") + 1).alias("gap_start"),
                    (F.col("next_seq") - 1).alias("gap_end"),
                    (F.col("next_seq") - F.col("seq_no") - 1).alias("missing")))


CHAIN_GAPS_SQL = """
WITH p AS (SELECT DISTINCT feed_id, seq_no FROM ledger_blocks WHERE seq_no >= 0
           UNION SELECT DISTINCT feed_id, -1 FROM ledger_blocks),
s AS (SELECT feed_id, seq_no, lead(seq_no) OVER (PARTITION BY feed_id ORDER BY seq_no) AS nxt FROM p)
SELECT feed_id, seq_no + 1 AS gap_start, nxt - 1 AS gap_end, nxt - seq_no - 1 AS missing
FROM s WHERE nxt - seq_no > 1
"""


def duplicate_blocks(ledger: DataFrame) -> DataFrame:
    """Sequence numbers stored more than once per chain. Rows are first
    grouped on all columns (NULLs equal), so each distinct variant is one
    partial-aggregated row before the per-(feed_id, seq_no) count."""
    variants = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (variants.groupBy("feed_id", "seq_no")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("variants"),
                 F.count_distinct("hash").alias("distinct_hashes"))
            .where(F.col("rows") >= 2))


DUPLICATE_BLOCKS_SQL = """
WITH v AS (SELECT feed_id, seq_no, hash, count(*) AS copies FROM ledger_blocks
           GROUP BY feed_id, seq_no, nonce, mine_duration, hash, previous_hash, text, difficulty, batch_id)
SELECT feed_id, seq_no, sum(copies)::BIGINT AS rows, count(*) AS variants,
       count(DISTINCT hash) AS distinct_hashes
FROM v GROUP BY feed_id, seq_no HAVING sum(copies) >= 2
"""


def orphan_blocks(ledger: DataFrame) -> DataFrame:
    """Blocks whose previous_hash is no stored hash of their chain."""
    candidates = ledger.where((F.col("seq_no") > 0) & F.col("previous_hash").isNotNull())
    stored = (ledger.where(F.col("hash").isNotNull())
              .select("feed_id", F.col("hash").alias("previous_hash")).distinct())
    return (candidates.join(stored, ["feed_id", "previous_hash"], "left_anti")
            .select("feed_id", "seq_no", "hash", "previous_hash").distinct())


ORPHAN_BLOCKS_SQL = """
SELECT DISTINCT feed_id, seq_no, hash, previous_hash FROM ledger_blocks l
WHERE seq_no > 0 AND previous_hash IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger_blocks p WHERE p.feed_id = l.feed_id AND p.hash = l.previous_hash)
"""


def fork_points(ledger: DataFrame) -> DataFrame:
    """Hashes that two or more distinct (seq_no, hash) children name as
    their predecessor, with the smallest seq_no storing that hash."""
    children = (ledger.where(F.col("previous_hash").isNotNull())
                .select("feed_id", F.col("previous_hash").alias("parent_hash"), "seq_no", "hash")
                .distinct()
                .groupBy("feed_id", "parent_hash").agg(F.count(F.lit(1)).alias("children"))
                .where(F.col("children") >= 2))
    parents = (ledger.where(F.col("hash").isNotNull())
               .groupBy("feed_id", F.col("hash").alias("parent_hash"))
               .agg(F.min("seq_no").alias("parent_seq_no")))
    return (children.join(parents, ["feed_id", "parent_hash"], "left")
            .select("feed_id", "parent_hash", "parent_seq_no", "children"))


FORK_POINTS_SQL = """
WITH c AS (SELECT feed_id, previous_hash AS parent_hash, count(*) AS children
           FROM (SELECT DISTINCT feed_id, previous_hash, seq_no, hash FROM ledger_blocks
                 WHERE previous_hash IS NOT NULL)
           GROUP BY ALL HAVING count(*) >= 2)
SELECT c.feed_id, c.parent_hash,
       (SELECT min(p.seq_no) FROM ledger_blocks p WHERE p.feed_id = c.feed_id AND p.hash = c.parent_hash)
         AS parent_seq_no,
       c.children
FROM c
"""


def longest_valid_chain(ledger: DataFrame, materialize=None) -> DataFrame:
    """Height and head hash of the longest fully valid chain from genesis.

    Sound blocks form a forest: each points at its predecessor key
    (feed_id, seq_no - 1, previous_hash). A block is reachable from genesis
    when every pointer on its path resolves to a sound block. Pointer jumping
    resolves all paths in O(log height) rounds of one self-join each, instead
    of one round per block height. Two sound rows may share a hash and name
    different predecessors; each keeps its own path. ``materialize`` (DataFrame -> DataFrame)
    cuts the lineage between rounds; by default ``DataFrame.checkpoint``.
    """
    cut = materialize or checkpointed
    sound = (with_soundness(ledger.where(F.col("hash").isNotNull()))
             .where(F.col("hash_ok") & F.col("difficulty_ok"))
             .select("feed_id", "seq_no", "hash", "previous_hash").distinct())
    keys = sound.select(F.col("feed_id").alias("k_feed"), F.col("seq_no").alias("k_seq"),
                        F.col("hash").alias("k_hash"), F.lit(True).alias("parent_found")).distinct()
    # status: 1 reaches genesis, 0 broken, NULL still pending with target (t_seq, t_hash)
    linked = sound.join(keys, (F.col("feed_id") == F.col("k_feed"))
                        & (F.col("k_seq") == F.col("seq_no") - 1)
                        & (F.col("k_hash") == F.col("previous_hash")), "left")
    state = linked.select(
        "feed_id", "seq_no", "hash",
        F.when(_is_genesis_link(), F.lit(1)).when(F.col("parent_found").isNull(), F.lit(0)).alias("status"),
        (F.col("seq_no") - 1).alias("t_seq"), F.col("previous_hash").alias("t_hash"))
    state = cut(state)
    while state.where(F.col("status").isNull()).limit(1).count() > 0:
        targets = state.select("feed_id", F.col("seq_no").alias("t_seq"), F.col("hash").alias("t_hash"),
                               F.col("status").alias("t_status"),
                               F.col("t_seq").alias("n_seq"), F.col("t_hash").alias("n_hash"))
        pending = state.where(F.col("status").isNull()).drop("status")
        done = state.where(F.col("status").isNotNull())
        stepped = (pending.join(targets, ["feed_id", "t_seq", "t_hash"], "left")
                   .select("feed_id", "seq_no", "hash",
                           F.coalesce(F.col("t_status"),
                                      F.when(F.col("n_seq").isNull() & F.col("t_status").isNull()
                                             & F.col("n_hash").isNull(), F.lit(0))).alias("status"),
                           F.col("n_seq").alias("t_seq"), F.col("n_hash").alias("t_hash")))
        state = cut(done.unionByName(stepped).distinct())
    best = (state.where(F.col("status") == 1)
            .groupBy("feed_id").agg(F.min(F.struct((-F.col("seq_no")).alias("neg"), "hash")).alias("b")))
    feeds = ledger.select("feed_id").distinct()
    return (feeds.join(best, "feed_id", "left")
            .select("feed_id",
                    F.coalesce(-F.col("b.neg"), F.lit(-1).cast("bigint")).alias("valid_height"),
                    F.col("b.hash").alias("head_hash")))


LONGEST_VALID_CHAIN_SQL = """
WITH RECURSIVE sound AS (
  SELECT DISTINCT feed_id, seq_no, hash, previous_hash FROM ledger_blocks
  WHERE hash IS NOT NULL
    AND hash = sha256(seq_no::VARCHAR || text || nonce::VARCHAR || previous_hash)
    AND starts_with(hash, repeat('0', difficulty))
), reach(feed_id, seq_no, hash) AS (
  SELECT feed_id, seq_no, hash FROM sound WHERE seq_no = 0 AND previous_hash = '0'
  UNION
  SELECT s.feed_id, s.seq_no, s.hash FROM reach r JOIN sound s
    ON s.feed_id = r.feed_id AND s.seq_no = r.seq_no + 1 AND s.previous_hash = r.hash
), best AS (
  SELECT feed_id, max(seq_no) AS h FROM reach GROUP BY feed_id
)
SELECT f.feed_id, coalesce(b.h, -1) AS valid_height,
       (SELECT min(r.hash) FROM reach r WHERE r.feed_id = f.feed_id AND r.seq_no = b.h) AS head_hash
FROM (SELECT DISTINCT feed_id FROM ledger_blocks) f LEFT JOIN best b USING (feed_id)
"""


def block_by_hash_prefix(ledger: DataFrame, prefix: str) -> DataFrame:
    """Stored rows whose hash starts with ``prefix`` (1 to 64 hex
    characters), ignoring ASCII case on both sides."""
    import re

    if not re.fullmatch(HEX_PREFIX_PATTERN.replace(r"\A", "^").replace(r"\z", "$"), prefix):
        raise ValueError(f"prefix must be 1 to 64 hex characters, got {prefix!r}")
    return (ledger.where(F.col("hash").isNotNull()
                         & F.startswith(F.lower("hash"), F.lit(prefix.lower())))
            .select("feed_id", "seq_no", "nonce", "hash"))


BLOCK_BY_HASH_PREFIX_SQL = """
SELECT feed_id, seq_no, nonce, hash FROM ledger_blocks
WHERE hash IS NOT NULL AND starts_with(lower(hash), '000')
"""


def ledger_feed_mismatch(ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """Blocks of an unknown feed, or mined at a difficulty other than their
    feed's (legacy rows, with NULL difficulty, never mismatch)."""
    settings = feeds.select("feed_id", F.col("difficulty").alias("feed_difficulty"),
                            F.lit(True).alias("known"))
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_feed"))
              .when(F.col("difficulty").isNotNull()
                    & (F.col("difficulty") != F.col("feed_difficulty")), F.lit("difficulty_mismatch")))
    return (ledger.select("feed_id", "seq_no", "difficulty").distinct()
            .join(settings, "feed_id", "left")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("feed_id", "seq_no", "difficulty", "reason"))


LEDGER_FEED_MISMATCH_SQL = """
SELECT DISTINCT l.feed_id, l.seq_no, l.difficulty,
       CASE WHEN f.feed_id IS NULL THEN 'unknown_feed' ELSE 'difficulty_mismatch' END AS reason
FROM ledger_blocks l LEFT JOIN feeds f USING (feed_id)
WHERE f.feed_id IS NULL OR (l.difficulty IS NOT NULL AND l.difficulty <> f.difficulty)
"""


def audit_summary(ledger: DataFrame) -> DataFrame:
    """One health row per chain: failing checks, missing and repeated
    sequence numbers."""
    audit = chain_audit(ledger).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("audited"),
        F.count(F.when(~F.col("hash_ok"), 1)).alias("bad_hash"),
        F.count(F.when(~F.col("difficulty_ok"), 1)).alias("bad_difficulty"),
        F.count(F.when(~F.col("link_ok"), 1)).alias("bad_link"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
    )
    per_seq = ledger.groupBy("feed_id", "seq_no").agg(F.count(F.lit(1)).alias("n"))
    shape = per_seq.groupBy("feed_id").agg(
        (F.max("seq_no") + 1 - F.count(F.when(F.col("seq_no") >= 0, 1))).alias("missing_seq"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeated_seq"),
    )
    counts = ["audited", "bad_hash", "bad_difficulty", "bad_link", "invalid"]
    out = shape.join(audit, "feed_id", "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out.select("feed_id", *counts,
                      F.greatest(F.col("missing_seq"), F.lit(0)).cast("bigint").alias("missing_seq"),
                      "repeated_seq")


AUDIT_SUMMARY_SQL = f"""
WITH a AS ({CHAIN_AUDIT_SQL}),
s AS (SELECT feed_id, count(*) AS audited,
             count(*) FILTER (WHERE NOT hash_ok) AS bad_hash,
             count(*) FILTER (WHERE NOT difficulty_ok) AS bad_difficulty,
             count(*) FILTER (WHERE NOT link_ok) AS bad_link,
             count(*) FILTER (WHERE NOT valid) AS invalid FROM a GROUP BY feed_id),
q AS (SELECT feed_id, seq_no, count(*) AS n FROM ledger_blocks GROUP BY ALL),
g AS (SELECT feed_id, greatest(max(seq_no) + 1 - count(*) FILTER (WHERE seq_no >= 0), 0) AS missing_seq,
             count(*) FILTER (WHERE n >= 2) AS repeated_seq FROM q GROUP BY feed_id)
SELECT g.feed_id, coalesce(s.audited, 0) AS audited, coalesce(s.bad_hash, 0) AS bad_hash,
       coalesce(s.bad_difficulty, 0) AS bad_difficulty, coalesce(s.bad_link, 0) AS bad_link,
       coalesce(s.invalid, 0) AS invalid, g.missing_seq::BIGINT AS missing_seq, g.repeated_seq
FROM g LEFT JOIN s USING (feed_id)
"""


def block_confirmations(ledger: DataFrame, materialize=None) -> DataFrame:
    """How deeply each block is buried: ``confirmations``, the blocks after it
    in its longest branch, and ``rewrite_attempts``, the hashes to expect for
    mining its most costly branch again, itself included.

    Branches are followed in steps that double each round: a table of links
    leads from a block to those 1, 2, 4, ... blocks on, so a chain of n blocks
    takes log2(n) rounds of joins. ``materialize`` as in
    ``longest_valid_chain``."""
    cut = materialize or checkpointed
    rows = ledger.where(F.col("hash").isNotNull())
    attempts = F.coalesce(F.pow(F.lit(16.0), F.max("difficulty")), F.lit(0.0))
    blocks = cut(rows.groupBy("feed_id", "seq_no", "hash").agg(attempts.alias("attempts"), F.collect_set("previous_hash").alias("previous"))
                 .withColumn("id", F.struct("feed_id", "seq_no", "hash")))
    after = blocks.select(F.col("id").alias("to"), "feed_id", F.explode("previous").alias("hash"), F.col("seq_no").alias("to_seq"))
    links = cut(blocks.select("id", "attempts", "feed_id", "hash", "seq_no").join(after, ["feed_id", "hash"])
                .where("to_seq > seq_no").select("id", "to", F.col("attempts").alias("cost")))
    # the best branches of fewer than ``step`` links
    best = blocks.select("id", F.lit(0).cast("bigint").alias("confirmations"), F.col("attempts").alias("rewrite_attempts"))
    step = 1
    while links.limit(1).count() > 0:
        onward = best.select(F.col("id").alias("to"), (F.col("confirmations") + step).alias("confirmations"), "rewrite_attempts")
        longer = links.join(onward, "to").select("id", "confirmations", (F.col("cost") + F.col("rewrite_attempts")).alias("rewrite_attempts"))
        best = cut(best.unionByName(longer).groupBy("id").agg(
            F.max("confirmations").alias("confirmations"), F.max("rewrite_attempts").alias("rewrite_attempts")))
        second = links.select(F.col("id").alias("to"), F.col("to").alias("end"), F.col("cost").alias("more"))
        links = cut(links.join(second, "to").groupBy("id", F.col("end").alias("to")).agg(F.max(F.col("cost") + F.col("more")).alias("cost")))
        step *= 2
    return best.select("id.*", "confirmations", "rewrite_attempts")


BLOCK_CONFIRMATIONS_SQL = """
WITH RECURSIVE blocks AS (
  SELECT feed_id, seq_no, hash, coalesce(pow(16.0::DOUBLE, max(difficulty)), 0) AS attempts
  FROM ledger_blocks WHERE hash IS NOT NULL GROUP BY ALL
), links AS (
  SELECT DISTINCT a.feed_id, a.seq_no, a.hash, b.seq_no AS to_seq, b.hash AS to_hash
  FROM blocks a JOIN ledger_blocks b ON b.feed_id = a.feed_id AND b.seq_no > a.seq_no AND b.previous_hash = a.hash AND b.hash IS NOT NULL
), branches AS (
  SELECT feed_id, seq_no, hash, seq_no AS end_seq, hash AS end_hash, 0::BIGINT AS n, attempts FROM blocks
  UNION
  SELECT r.feed_id, r.seq_no, r.hash, l.to_seq, l.to_hash, r.n + 1, r.attempts + b.attempts
  FROM branches r JOIN links l ON l.feed_id = r.feed_id AND l.seq_no = r.end_seq AND l.hash = r.end_hash
  JOIN blocks b ON b.feed_id = l.feed_id AND b.seq_no = l.to_seq AND b.hash = l.to_hash
)
SELECT feed_id, seq_no, hash, max(n) AS confirmations, max(attempts) AS rewrite_attempts
FROM branches GROUP BY feed_id, seq_no, hash
"""
