"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; a policy is a versioned set of rules, applied as
a mask over those bits. Trying another policy, or asking what a single rule
costs, reads the small ledger and never the texts again.

Words are separated by ASCII white space. NULL text has no words and fails
the length rule. Repeated rows are judged each on its own. Texts of any length
are judged as a whole, within the task that reads them. An empty table gives an
empty ledger. Other columns of the documents, whatever their names, are left
alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"

# name -> condition under which a document fails; a rule's place is its bit,
# so new rules go to the end
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
}
BASE_RULES = ("few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


LENGTH_AND_REPETITION = Policy(1, BASE_RULES)
ALL_RULES = Policy(2, tuple(RULES))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _steps(last: Column) -> Column:
    return F.sequence(F.lit(0), last)


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Number of words inside ``size``-word windows that occur at least twice.

    Each window becomes one long: its hash, with the lowest bits (as many as
    the text's length needs) replaced by its position. In sorted order, equal
    windows are neighbours, and the sort runs on primitive values. Neighbours
    with equal hashes count if their words are equal too, since a long text
    leaves few bits to the hash."""

    def windows(words: Column, bits: Column) -> Column:
        return F.sort_array(F.transform(
            _steps(F.size(words) - size),
            lambda i: F.call_function("shiftleft", F.call_function(
                "shiftright", F.xxhash64(*(F.get(words, i + k) for k in range(size))), bits), bits)
            .bitwiseOR(i.cast("long"))))

    def repeated(words: Column, keys: Column, bits: Column) -> Column:
        hashed = lambda x: F.call_function("shiftright", x, bits)
        place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

        def same(x: Column, y: Column) -> Column:
            equal = hashed(x) == hashed(y)
            for k in range(size):
                equal = equal & (F.get(words, place(x) + k) == F.get(words, place(y) + k))
            return F.coalesce(equal, F.lit(False))

        found = F.filter(keys, lambda x, k: same(x, F.get(keys, k + 1)) | same(x, F.get(keys, k - 1)))
        return F.sort_array(F.transform(found, place))

    def covered(starts: Column) -> Column:
        gaps = F.transform(_steps(F.size(starts) - 2),
                           lambda k: F.least(F.get(starts, k + 1) - F.get(starts, k), F.lit(size)))
        return F.when(F.size(starts) < 2, 0).otherwise(F.aggregate(gaps, F.lit(size), lambda total, gap: total + gap))

    def count(words: Column) -> Column:
        bits = F.ceil(F.log2(F.size(words))).cast("int")
        return _let(bits, lambda b: _let(_let(windows(words, b), lambda keys: repeated(words, keys, b)), covered))

    return _let(words, lambda w: F.when(F.size(w) <= size, 0).otherwise(count(w))).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc`` (the document's own columns as a
    struct), the measurements and ``failed``, a bit for every rule of RULES."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce("text", F.lit("")).alias("body"))
    rows = (rows.withColumn("words", F.array_remove(F.split("body", WORD_BREAK), ""))
            .withColumn("lines", F.filter(F.split("body", "\n"), lambda x: x.rlike("[^ \\t-\\r]"))))
    measured = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))
    bits = [F.when(F.expr(fails), 1 << bit).otherwise(0) for bit, fails in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed", total.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def accepted(docs: DataFrame, policy: Policy = ALL_RULES) -> DataFrame:
    """The documents that pass ``policy``, with their own columns."""
    return ledger(docs).where(passes(policy)).select("doc.*")


def ablation(ledger_rows: DataFrame, policy: Policy = ALL_RULES) -> DataFrame:
    """What each rule of ``policy`` does: how many documents fail it, and how
    many the policy would keep if only this rule were dropped. Works on
    counts per distinct bit set, of which there are few."""
    counts = ledger_rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(policy.version).alias("policy"), F.lit(rule).alias("rule"),
                               F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in policy.rules))
    return (counts.select("failed", "n", F.explode(rules).alias("r"))
            .groupBy("r.policy", "r.rule")
            .agg(F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_failed_only_this")))
