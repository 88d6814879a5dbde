"""Finding benchmark passages in training documents, reworded ones included.

A spaced seed is a fixed mask over consecutive tokens that looks at some
positions and ignores the others, so a substituted token at an ignored place
still gives the same hash. Seeds of every document position are looked up
among the benchmark's seeds; around each hit, the document and the benchmark
item are laid side by side and compared token by token. A document is
contaminated when ``MIN_SAME`` of ``WINDOW`` consecutive tokens agree.

Benchmark items of fewer than ``MIN_SAME`` tokens match where a document holds
all their tokens in a row. Those of fewer than ``ALONE`` tokens, such as "Yes",
occur in any text, so they match only where they make up a whole line.

Tokens are runs of letters and digits, in lower case; in scripts without
spaces between words, every character is a token. NULL and empty texts match
nothing. Repeated benchmark rows give repeated item ids only once, and so do
repeated documents; documents with equal or NULL doc_id but other texts are told
apart. Long texts are searched as a whole. An empty table on either side gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockseal.llm.worker import stored

UNSPACED = "".join(f"\\p{{Is{script}}}" for script in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar",
    "Tai_Le", "New_Tai_Lue", "Tai_Tham", "Tai_Viet", "Javanese", "Balinese"))
# all of these scripts lie above U+0DFF, which spares most letters the lookup
TOKEN = f"[\\p{{L}}\\p{{N}}&&[\\x00-\\u0dff[^{UNSPACED}]]]+|[\\p{{L}}\\p{{N}}&&[{UNSPACED}]]"
# 1: the token counts, 0: it is ignored. Wherever WINDOW - MIN_SAME tokens of a
# window are substituted, at least one mask fits between them
MASKS = ("1111011", "11001111", "1110100011", "1100010111", "110000010111")
WINDOW = 13
MIN_SAME = 10
ALONE = 4
# benchmark seeds are broadcast up to this many rows; larger ones are shuffled
BROADCAST_ROWS = 1_000_000


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)


def _seeds(tokens: Column, at: Column, masks: tuple[str, ...]) -> Column:
    """The hash of every mask that fits at a position (others are NULL)."""
    return F.array(*(
        F.when(at + len(mask) <= F.size(tokens),
               F.xxhash64(F.lit(int(mask, 2)), *(F.get(tokens, at + k) for k, used in enumerate(mask) if used == "1")))
        for mask in masks))


def _seed_rows(rows: DataFrame, prefix: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per position and mask of ``tokens``."""
    last = F.size("tokens") - min(map(len, masks))
    return (rows.withColumn(f"{prefix}_at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
            .withColumn("seed", F.explode(_seeds(F.col("tokens"), F.col(f"{prefix}_at"), masks)))
            .where(F.col("seed").isNotNull()))


def _agreement() -> Column:
    """Most equal tokens in any WINDOW places of the aligned passages."""
    same = F.zip_with("passage", "item_part", lambda a, b: (a == b).cast("int"))
    best = lambda flags: F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(flags) - WINDOW + 1, F.lit(1))),
        lambda k: F.aggregate(F.slice(flags, k, WINDOW), F.lit(0), lambda n, x: n + x)))
    return F.element_at(F.transform(F.array(same), best), 1)


def _whole_lines(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Places where an item makes up a whole line."""
    lines = texts.select("doc_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    hits = (lines.select("doc_key", "line_no", _tokens(F.col("line")).alias("tokens"))
            .join(items, "tokens").select("doc_key", "item_id", "item_key", "line_no", "tokens"))
    before = F.size(_tokens(F.call_function("substring_index", F.col("text"), F.lit("\n"), F.col("line_no"))))
    return (texts.join(hits, "doc_key").dropDuplicates(["doc_key", "item_key", "line_no"])
            .select("doc_key", "doc_id", "item_id", before.alias("doc_start"), F.size("tokens").alias("n_same"),
                    F.col("tokens").alias("passage")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Contaminated places: doc_id, item_id, doc_start (token at which the
    aligned passage begins), n_same (equal tokens in its best window) and
    passage (the aligned tokens of the document)."""
    return _overlaps(docs, benchmark, broadcast_rows).drop("doc_key")


def _doc_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _overlaps(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``benchmark_overlaps`` with the key of each document's id and text."""
    # ids may repeat with other texts, so the keys cover both
    items = (benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item_key"), _tokens(F.col("text")).alias("tokens"))
             .dropDuplicates(["item_key"]))
    texts = docs.select("doc_id", _doc_key().alias("doc_key"), "text")
    n_tokens = F.size("tokens")
    sizes = [n for n, in items.select(n_tokens).where(n_tokens.between(1, MIN_SAME - 1)).distinct().collect()]
    short = [n for n in sizes if n >= ALONE]
    item_seeds = reduce(DataFrame.union, [
        _seed_rows(items.where(n_tokens >= MIN_SAME), "item", MASKS),
        *(_seed_rows(items.where(n_tokens == n), "item", ("1" * n,)) for n in short)]).select("seed", "item_key", "item_at")
    doc_seeds = _seed_rows(texts.withColumn("tokens", _tokens(F.col("text"))), "doc",
                           (*MASKS, *("1" * n for n in short))).select("seed", "doc_key", "doc_at")
    if item_seeds.count() <= broadcast_rows:
        item_seeds = F.broadcast(item_seeds)
    # only seeds and places meet; texts come back for the hits, and all hits of
    # one alignment describe the same two passages
    hits = stored(doc_seeds.join(item_seeds, "seed")
                  .select("doc_key", "item_key", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
                  .groupBy("doc_key").agg(F.collect_list(F.struct("item_key", "shift")).alias("hits")), "benchmark-hits")
    shift, size = F.col("shift"), F.size("item_tokens")
    found = (texts.join(hits, "doc_key").dropDuplicates(["doc_key"])
             .select("doc_key", "doc_id", _tokens(F.col("text")).alias("tokens"), "hits")
             .select("doc_key", "doc_id", "tokens", F.inline("hits"))
             .join(items.withColumnRenamed("tokens", "item_tokens"), "item_key")
             .select("doc_key", "doc_id", "item_id", "shift", F.least(size, F.lit(MIN_SAME)).alias("min_same"),
                     F.slice("tokens", F.greatest(shift, F.lit(0)) + 1, size + F.least(shift, F.lit(0))).alias("passage"),
                     F.slice("item_tokens", F.greatest(-shift, F.lit(0)) + 1, size).alias("item_part"))
             .withColumn("item_part", F.slice("item_part", F.lit(1), F.size("passage")))
             .withColumn("n_same", _agreement())
             .where(F.col("n_same") >= F.col("min_same"))
             .select("doc_key", "doc_id", "item_id", F.greatest("shift", F.lit(0)).alias("doc_start"), "n_same", "passage"))
    if short != sizes:
        found = found.union(_whole_lines(texts, items.where(n_tokens.between(1, ALONE - 1))))
    return found


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage."""
    found = _overlaps(docs, benchmark).select("doc_key").distinct()
    return docs.join(found, _doc_key() == found["doc_key"], "left_anti")
