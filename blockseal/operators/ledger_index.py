"""Splitting sealed payloads back into the transactions they were made of.

A payload is a run of a feed's transactions without a separator: corpus lines,
each with the tag of its replay pass. Cut at every tag, a payload and the lines
of its corpus become pieces that match one by one, pass numbers aside. The
longest piece of a payload is looked up in the corpus to find where the run may
begin; each such place is then checked piece by piece. Equal payloads are
looked up once, so frequent short ones are no hot keys.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockseal.functions.columns import TAG_SEPARATOR, block_digest, strip_ws, tag_line
from blockseal.session import checkpointed

TAG = re.escape(TAG_SEPARATOR)


def sound_payloads(ledger: DataFrame) -> DataFrame:
    """feed_id, seq_no, hash and text of every block after genesis whose hash
    fits its fields."""
    sound = ledger.where((F.col("seq_no") > 0) & (F.col("hash") == block_digest("seq_no", "text", "nonce", "previous_hash")))
    return sound.groupBy("feed_id", "seq_no", "hash").agg(F.min("text").alias("text"))


def _placed_lines(corpus: DataFrame) -> DataFrame:
    """Stripped corpus lines with their place among the lines and the pieces of
    their corpus, and how many of both it has. Only numbers are put in order."""
    lines = corpus.select("corpus_id", "line_no", strip_ws("value").alias("body")).distinct()
    sizes = lines.select("corpus_id", "line_no", F.size(F.split("body", TAG)).cast("bigint").alias("pieces"))
    so_far = Window.partitionBy("corpus_id").orderBy("line_no")
    places = (sizes.withColumn("line_at", F.row_number().over(so_far).cast("bigint") - 1)
              .withColumn("piece_at", F.sum("pieces").over(so_far) - F.col("pieces")))
    totals = sizes.groupBy("corpus_id").agg(F.count("*").alias("all_lines"), F.sum("pieces").alias("all_pieces"))
    return lines.join(places, ["corpus_id", "line_no"]).join(totals, "corpus_id")


def _runs(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Where each of ``texts`` (corpus_id, digest, text) begins: the first line
    (``line_at``, counted through all passes) and the number of lines."""
    pieces = (lines.select("corpus_id", "all_lines", "all_pieces", "line_at", "piece_at", "pieces",
                           F.posexplode(F.split("body", TAG)).alias("i", "piece"))
              .select("corpus_id", "all_lines", "all_pieces", "line_at", (F.col("piece_at") + F.col("i")).alias("at"), "piece",
                      (F.col("i") == 0).alias("first"), (F.col("i") == F.col("pieces") - 1).alias("last")))
    # what follows the last tag is the pass number of the last line
    cut = (texts.withColumn("parts", F.split("text", TAG)).withColumn("n", F.size("parts").cast("bigint") - 1)
           .withColumn("last_pass", F.when(F.element_at("parts", -1).rlike(r"\A(0|[1-9][0-9]{0,17})\z"), F.element_at("parts", -1)).cast("bigint"))
           .where("n > 0 AND last_pass IS NOT NULL").drop("text"))
    longest = F.expr("array_max(transform(slice(parts, 1, int(n)), (p, i) -> struct(length(p) AS size, bigint(-i) AS back, p AS piece)))")
    # a piece after a tag begins with a pass number, unless the tag is part of a line
    readings = F.expr("""filter(transform(sequence(0, if(longest.back = 0, 0, length(regexp_extract(longest.piece, '^[0-9]{0,18}', 0)))),
        d -> struct(d > 0 OR longest.back = 0 AS first, substring(longest.piece, d + 1) AS piece, try_cast(left(longest.piece, d) AS bigint) AS pass)),
        r -> r.pass IS NULL OR r.pass BETWEEN last_pass - n AND last_pass)""")
    sought = (cut.withColumn("longest", longest).select("corpus_id", "digest", "n", "last_pass", (-F.col("longest.back")).alias("i"),
                                                        F.explode(readings).alias("r"))
              .select("corpus_id", "digest", "n", "last_pass", "i", "r.first", "r.piece"))
    anchor_pass = F.col("last_pass") - F.floor((F.col("at") + F.col("n") - 1 - F.col("i")) / F.col("all_pieces"))
    starts = (sought.join(pieces.select("corpus_id", "first", "piece", "at", "all_pieces"), ["corpus_id", "first", "piece"])
              .select("corpus_id", "digest", "n", "all_pieces", (anchor_pass * F.col("all_pieces") + F.col("at") - F.col("i")).alias("start"))
              .where("start >= 0").distinct())
    steps = (starts.withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
             .withColumn("at", (F.col("start") + F.col("i")) % F.col("all_pieces"))
             .withColumn("pass_before", F.expr("(start + i - 1) div all_pieces")).drop("all_pieces"))
    parts = cut.select("corpus_id", "digest", F.posexplode("parts").alias("i", "part")).withColumn("i", F.col("i").cast("bigint"))
    number = F.when(F.col("first") & (F.col("i") > 0), F.col("pass_before").cast("string")).otherwise("")
    fits = ((F.col("part") == F.concat(number, "piece")) & (F.col("first") | (F.col("i") > 0)) & (F.col("last") | (F.col("i") < F.col("n") - 1)))
    first_line = F.expr("(start div all_pieces) * all_lines + line_at")
    return (steps.join(pieces, ["corpus_id", "at"]).join(parts, ["corpus_id", "digest", "i"])
            .groupBy("corpus_id", "digest", "start", "n")
            .agg(F.count_if(fits).alias("fitting"), F.count_if("first").alias("lines"), F.max(F.when(F.col("i") == 0, first_line)).alias("line_at"))
            .where("fitting = n").groupBy("corpus_id", "digest").agg(F.min(F.struct("line_at", "lines")).alias("run")))


def split_payloads(payloads: DataFrame, feeds: DataFrame, corpus: DataFrame) -> DataFrame:
    """One row per transaction of ``payloads`` (see ``sound_payloads``): its
    position in the block, replay pass, corpus line and value. A text that fits
    in several places counts as the earliest. Texts that are no unbroken run of
    the feed's transactions give no row."""
    lines = checkpointed(_placed_lines(corpus))
    known = payloads.join(feeds.select("feed_id", "corpus_id"), "feed_id").withColumn("digest", F.sha2("text", 256))
    runs = _runs(known.select("corpus_id", "digest", "text").distinct(), lines)
    sizes = lines.select("corpus_id", "all_lines").distinct()
    placed = (known.drop("text").join(runs, ["corpus_id", "digest"]).join(sizes, "corpus_id")
              .select("corpus_id", "feed_id", "seq_no", "hash", "all_lines", "run.line_at",
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("run.lines") - 1)).alias("position"))
              .select("corpus_id", "feed_id", "seq_no", "hash", "position", F.expr("(line_at + position) div all_lines").alias("pass_no"),
                      ((F.col("line_at") + F.col("position")) % F.col("all_lines")).alias("line_at")))
    return placed.join(lines.select("corpus_id", "line_at", "line_no", "body"), ["corpus_id", "line_at"]).select(
        "feed_id", "seq_no", "hash", "position", "pass_no", "line_no", tag_line("body", "pass_no").alias("value"))
