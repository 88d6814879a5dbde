"""Operators over landed feed lines: cleaning, batching into block payloads
and delivery monitoring.

Senders deliver at least once, so a line_id may be stored several times as
identical copies. Every operator that counts lines first keeps one row per
line_id (a hash aggregation on line_id with map-side combine).

Payloads are built per (feed_id, window_start). Windows are aligned to the
epoch and sized by the feed's interval, so even a feed that sends most of
all lines is spread over many small groups; one group is one block payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockseal.functions.columns import (
    WHITESPACE_CLASS,
    epoch_micros,
    is_tagged,
    strip_ws,
    tag_body,
    tag_pass_no,
    utf8_bytes,
    whole_seconds_between,
    window_start_micros,
)

FEED_LINE_COLUMNS = ["line_id", "feed_id", "sender", "ts", "received_at", "value"]


def dedupe_feed_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line_id, keeping ``columns`` (all by default). Copies of
    a line_id are identical, so a distinct over the kept columns is one row
    per line_id: a hash aggregation that drops most copies before the
    shuffle (copies land close together), and lets the scan read only the
    kept columns."""
    cols = columns or FEED_LINE_COLUMNS
    if "line_id" not in cols:
        cols = ["line_id", *cols]
    return lines.select(*cols).distinct()


DEDUPE_FEED_LINES_SQL = "SELECT DISTINCT line_id, feed_id, sender, ts, received_at, value FROM feed_lines"

# Validation rules, checked in this order; a line is rejected by the first
# rule that fails.
REJECT_RULES = ["null_value", "empty_value", "unknown_feed", "carriage_return", "bad_tag", "clock_skew"]


def classify_feed_lines(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Deduplicated lines with a ``reason`` column: the first failing rule,
    or NULL for a line that passes. The feed lookup is a plain left join;
    Spark broadcasts the feed table only while its size stays under the
    broadcast threshold."""
    known = feeds.select("feed_id", F.lit(True).alias("_known")).distinct()
    v = F.col("value")
    reason = (F.when(v.isNull(), F.lit("null_value"))
              .when(v == F.lit(""), F.lit("empty_value"))
              .when(F.col("_known").isNull(), F.lit("unknown_feed"))
              .when(F.instr(v, "\r") > 0, F.lit("carriage_return"))
              .when(~is_tagged(v), F.lit("bad_tag"))
              .when(F.col("received_at") < F.col("ts"), F.lit("clock_skew")))
    return (dedupe_feed_lines(lines).join(known, "feed_id", "left")
            .withColumn("reason", reason).drop("_known"))


def validate_feed_lines(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return (classify_feed_lines(lines, feeds).where(F.col("reason").isNotNull())
            .select("line_id", "feed_id", "reason"))


VALIDATE_FEED_LINES_SQL = r"""
SELECT line_id, feed_id, reason FROM (
  SELECT l.line_id, l.feed_id,
    CASE WHEN l.value IS NULL THEN 'null_value'
         WHEN l.value = '' THEN 'empty_value'
         WHEN f.feed_id IS NULL THEN 'unknown_feed'
         WHEN strpos(l.value, chr(13)) > 0 THEN 'carriage_return'
         WHEN NOT regexp_full_match(l.value, '(?s)(.*) : suffix([0-9]+)') THEN 'bad_tag'
         WHEN l.received_at < l.ts THEN 'clock_skew' END AS reason
  FROM (SELECT DISTINCT * FROM feed_lines) l
  LEFT JOIN (SELECT DISTINCT feed_id FROM feeds) f USING (feed_id))
WHERE reason IS NOT NULL
"""


def usable_lines(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Deduplicated lines with a value, joined to their feed's settings;
    lines of unknown feeds drop out here."""
    settings = feeds.select("feed_id", "interval_s", "difficulty")
    kept = ["line_id", "feed_id", "ts", "received_at", "value"]
    return dedupe_feed_lines(lines, kept).where(F.col("value").isNotNull()).join(settings, "feed_id", "inner")


def window_lines(lines: DataFrame, feeds: DataFrame, time_col: str, distinct: bool = False) -> DataFrame:
    """``usable_lines`` with the start of their window, ``window_us``. Lines
    are dealt by window before copies are dropped, so that texts are shuffled
    once, and what is done per window next needs no further shuffle.
    ``distinct``: ``lines`` holds no copies."""
    settings = feeds.select("feed_id", "interval_s", "difficulty")
    dealt = (lines.select("line_id", "feed_id", "ts", "received_at", "value").where(F.col("value").isNotNull())
             .join(settings, "feed_id").withColumn("window_us", window_start_micros(time_col, "interval_s"))
             .repartition("feed_id", "window_us"))
    return dealt if distinct else dealt.distinct()


def ordered_concat(order_cols: list[str]):
    """Values concatenated with no separator in the order of order_cols
    (unique together, so the order is total)."""
    return F.expr(f"listagg(value, '') WITHIN GROUP (ORDER BY {', '.join(order_cols)})")


def window_payloads(lines: DataFrame, feeds: DataFrame, time_col: str, distinct: bool = False) -> DataFrame:
    """Block payloads per feed and epoch-aligned window of the feed's
    interval, by ``time_col`` (received_at: arrival batches; ts: event
    time). text is the values in (time_col, line_id) order."""
    keyed = window_lines(lines, feeds, time_col, distinct)
    late = F.col("received_at") > F.timestamp_micros(
        F.col("window_us") + F.col("interval_s").cast("bigint") * F.lit(1_000_000))
    return (keyed.groupBy("feed_id", "window_us")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 ordered_concat([time_col, "line_id"]).alias("text"),
                 F.first("interval_s").alias("interval_s"),
                 F.first("difficulty").alias("difficulty"))
            .withColumn("window_start", F.timestamp_micros("window_us"))
            .drop("window_us"))


def feed_window_payloads(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Arrival-time (received_at) batches of each feed and their payloads."""
    return (window_payloads(lines, feeds, "received_at")
            .select("feed_id", "window_start", "lines", "text", utf8_bytes("text").alias("bytes")))


_WINDOW_SQL = """
WITH l AS (SELECT DISTINCT d.*, f.interval_s FROM feed_lines d JOIN feeds f USING (feed_id)
           WHERE d.value IS NOT NULL),
w AS (SELECT *, epoch_us({t}) - epoch_us({t}) % (interval_s::BIGINT * 1000000) AS wus FROM l)
"""

FEED_WINDOW_PAYLOADS_SQL = _WINDOW_SQL.format(t="received_at") + """
SELECT feed_id, to_timestamp(wus // 1000000) AS window_start, count(*) AS lines,
       string_agg(value, '' ORDER BY received_at, line_id) AS text,
       strlen(string_agg(value, '' ORDER BY received_at, line_id)) AS bytes
FROM w GROUP BY feed_id, wus
"""


def event_window_payloads(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Event-time (ts) windows of each feed, late arrivals included."""
    return (window_payloads(lines, feeds, "ts")
            .select("feed_id", "window_start", "lines", "late_lines", "text"))


EVENT_WINDOW_PAYLOADS_SQL = _WINDOW_SQL.format(t="ts") + """
SELECT feed_id, to_timestamp(wus // 1000000) AS window_start, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(received_at) > wus + interval_s::BIGINT * 1000000) AS late_lines,
       string_agg(value, '' ORDER BY ts, line_id) AS text
FROM w GROUP BY feed_id, wus
"""


def payload_size_stats(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """How many arrival-time blocks each feed makes and how large they are."""
    blocks = feed_window_payloads(lines, feeds)
    return blocks.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.max("lines").alias("max_lines"),
        F.avg(F.col("lines").cast("double")).alias("avg_lines"),
        F.max("bytes").alias("max_bytes"),
        F.avg(F.col("bytes").cast("double")).alias("avg_bytes"),
    )


PAYLOAD_SIZE_STATS_SQL = f"""
WITH b AS ({FEED_WINDOW_PAYLOADS_SQL})
SELECT feed_id, count(*) AS blocks, max(lines) AS max_lines, avg(lines)::DOUBLE AS avg_lines,
       max(bytes) AS max_bytes, avg(bytes)::DOUBLE AS avg_bytes
FROM b GROUP BY feed_id
"""


def _delay_us():
    return epoch_micros("received_at") - epoch_micros("ts")


def late_line_report(lines: DataFrame, allowance_s: int = 10) -> DataFrame:
    """Per feed: lines, lines later than the allowance, largest delay and
    lines received before they were sent."""
    d = _delay_us()
    return (dedupe_feed_lines(lines, ["line_id", "feed_id", "ts", "received_at"]).groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(d > F.lit(allowance_s * 1_000_000), 1)).alias("late_lines"),
                 F.max(d).alias("max_delay_us"),
                 F.count(F.when(d < 0, 1)).alias("early_lines")))


LATE_LINE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(ts) AS d FROM feed_lines)
SELECT feed_id, count(*) AS lines, count(*) FILTER (WHERE d > 10000000) AS late_lines,
       max(d) AS max_delay_us, count(*) FILTER (WHERE d < 0) AS early_lines
FROM l GROUP BY feed_id
"""


def feed_throughput(lines: DataFrame) -> DataFrame:
    """Lines, bytes and distinct senders per feed and minute of emission."""
    return (dedupe_feed_lines(lines, ["line_id", "feed_id", "sender", "ts", "value"])
            .groupBy("feed_id", F.date_trunc("minute", "ts").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(utf8_bytes("value")), F.lit(0)).cast("bigint").alias("bytes"),
                 F.count_distinct("sender").alias("senders")))


FEED_THROUGHPUT_SQL = """
SELECT feed_id, date_trunc('minute', ts) AS minute_start, count(*) AS lines,
       coalesce(sum(strlen(value)), 0)::BIGINT AS bytes, count(DISTINCT sender) AS senders
FROM (SELECT DISTINCT * FROM feed_lines) GROUP BY ALL
"""


def redelivery_report(lines: DataFrame) -> DataFrame:
    """Delivered rows, distinct records, repeated records and extra copies
    per feed; the per-record count is a partial aggregation on line_id."""
    per_line = lines.groupBy("feed_id", "line_id").agg(F.count(F.lit(1)).alias("copies"))
    return (per_line.groupBy("feed_id")
            .agg(F.sum("copies").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).alias("distinct_lines"),
                 F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_lines"))
            .withColumn("extra_copies", F.col("deliveries") - F.col("distinct_lines")))


REDELIVERY_REPORT_SQL = """
WITH c AS (SELECT feed_id, line_id, count(*) AS copies FROM feed_lines GROUP BY ALL)
SELECT feed_id, sum(copies)::BIGINT AS deliveries, count(*) AS distinct_lines,
       count(*) FILTER (WHERE copies > 1) AS repeated_lines,
       (sum(copies) - count(*))::BIGINT AS extra_copies
FROM c GROUP BY feed_id
"""


def sender_delivery_report(lines: DataFrame, allowance_s: int = 10) -> DataFrame:
    """Per (feed_id, sender): stored rows, distinct records, extra copies,
    records later than the allowance, records received before they were
    sent, and the largest delay in microseconds. The per-record step is a
    partial aggregation on (feed_id, sender, line_id), so a busy sender is
    reduced in every input partition first."""
    d = _delay_us()
    per_line = lines.groupBy("feed_id", "sender", "line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(d).alias("delay_us"))
    return (per_line.groupBy("feed_id", "sender")
            .agg(F.sum("copies").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("delay_us") > F.lit(allowance_s * 1_000_000), 1)).alias("late_lines"),
                 F.count(F.when(F.col("delay_us") < 0, 1)).alias("early_lines"),
                 F.max("delay_us").alias("max_delay_us"))
            .withColumn("extra_copies", F.col("deliveries") - F.col("lines"))
            .select("feed_id", "sender", "deliveries", "lines", "extra_copies", "late_lines", "early_lines",
                    "max_delay_us"))


SENDER_DELIVERY_REPORT_SQL = """
WITH r AS (SELECT feed_id, sender, line_id, count(*) AS copies,
                  max(epoch_us(received_at) - epoch_us(ts)) AS d
           FROM feed_lines GROUP BY ALL)
SELECT feed_id, sender, sum(copies)::BIGINT AS deliveries, count(*) AS lines,
       (sum(copies) - count(*))::BIGINT AS extra_copies,
       count(*) FILTER (WHERE d > 10000000) AS late_lines, count(*) FILTER (WHERE d < 0) AS early_lines,
       max(d) AS max_delay_us
FROM r GROUP BY feed_id, sender
"""


def parse_transaction_tag(lines: DataFrame) -> DataFrame:
    """Split each transaction into its corpus text and replay pass number."""
    v = F.col("value")
    return (dedupe_feed_lines(lines, ["line_id", "feed_id", "value"]).where(v.isNotNull())
            .select("line_id", "feed_id", is_tagged(v).alias("tagged"),
                    tag_body(v).alias("body"), tag_pass_no(v).alias("pass_no")))


PARSE_TRANSACTION_TAG_SQL = r"""
SELECT line_id, feed_id, m AS tagged,
       CASE WHEN m THEN regexp_extract(value, '(?s)^(.*) : suffix([0-9]+)$', 1) END AS body,
       CASE WHEN m THEN TRY_CAST(regexp_extract(value, '(?s)^(.*) : suffix([0-9]+)$', 2) AS BIGINT) END AS pass_no
FROM (SELECT DISTINCT *, regexp_full_match(value, '(?s)(.*) : suffix([0-9]+)') AS m
      FROM feed_lines WHERE value IS NOT NULL)
"""


def unknown_transactions(lines: DataFrame, feeds: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per feed, tagged transactions whose body is no stripped line of the
    corpus the feed replays. The lookup side is made distinct on
    (corpus_id, stripped line), so the join never multiplies rows; a hot key
    (such as the blank line) is left to adaptive skew-join splitting."""
    parsed = (dedupe_feed_lines(lines, ["line_id", "feed_id", "value"])
              .select("line_id", "feed_id", F.coalesce(is_tagged("value"), F.lit(False)).alias("tagged"),
                      tag_body("value").alias("body")))
    corpus_of = feeds.select("feed_id", "corpus_id")
    known_lines = (corpus.select("corpus_id", strip_ws("value").alias("body")).distinct()
                   .withColumn("known", F.lit(True)))
    flagged = (parsed.join(corpus_of, "feed_id", "left")
               .join(known_lines, ["corpus_id", "body"], "left"))
    return (flagged.groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("tagged"), 1)).alias("tagged"),
                 F.count(F.when(F.col("tagged") & F.col("known").isNotNull(), 1)).alias("known"))
            .withColumn("unknown", F.col("tagged") - F.col("known")))


_STRIP_SQL = rf"regexp_replace(value, '\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z', '', 'g')"

UNKNOWN_TRANSACTIONS_SQL = rf"""
WITH l AS (SELECT DISTINCT * FROM feed_lines),
p AS (SELECT line_id, feed_id,
             coalesce(regexp_full_match(value, '(?s)(.*) : suffix([0-9]+)'), false) AS tagged,
             regexp_extract(value, '(?s)^(.*) : suffix([0-9]+)$', 1) AS body FROM l),
c AS (SELECT DISTINCT corpus_id, {_STRIP_SQL} AS body FROM corpus_lines),
k AS (SELECT p.*, (p.tagged AND EXISTS (SELECT 1 FROM feeds f JOIN c ON c.corpus_id = f.corpus_id
                                        WHERE f.feed_id = p.feed_id AND c.body = p.body)) AS known
      FROM p)
SELECT feed_id, count(*) AS lines, count(*) FILTER (WHERE tagged) AS tagged,
       count(*) FILTER (WHERE known) AS known,
       count(*) FILTER (WHERE tagged) - count(*) FILTER (WHERE known) AS unknown
FROM k GROUP BY feed_id
"""


def missing_transactions(lines: DataFrame, feeds: DataFrame, corpus: DataFrame) -> DataFrame:
    """Corpus lines that landed less often in a replay pass than the corpus
    holds them. A feed's first and last pass may be partial and are left out,
    and so are passes of which nothing landed. Landed lines are counted per
    text before they meet the corpus, so frequent lines are no hot keys."""
    landed = (parse_transaction_tag(lines).where(F.col("pass_no").isNotNull())
              .groupBy("feed_id", "pass_no", "body").agg(F.count(F.lit(1)).alias("landed")))
    passes = landed.select("feed_id", "pass_no").distinct()
    ends = passes.groupBy("feed_id").agg(F.min("pass_no").alias("first"), F.max("pass_no").alias("last"))
    whole = (passes.join(ends, "feed_id").where("pass_no > first AND pass_no < last")
             .join(feeds.select("feed_id", "corpus_id"), "feed_id").select("feed_id", "pass_no", "corpus_id"))
    expected = corpus.groupBy("corpus_id", strip_ws("value").alias("body")).agg(F.count(F.lit(1)).alias("expected"))
    return (whole.join(expected, "corpus_id").join(landed, ["feed_id", "pass_no", "body"], "left")
            .select("feed_id", "pass_no", "body", "expected", F.coalesce("landed", F.lit(0)).alias("landed"))
            .where("landed < expected"))


MISSING_TRANSACTIONS_SQL = rf"""
WITH t AS (SELECT * FROM ({PARSE_TRANSACTION_TAG_SQL}) WHERE pass_no IS NOT NULL),
l AS (SELECT feed_id, pass_no, body, count(*) AS landed FROM t GROUP BY ALL),
e AS (SELECT feed_id, min(pass_no) AS first, max(pass_no) AS last FROM t GROUP BY feed_id),
p AS (SELECT DISTINCT feed_id, pass_no FROM t JOIN e USING (feed_id) WHERE pass_no > first AND pass_no < last),
c AS (SELECT corpus_id, {_STRIP_SQL} AS body, count(*) AS expected FROM corpus_lines GROUP BY ALL)
SELECT p.feed_id, p.pass_no, c.body, c.expected, coalesce(l.landed, 0) AS landed
FROM p JOIN feeds f ON f.feed_id = p.feed_id JOIN c ON c.corpus_id = f.corpus_id
LEFT JOIN l ON l.feed_id = p.feed_id AND l.pass_no = p.pass_no AND l.body = c.body
WHERE coalesce(l.landed, 0) < c.expected
"""


def feed_active_seconds(lines: DataFrame) -> DataFrame:
    """First and last emission time per feed and the whole seconds between."""
    return (lines.groupBy("feed_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .withColumn("active_seconds", whole_seconds_between("first_ts", "last_ts")))


FEED_ACTIVE_SECONDS_SQL = """
SELECT feed_id, min(ts) AS first_ts, max(ts) AS last_ts,
       ((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000)::BIGINT AS active_seconds
FROM feed_lines GROUP BY feed_id
"""


def approx_distinct_transactions(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per feed; sketches
    merge partially, so no feed's values are gathered in one place."""
    return lines.groupBy("feed_id").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))


def exact_distinct_transactions(lines: DataFrame) -> DataFrame:
    """The exact count the estimate is checked against."""
    return lines.groupBy("feed_id").agg(F.count_distinct("value").alias("exact_distinct"))

