"""Declared schemas of every table the jobs read or write.

Reading with a declared schema keeps jobs independent of schema inference and
lets streaming sources start without sampling files.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEEDS = StructType([
    StructField("feed_id", LongType()),
    StructField("name", StringType()),
    StructField("corpus_id", LongType()),
    StructField("difficulty", IntegerType()),
    StructField("interval_s", IntegerType()),
    StructField("chunk_size", LongType()),
    StructField("created_at", TimestampType()),
    StructField("legacy", BooleanType()),
])

CORPUS_LINES = StructType([
    StructField("corpus_id", LongType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])

FEED_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("feed_id", LongType()),
    StructField("sender", StringType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])

# The stored ledger. The first four columns are the block record every
# writer fills; the rest let a chain be verified and resumed, and are NULL for
# blocks written by the old three-field writer.
LEDGER = StructType([
    StructField("feed_id", LongType()),
    StructField("seq_no", LongType()),
    StructField("nonce", LongType()),
    StructField("mine_duration", LongType()),
    StructField("hash", StringType()),
    StructField("previous_hash", StringType()),
    StructField("text", StringType()),
    StructField("difficulty", IntegerType()),
    StructField("batch_id", LongType()),
])

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

BLOCKINFO_DOCS = StructType([
    StructField("oid", StringType()),
    StructField("feed_id", LongType()),
    StructField("doc", StringType()),
    StructField("exported_at", TimestampType()),
])

TABLES = {
    "feeds": FEEDS,
    "corpus_lines": CORPUS_LINES,
    "feed_lines": FEED_LINES,
    "ledger_blocks": LEDGER,
    "blockinfo_docs": BLOCKINFO_DOCS,
}
