"""Token ids of a corpus as compressed files in document order.

Ids are coded with one canonical prefix code of limited length, built from the
counts of every id in the corpus. A folder holds two Parquet tables:

* ``code``: symbol, bits - enough to rebuild the canonical code;
* ``blocks``: one row per block of consecutive documents, in ascending doc_id
  order over the files: ``file_no``, ``start`` (ids before the block in its
  file), ``doc_ids``, ``doc_tokens`` (little-endian 64-bit), ``bits`` (the
  documents' streams, each beginning on a byte), ``checkpoints`` (bit offset
  of every 1,024th id of each document, little-endian 64-bit).

Every block is read on its own, and within a block reading begins at all
checkpoints at once.

NULL text is an empty document, which holds its end id only. Documents with a
NULL doc_id come first. Those with equal doc_id are ordered by their number of
ids and a hash of them, so repeated rows stay next to each other. A block takes
any number of documents and at least one, however long. An empty table gives
files without rows. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockseal.llm import tokens
from blockseal.llm.prefix_code import PrefixCode, code_lengths
from blockseal.llm.worker import stored, worker_state

MAX_BITS = 20
SEGMENT = 1024  # ids between two checkpoints
BLOCK_TOKENS = 1_000_000
FILE_TOKENS = 16_000_000
BLOCK_SCHEMA = ("file_no int, start long, n_tokens long, doc_ids array<long>, doc_tokens binary, "
                "bits binary, checkpoints binary")


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian, 2 bytes each where the
    vocabulary allows, else 4) of every document."""
    from tokenizers import Tokenizer

    width = _id_type(max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1))

    def encode(batches):
        for doc_ids, encoded in tokens.encoded_batches(batches, tokenizer_file, end_id):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([len(e) for e in encoded], pa.int64()),
                 pa.array([e.astype(width).tobytes() for e in encoded], pa.binary())],
                names=["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _ids_of(row_ids: bytes, n_tokens: int) -> np.ndarray:
    return np.frombuffer(row_ids, dtype=f"<u{len(row_ids) // n_tokens}")


def symbol_counts(encoded: DataFrame) -> DataFrame:
    """How often each id occurs in the whole corpus."""

    def count(batches):
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for n, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids").to_pylist()):
                part = np.bincount(_ids_of(ids, n), minlength=len(total))
                part[: len(total)] += total
                total = part
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["symbol", "n"])

    return (encoded.select("n_tokens", "ids").mapInArrow(count, "symbol long, n long")
            .groupBy("symbol").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Encode every document and write the corpus to ``folder``."""
    spark = docs.sparkSession
    encoded = stored(token_ids(docs, tokenizer_file, end_id), "token-ids")
    counts = symbol_counts(encoded).toPandas()  # at most one row per id of the vocabulary
    by_symbol = np.zeros(int(counts["symbol"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    by_symbol[counts["symbol"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    lengths = code_lengths(by_symbol, MAX_BITS)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(
        [(int(s), int(lengths[s])) for s in used], "symbol long, bits int"
    ).coalesce(1).write.parquet(f"{folder}/code")

    files = max(1, -(-int(by_symbol.sum()) // FILE_TOKENS))
    order = ["doc_id", "n_tokens", "key"]
    (encoded.withColumn("key", F.xxhash64("ids"))
     .repartitionByRange(files, *order).sortWithinPartitions(*order)
     .select(F.spark_partition_id().alias("file_no"), "doc_id", "n_tokens", "ids")
     .mapInArrow(_block_writer(lengths), BLOCK_SCHEMA)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def _code(lengths: np.ndarray) -> PrefixCode:
    return worker_state(("prefix code", lengths.tobytes()), lambda: PrefixCode(lengths))


def _block_writer(lengths: np.ndarray):
    """Task function: documents, which arrive in order, coded and gathered
    into blocks."""

    def block(file_no, start, size, docs):
        offsets = np.cumsum([0, *(len(bits) for _, _, bits, _ in docs)]) * 8
        return pa.RecordBatch.from_pylist([{
            "file_no": file_no, "start": start, "n_tokens": size,
            "doc_ids": [d[0] for d in docs],
            "doc_tokens": np.array([d[1] for d in docs], "<i8").tobytes(),
            "bits": b"".join([d[2] for d in docs]),
            "checkpoints": np.concatenate([d[3] + o for d, o in zip(docs, offsets.tolist())]).astype("<i8").tobytes(),
        }], schema=pa.schema([("file_no", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.binary()),
                              ("bits", pa.binary()), ("checkpoints", pa.binary())]))

    def blocks(batches):
        code = _code(lengths)
        start, size, docs = 0, 0, []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for file_no, doc_id, n, ids in zip(*(c.to_pylist() for c in part.columns)):
                    if size >= BLOCK_TOKENS:
                        yield block(file_no, start, size, docs)
                        start, size, docs = start + size, 0, []
                    docs.append((doc_id, n, *code.pack(_ids_of(ids, n), SEGMENT)))
                    size += n
        if docs:
            yield block(file_no, start, size, docs)

    return blocks


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit)."""
    code = spark.read.schema("symbol long, bits int").parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["symbol"].max()) + 1 if len(code) else 1, dtype=np.uint8)
    lengths[code["symbol"].to_numpy(dtype=np.int64)] = code["bits"].to_numpy(dtype=np.uint8)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # one narrow row for each file of about FILE_TOKENS ids
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    file_starts = blocks.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).select(
        "file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    blocks = blocks.join(F.broadcast(file_starts), "file_no").withColumn("start", F.col("start") + F.col("file_start"))

    def unpack(batches):
        reader = _code(lengths)
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                sizes = np.frombuffer(row["doc_tokens"], "<i8")
                segments = -(-sizes // SEGMENT)
                last = np.cumsum(segments) - 1
                counts = np.full(int(segments.sum()), SEGMENT, dtype=np.int64)
                counts[last] = sizes - (segments - 1) * SEGMENT
                parts = reader.unpack(row["bits"], np.frombuffer(row["checkpoints"], "<i8"), counts)
                starts = row["start"] + np.cumsum(sizes) - sizes
                ids = [b"".join([p.astype("<u4").tobytes() for p in parts[b - n + 1: b + 1]])
                       for b, n in zip(last.tolist(), segments.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
