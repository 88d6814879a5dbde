"""Packing documents into training sequences of a fixed token capacity.

Documents become token ids plus an end id; only documents longer than a
sequence are cut, into full pieces with the shorter one first. Pieces are
packed by best-fit decreasing: longest first, each into the open sequence
whose remaining room is the tightest that still holds it. A segment tree over
the possible remaining capacities finds that sequence in logarithmic time.

Only piece lengths travel to the packing tasks. Tens of thousands of pieces
meet in one task, enough to fill sequences almost completely, and the number
of such tasks grows with the table.

NULL text packs as an empty document (its end id only), repeated rows are
packed once per row, an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockseal.llm import tokens
from blockseal.llm.worker import stored

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PIECES_PER_TASK = 50_000


class RoomTree:
    """Segment tree over remaining capacities 0..capacity: a node is set when
    a sequence with such room is open."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = self.leaves + room
        self.open[node] = is_open
        while node > 1:
            node >>= 1
            either = self.open[2 * node] | self.open[2 * node + 1]
            if self.open[node] == either:
                break
            self.open[node] = either

    def tightest(self, need: int) -> int:
        """Smallest room of at least ``need`` with an open sequence, or -1."""
        node = self.leaves + need
        if self.open[node]:
            return need
        while node > 1:
            if not node & 1 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return -1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    tree = RoomTree(capacity)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room = tree.tightest(need)
        if room < 0:
            number, room = opened, capacity
            opened += 1
        else:
            number = by_room[room].pop()
            if not by_room[room]:
                tree.mark(room, False)
        sequence[i], offset[i] = number, capacity - room
        left = room - need
        if left:
            if not by_room[left]:
                tree.mark(left, True)
            by_room[left].append(number)
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of every document: doc_id, piece (from 0), start (ids of the
    document before it), length and ids (little-endian unsigned 32-bit)."""

    def cut(batches):
        for doc_ids, encoded in tokens.encoded_batches(batches, tokenizer_file, end_id):
            rows = []
            for doc_id, ids in zip(doc_ids, encoded):
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Adds sequence_id and offset to every row of ``pieces`` (any columns
    besides those two; ``length`` is between 1 and ``capacity``). ``pieces``
    is read twice, so pass a stored table; keep ids out of it and join them
    to the result with ``sequences``."""
    groups = max(1, -(-pieces.count() // pieces_per_task))

    def pack(key, part):
        sequence, part["offset"] = best_fit_decreasing(part["length"].to_numpy(), capacity)
        part["sequence_id"] = sequence + (int(key[0]) << 40)
        return part.drop(columns="pack_group")

    schema = pieces.withColumns({"offset": F.lit(0).cast("long"), "sequence_id": F.lit(0).cast("long")}).schema
    return (pieces.withColumn("pack_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(pack, schema))


def sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and ids. One
    sequence holds at most ``capacity`` ids, so its group is small."""
    placed = packed.select("doc_id", "piece", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "length", "ids"), ["doc_id", "piece"])
    return (placed.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"),
                 F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", "length",
                    F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.ids))").alias("ids")))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Packing plan of all documents: doc_id, piece, start, length, ids_crc32
    (checksum of the piece's ids), offset and sequence_id."""
    pieces = (token_pieces(docs, tokenizer_file, capacity, end_id)
              .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack_pieces(stored(pieces, "token-pieces"), capacity)
