"""Mines hard negatives: rows of another label that are almost as close to an
anchor as its own positives.

Closeness is the inner product of integer vectors. Scoring every row against
every anchor is avoided with short codes. A vector is turned by a random
rotation and coded by the signs of its coordinates; what that code misses is
turned and coded again, ``LEVELS`` times in all. With each code its alignment
is stored: the length of the vector along the code. For an anchor, whose
coordinates are rounded to a few bits, popcounts of bit planes give its inner
product with every code, and so an estimate of the score. By the Cauchy-Schwarz
inequality the error is at most the product of the lengths of what both codes
miss, so each score lies in a known interval. Only rows whose interval reaches
the best scores found so far are scored with their integers, hence the results
are exact.

Anchors go to the tasks in blocks of at most about ``ANCHORS_AT_ONCE``, and all
rows are scanned once a block for positives and once for negatives. Tasks keep
the best few rows of each anchor only.

Rows take no part if their id, label or vector is NULL, or if a component is
NULL or not finite; nor do vectors too long for 64-bit scores (2^31 and more
after scaling). Of rows with the same id, the one with the smallest label and
vector counts. Shorter vectors count as if they ended in zeros. Equal scores
are ordered by id. Empty tables, and anchors without positives or fitting
negatives, give no rows. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockseal.llm.worker import stored, worker_state
from blockseal.session import fresh_work_dir

SCALE = 256  # integer steps to one unit of a component
LEVELS = 3
ANCHOR_BITS = 6
ANCHORS_AT_ONCE = 16_384
LONGEST = 2.0**31
CODED = ("vec_id long, label long, ints binary, codes binary, alignments array<double>, missed double, length double")
FOUND = "anchor_id long, positive_id long, positive_score long, row_id long, score long"


def rotations(width: int) -> np.ndarray:
    """One random rotation of ``width`` dimensions for each level."""
    rng = np.random.default_rng(width)
    return np.stack([np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(LEVELS)])


def _rotations(width: int) -> np.ndarray:
    return worker_state(("rotations", width, LEVELS), lambda: rotations(width))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, levels, words of 64 signs), alignments (rows, levels) and
    the length that the codes miss (rows)."""
    n, width = vectors.shape
    rest, codes, alignments = vectors.copy(), [], []
    for turn in _rotations(width):
        turned = rest @ turn
        signs = turned >= 0
        along = np.abs(turned).sum(axis=1) / np.sqrt(width)
        codes.append(np.packbits(signs, axis=1, bitorder="little").view("<u8"))
        alignments.append(along)
        rest -= (np.where(signs, 1.0, -1.0) * (along / np.sqrt(width))[:, None]) @ turn.T
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


class AnchorPlanes:
    """One anchor's turned coordinates, rounded and held as bit planes."""

    def __init__(self, vector: np.ndarray):
        self.width, self.length = len(vector), float(np.linalg.norm(vector))
        turned = np.einsum("w,lwk->lk", vector, _rotations(self.width))
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2**ANCHOR_BITS - 1), 1e-300)
        steps = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.total = steps.sum(axis=1)
        self.planes = [[np.packbits(level >> bit & 1, bitorder="little").view("<u8") for bit in range(ANCHOR_BITS)]
                       for level in steps.astype(np.uint8)]
        self.rounded = np.linalg.norm(turned - self.low[:, None] - steps * self.step[:, None], axis=1)

    def intervals(self, codes, ones, alignments, missed, lengths) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the score of every row."""
        estimate, error = np.zeros(len(codes)), missed * self.length
        for level, planes in enumerate(self.planes):
            # sum of the anchor's steps where the code is 1, by popcounts
            where_one = np.zeros(len(codes), dtype=np.int64)
            for bit, plane in enumerate(planes):
                where_one += np.bitwise_count(codes[:, level] & plane).sum(axis=1, dtype=np.int64) << bit
            product = self.step[level] * (2 * where_one - self.total[level]) + self.low[level] * (2 * ones[:, level] - self.width)
            estimate += alignments[:, level] * product / np.sqrt(self.width)
            error = error + alignments[:, level] * self.rounded[level]
        error = error + 1e-9 * lengths * self.length + 1e-6  # rounding of the arithmetic itself
        return estimate - error, estimate + error


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Every row that takes part, with its integers and codes."""
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST)))
    one_each = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = stored(one_each.select("vec_id", "row.*"), "vectors")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(64, -(-longest // 64) * 64)

    def code(batches):
        for batch in batches:
            values = batch.column("embedding")
            sizes = np.diff(values.offsets.to_numpy())
            dense = np.zeros((batch.num_rows, width))
            dense[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
            dense = np.floor(SCALE * dense)
            lengths = np.linalg.norm(dense, axis=1)
            fits = lengths < LONGEST
            dense, lengths = dense[fits], lengths[fits]
            codes, alignments, missed = encode(dense)
            ints = dense.astype("<i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(fits)), batch.column("label").filter(pa.array(fits)),
                 pa.array([v.tobytes() for v in ints], pa.binary()), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(list(alignments), pa.list_(pa.float64())), pa.array(missed), pa.array(lengths)],
                names=["vec_id", "label", "ints", "codes", "alignments", "missed", "length"])

    return stored(rows.mapInArrow(code, CODED), "coded-vectors")


class Best:
    """The ``size`` highest scores so far; ties go to the smaller id."""

    def __init__(self, size: int):
        self.size = size
        self.ids = np.zeros(0, dtype=np.int64)
        self.scores = np.zeros(0, dtype=np.int64)

    def least(self) -> float:
        """Below this score no row can get in."""
        return self.scores[-1] if len(self.scores) == self.size else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[order], scores[order]


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th highest value; rows below it can't be among the first k."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _search(wanted: list[tuple], size: int, same_label: bool):
    """Task function: for every one of ``wanted`` (anchor id, label, integers,
    positive id, its score, lowest and highest score allowed) the ``size`` best
    rows of this task with the anchor's label, or with another one."""

    def search(batches):
        best = [Best(size) for _ in wanted]
        by_anchor: dict[int, list[int]] = {}
        for i, w in enumerate(wanted):
            by_anchor.setdefault(w[0], []).append(i)
        planes: dict[int, tuple] = {}
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            ints = np.frombuffer(b"".join(batch.column("ints").to_pylist()), "<i8").reshape(n, -1)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), "<u8").reshape(n, LEVELS, -1)
            alignments = batch.column("alignments").flatten().to_numpy().reshape(n, LEVELS)
            missed, lengths = batch.column("missed").to_numpy(), batch.column("length").to_numpy()
            ones = np.bitwise_count(codes).sum(axis=2, dtype=np.int64)
            of_label = {label: np.flatnonzero((labels == label) == same_label) for label in {w[1] for w in wanted}}
            parts = {label: (codes[at], ones[at], alignments[at], missed[at], lengths[at]) for label, at in of_label.items()}
            for anchor_id, its in by_anchor.items():
                _, label, vector = wanted[its[0]][:3]
                if anchor_id not in planes:
                    numbers = np.frombuffer(vector, "<i8")
                    planes[anchor_id] = numbers, AnchorPlanes(numbers.astype(np.float64))
                numbers, turned = planes[anchor_id]
                low, high = turned.intervals(*parts[label])
                rows = of_label[label]
                if same_label:  # an anchor is no positive of its own
                    low, high = np.where(ids[rows] == anchor_id, -np.inf, low), np.where(ids[rows] == anchor_id, -np.inf, high)
                for i in its:
                    least, most = wanted[i][5:]
                    sure = low[(low >= least) & (high <= most)]
                    reach = max(least, best[i].least(), _kth(sure, size))
                    near = rows[(high >= reach) & (low <= most) & (high > -np.inf)]
                    scores = ints[near] @ numbers
                    fits = (scores >= least) & (scores <= most)
                    best[i].add(ids[near[fits]], scores[fits])
        for w, b in zip(wanted, best):
            if k := len(b.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w[0]] * k, pa.int64()), pa.array([w[3]] * k, pa.int64()), pa.array([w[4]] * k, pa.int64()),
                     pa.array(b.ids), pa.array(b.scores)],
                    names=["anchor_id", "positive_id", "positive_score", "row_id", "score"])

    return search


def _first(found: DataFrame, size: int) -> DataFrame:
    """The tasks' best rows merged, with their rank."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        from_percent: int = 80, to_percent: int = 100) -> DataFrame:
    """For each row of ``vectors`` (vec_id, label, embedding) that satisfies
    ``is_anchor`` (a condition on vec_id), its ``positives`` closest other rows
    of the same label, and for each of them the ``negatives`` closest rows of
    other labels that score from ``from_percent`` to ``to_percent`` of it."""
    spark = vectors.sparkSession
    coded = coded_vectors(vectors)
    anchors = coded.where(is_anchor).select("vec_id", "label", "ints")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    folder = fresh_work_dir(spark, "hard-negatives")
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))))
    for block in range(blocks):
        held = {r.vec_id: (r.label, bytes(r.ints)) for r in anchors.where(F.col("block") == block).collect()}
        everything = [(a, *held[a], None, None, -np.inf, np.inf) for a in held]
        closest = _first(coded.mapInArrow(_search(everything, positives, True), FOUND), positives).collect()
        # allowed scores s: from * positive <= 100 * s <= to * positive
        ranges = [(r.anchor_id, *held[r.anchor_id], r.row_id, r.score, -(-from_percent * r.score // 100), to_percent * r.score // 100)
                  for r in closest]
        ranges = [r for r in ranges if r[5] <= r[6]]
        _first(coded.mapInArrow(_search(ranges, negatives, False), FOUND), negatives).write.parquet(f"{folder}/block={block}")
    found = spark.read.schema(f"{FOUND}, rank int").parquet(f"{folder}/*") if blocks else spark.createDataFrame([], f"{FOUND}, rank int")
    return found.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
