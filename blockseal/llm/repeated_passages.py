"""Removing passages that occur anywhere else in the corpus, byte for byte.

A byte is removed when a string of ``SIZE`` bytes that covers it also starts at
another place, in the same text or another. Places are ranked by the string
that follows them, and ranks of longer strings come from pairs of ranks of
shorter ones, as in prefix doubling; places whose rank is unique drop out.

1. The first round ranks strings of ``FIRST`` bytes, at sampled places only:
   of every stretch of ``SIZE`` bytes, the place with the smallest hash. Equal
   stretches choose the same place, so a stretch whose place has a unique rank
   is unique.
2. The last round takes every place that is left and ranks the pair of its
   first and second half. Places with equal ranks are repeats.

Copies of a whole text are counted as such and take part once. Matches never
cross texts. NULL is an empty text; texts shorter than ``SIZE`` bytes stay as
they are. Repeated rows are copies of each other. Strings and texts are
compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockseal.llm.hashing import SubstringHash, mixed
from blockseal.llm.worker import stored

SIZE = 200
FIRST = 64
HALF = SIZE // 2
CHOICES = SIZE - FIRST + 1  # places of a stretch where FIRST bytes fit
PLACE_BITS = 24
PIECE_BYTES = 1 << 20
LONG_PIECE = 1 << 23        # windows of one text looked at together
BYTES_PER_TASK = 8 << 20


def _pieces(texts: list[bytes]):
    """(text number, offset, bytes) in lists of bounded size. A very long text
    comes in pieces that overlap, so that every window lies in one."""
    group, total = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - SIZE + 1), LONG_PIECE):
            piece = text[at:at + LONG_PIECE + SIZE - 1]
            if len(piece) < SIZE:
                continue
            if group and total + len(piece) > PIECE_BYTES:
                yield group
                group, total = [], 0
            group.append((number, at, piece))
            total += len(piece)
    if group:
        yield group


def sampled_places(hashed: SubstringHash) -> tuple[np.ndarray, np.ndarray]:
    """For every window start, the sampled place of that window (leftmost of
    the smallest hashes), and the hash of FIRST bytes at every place."""
    first = hashed.windows(FIRST)
    low = np.uint64((1 << PLACE_BITS) - 1)
    best = (mixed(first) & ~low) | np.arange(len(first), dtype=np.uint64)
    span = 1
    while 2 * span <= CHOICES:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    rest = CHOICES - span
    best = np.minimum(best[:len(best) - rest], best[rest:]) if rest else best
    return (best & low).astype(np.int64), first


def _sampled(texts: list[bytes]):
    """Per group of pieces: the pieces, where each begins, the hashes, and the
    window starts at which the sampled place changes, with that place."""
    for group in _pieces(texts):
        with np.errstate(over="ignore"):
            hashed = SubstringHash(b"".join(piece for _, _, piece in group))
            place, first = sampled_places(hashed)
        begins = np.cumsum([0, *(len(piece) for _, _, piece in group)])
        changes = np.diff(place, prepend=-1) != 0
        changes[begins[:-1]] = True
        inside = np.ones(len(place), dtype=bool)  # windows within one piece
        for end in begins[1:-1].tolist():
            inside[end - SIZE + 1:end] = False
        runs = np.flatnonzero(changes)
        ends = np.append(runs[1:], len(place))
        piece_of = np.searchsorted(begins, runs, side="right") - 1
        ends = np.minimum(ends, begins[piece_of + 1] - SIZE + 1)
        valid = inside[runs]
        yield group, begins, hashed, first, place, runs[valid], ends[valid], piece_of[valid]


def _texts(batch) -> tuple[np.ndarray, list[bytes]]:
    return batch.column("text_id").to_numpy(), [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]


def repeated_samples(texts: DataFrame, parts: int) -> DataFrame:
    """First round: text_id and place of sampled strings that occur at more
    than one place."""
    schema = "part int, hash long, text_id long, place long"

    def rank(batches):
        for batch in batches:
            text_ids, encoded = _texts(batch)
            for group, begins, _, first, place, runs, _, piece_of in _sampled(encoded):
                at = place[runs]
                hashes = mixed(first[at])
                number = np.array([g[0] for g in group])[piece_of]
                offset = np.array([g[1] for g in group])[piece_of] - begins[piece_of]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((hashes % np.uint64(parts)).astype(np.int32)), pa.array(hashes.astype(np.int64)),
                     pa.array(text_ids[number]), pa.array(at + offset)], names=["part", "hash", "text_id", "place"])

    def drop_unique(batches):
        hashes, text_ids, places = _columns(batches, ("hash", "text_id", "place"))
        order = np.lexsort((places, text_ids, hashes))
        hashes, text_ids, places = hashes[order], text_ids[order], places[order]
        fresh = np.ones(len(order), dtype=bool)  # copies of a text send the same places
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1]) | (places[1:] != places[:-1])
        hashes, text_ids, places = hashes[fresh], text_ids[fresh], places[fresh]
        yield _flat({"text_id": text_ids[_repeated(hashes)], "place": places[_repeated(hashes)]})

    return (texts.mapInArrow(rank, schema).repartitionById(parts, "part")
            .mapInArrow(drop_unique, "text_id long, place long"))


def _columns(batches, names):
    found = {n: [np.zeros(0, dtype=np.int64)] for n in names}
    for batch in batches:
        for n in names:
            found[n].append(batch.column(n).to_numpy())
    return [np.concatenate(found.pop(n)) for n in names]


def _flat(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _repeated(sorted_values: np.ndarray) -> np.ndarray:
    """Which values of a sorted array have an equal neighbour."""
    same = sorted_values[1:] == sorted_values[:-1]
    return np.append(same, False) | np.append(False, same) if len(sorted_values) else np.zeros(0, dtype=bool)


def repeated_spans(texts: DataFrame, samples: DataFrame, parts: int) -> DataFrame:
    """Last round: spans of bytes covered by repeated strings, as text_id,
    start and end; spans of one text may overlap."""
    schema = "part int, text_id long, start long, passage binary"
    left = samples.groupBy("text_id").agg(F.collect_list("place").alias("places"))

    def send_left(batches):
        """Places that are left, as passages: all windows that share a
        sampled place, in one string, sent to that place's task."""
        sent = set()
        for batch in batches:
            text_ids, encoded = _texts(batch)
            places = batch.column("places").to_pylist()
            for i, text_id in enumerate(text_ids.tolist()):  # copies take part once
                if text_id in sent:
                    encoded[i] = b""
                sent.add(text_id)
            for group, begins, _, first, place, runs, ends, piece_of in _sampled(encoded):
                at = place[runs]
                rows = []
                for k, (number, offset, piece) in enumerate(group):
                    own = np.flatnonzero(piece_of == k)
                    own = own[np.isin(at[own] - begins[k] + offset, places[number])]
                    part = mixed(first[at[own]]) % np.uint64(parts)
                    for p, run, end in zip(part.tolist(), (runs[own] - begins[k]).tolist(), (ends[own] - begins[k]).tolist()):
                        rows.append((p, int(text_ids[number]), run + offset, piece[run:end + SIZE - 1]))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["part", "text_id", "start", "passage"])

    def find_repeats(batches):
        ranks, text_ids, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        seen = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                rows = [r for r in zip(*(batch.column(c).slice(at, 4000).to_pylist() for c in ("text_id", "start", "passage")))
                        if r[:2] not in seen]
                seen.update(r[:2] for r in rows)
                if not rows:
                    continue
                with np.errstate(over="ignore"):
                    half = SubstringHash(b"".join(r[2] for r in rows)).windows(HALF)
                    pair = mixed(half[:-HALF]) * np.uint64(3) + half[HALF:]
                sizes = np.array([len(r[2]) for r in rows])
                windows = sizes - SIZE + 1
                row = np.repeat(np.arange(len(rows)), windows)
                step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                ranks.append(pair[(np.cumsum(sizes) - sizes)[row] + step])
                text_ids.append(np.array([r[0] for r in rows])[row])
                starts.append(np.array([r[1] for r in rows])[row] + step)
        ranks, text_ids, starts = np.concatenate(ranks), np.concatenate(text_ids), np.concatenate(starts)
        order = np.argsort(ranks, kind="stable")
        again = np.zeros(len(ranks), dtype=bool)
        again[order] = _repeated(ranks[order])
        text_ids, starts = text_ids[again], starts[again]
        if not len(starts):
            return
        joined = np.zeros(len(starts), dtype=bool)
        joined[1:] = (text_ids[1:] == text_ids[:-1]) & (starts[1:] == starts[:-1] + 1)
        begin = np.flatnonzero(~joined)
        end = np.append(begin[1:], len(starts)) - 1
        yield _flat({"text_id": text_ids[begin], "start": starts[begin], "end": starts[end] + SIZE})

    return (texts.join(left, "text_id").select("text_id", "text", "places").mapInArrow(send_left, schema)
            .repartitionById(parts, "part").mapInArrow(find_repeats, "text_id long, start long, end long"))


def merged(spans: list, size: int) -> list[tuple[int, int]]:
    """Maximal runs covered by ``spans`` of a text of ``size`` bytes."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], min(s["end"], size)) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def cut_repeats(docs: DataFrame, keep: list[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with n_bytes, removed (the
    maximal removed runs, as structs of start and end) and kept (the remaining
    bytes)."""
    keep = list(keep)
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // BYTES_PER_TASK))
    samples = stored(repeated_samples(texts, parts), "repeated-samples")
    spans = stored(repeated_spans(texts, samples, parts), "repeated-spans")
    copies = (texts.where(F.octet_length("text") >= SIZE).groupBy("text_id").agg(F.count("*").alias("n")).where("n > 1")
              .select("text_id", F.lit(0).cast("long").alias("start"), F.lit(1 << 62).cast("long").alias("end")))
    found = spans.union(copies).groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kept_columns = docs.select(*keep)
    schema = kept_columns.withColumns({
        "n_bytes": F.lit(0).cast("long"), "removed": F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))),
        "kept": F.lit(b"")}).schema
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                removed, left, sizes = [], [], []
                for text, spans in zip(part.column(len(keep)).to_pylist(), part.column(len(keep) + 1).to_pylist()):
                    raw = (text or "").encode("utf-8", "surrogatepass")
                    runs = merged(spans or [], len(raw))
                    edges = [0, *(edge for run in runs for edge in run), len(raw)]
                    left.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"start": a, "end": b} for a, b in runs])
                    sizes.append(len(raw))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(sizes, pa.int64()), pa.array(removed, span_type), pa.array(left, pa.binary())],
                    names=schema.names)

    # a struct keeps the documents' names apart from those of the join
    rows = docs.select(F.struct(*keep).alias("own"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"))
    return (rows.join(found, "text_id", "left").select(*(F.col("own")[c].alias(c) for c in keep),
                                                      F.col("text").alias("text to cut"), F.col("spans").alias("spans to cut"))
            .mapInArrow(cut, schema))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages taken out of their text. What is
    left of a character cut in two goes as well, and so does a document of
    which only white space is left. Texts without repeats stay as they are."""
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return (cut_repeats(docs, docs.columns)
            .withColumn("text", F.when(F.size("removed") == 0, F.col("text")).otherwise(rest))
            .where((F.size("removed") == 0) | F.col("text").rlike("[^ \\t-\\r]"))
            .select(docs.columns))
