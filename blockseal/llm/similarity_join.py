"""Exact similarity join of documents by their word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams
("shingles") reaches a threshold. With every set in one order, rarest shingle
first, linked sets must share a shingle within a short prefix:

1. Documents with equal sets form a class; one set stands for all copies.
2. Shingles meet by value and are counted over all classes. Those of one class
   alone go no further; each class gets back the shared ones with their counts.
   A class whose prefix holds no shared shingle has no partner.
3. Classes with identical prefixes and size collapse into a group, and groups
   that share a prefix shingle form a family.
4. Families are expanded: their members' shared shingles are compared in
   blocks of bounded size, which return a spanning tree of the links instead
   of all pairs.

Words are runs of anything but ASCII white space; A-Z are lower-cased. A text
of fewer than ``size`` words has its whole sequence as its one shingle. NULL
and blank texts have no shingles and link with nothing. Repeated rows keep
their own result rows. Shingles and classes are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockseal.llm.graph import components
from blockseal.llm.hashing import SubstringHash, mixed
from blockseal.llm.worker import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75
SHINGLES_PER_TASK = 3_000_000
BLOCK = 500  # classes of one side of a comparison
TEXT_BYTES_AT_ONCE = 1 << 20
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    packed = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    hashed = SubstringHash(b"\n" + b"\n".join(packed) + b"\n")
    space = SPACE[hashed.data]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = mixed(hashed.of(start, end))
    # running value of each word times a multiplier of its place in the shingle
    places = [np.uint64(m) for m in mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)]
    n = max(0, len(words) - size + 1)
    shingles = np.zeros(n, dtype=np.uint64)
    for k, m in enumerate(places):
        shingles += words[k:k + n] * m
    shingles = mixed(shingles)
    text_starts = np.cumsum([1, *(len(p) + 1 for p in packed)])
    first = np.searchsorted(start, text_starts)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(shingles[a:b - size + 1])
            out.append(own[np.diff(own, prepend=~own[0]) != 0])
        else:
            short = sum((w * m for w, m in zip(words[a:b], places)), np.uint64(b - a))
            out.append(mixed(np.array([short])) if b > a else np.zeros(0, dtype=np.uint64))
    return out


def _set_batches(batches, size: int):
    """doc ids and shingle sets, about a megabyte of text at a time."""
    for batch in batches:
        doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
        at = 0
        while at < len(texts):
            end, total = at, 0
            while end < len(texts) and total < TEXT_BYTES_AT_ONCE:
                total += len(texts[end] or "")
                end += 1
            with np.errstate(over="ignore"):
                yield doc_ids[at:end], shingle_sets([t or "" for t in texts[at:end]], size)
            at = end


def _class_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def row_key() -> Column:
    """Equal for rows with equal doc_id and text. The hash skips NULL, so
    whether doc_id is NULL goes in as well."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def document_classes(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row_key, n_shingles and class_id (equal for equal shingle sets)."""

    def measure(batches):
        for batch in batches:
            at = 0
            for doc_ids, sets in _set_batches([batch], size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), batch.column("row_key").slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_class_id(s) for s in sets], pa.int64())], names=["doc_id", "row_key", "n_shingles", "class_id"])
                at += len(sets)

    return docs.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(
        measure, "doc_id long, row_key long, n_shingles long, class_id long")


PACKED = "part int, classes binary, sizes binary, counts binary, hashes binary, texts binary"


def _deal(owner: np.ndarray, classes: np.ndarray, sizes: np.ndarray, hashes: np.ndarray,
          part: np.ndarray, parts: int, texts: np.ndarray | None = None):
    """One row per part with its share of (class, shingle) entries; entries
    are in owner order, and a class stands once before its run."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(bounds)).tolist():
        own = order[bounds[p]:bounds[p + 1]]
        runs = np.flatnonzero(np.diff(owner[own], prepend=-1))
        held = owner[own][runs]
        rows.append((p, classes[held].tobytes(), sizes[held].astype("<i4").tobytes(),
                     np.diff(runs, append=len(own)).astype("<i4").tobytes(), hashes[own].tobytes(),
                     b"" if texts is None else texts[own].astype("<i4").tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
            names=["part", "classes", "sizes", "counts", "hashes", "texts"])


def _gathered(batches):
    """The entries of a whole part: class, size, shingle and count arrays."""
    columns = {"classes": "<i8", "sizes": "<i4", "counts": "<i4", "hashes": "<u8", "texts": "<i4"}
    pieces = {c: [] for c in columns}
    for batch in batches:
        for c in columns:
            pieces[c] += batch.column(c).to_pylist()
    read = {c: np.frombuffer(b"".join(pieces.pop(c)), t) for c, t in columns.items()}
    runs = np.repeat(np.arange(len(read["classes"])), read["counts"])
    return read["classes"], read["sizes"], runs, read["hashes"], read["texts"]


def prefix_length(size, percent: int = MIN_PERCENT):
    """Shingles among which a set must share one with any linked set."""
    return size - (percent * size + 99) // 100 + 1


def classes_with_candidates(docs: DataFrame, n_entries: int, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Classes whose prefix holds a shingle of another class: class_id,
    n_shingles, prefix (shared shingles in it) and shared (all shared ones,
    as little-endian 64-bit hashes)."""
    parts = max(1, -(-n_entries // SHINGLES_PER_TASK))

    def send_shingles(batches):
        for _, sets in _set_batches(batches, size):
            by_class = {_class_id(s): s for s in sets if len(s)}
            if by_class:
                sizes = np.array([len(s) for s in by_class.values()])
                hashes = np.concatenate(list(by_class.values()))
                yield from _deal(np.repeat(np.arange(len(sizes)), sizes), np.array(list(by_class), dtype=np.int64), sizes, hashes,
                                 ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int64), parts)

    def count_and_return(batches):
        classes, sizes, runs, hashes, _ = _gathered(batches)
        if not len(hashes):
            return
        # copies of a document send their class again: keep one
        _, first = np.unique(classes, return_index=True)
        single = np.zeros(len(classes), dtype=bool)
        single[first] = True
        keep = single[runs]
        runs, hashes = runs[keep], hashes[keep]
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[0]]))
        counts = np.diff(starts, append=len(order))
        texts = np.empty(len(order), dtype=np.int32)
        texts[order] = np.repeat(counts, counts)
        shared = texts > 1
        if shared.any():
            runs, hashes, texts = runs[shared], hashes[shared], texts[shared]
            part = mixed(classes.astype(np.uint64))[runs] % np.uint64(parts)
            yield from _deal(runs, classes, sizes, hashes, part.astype(np.int64), parts, texts)

    def find_prefixes(batches):
        classes, sizes, runs, hashes, texts = _gathered(batches)
        if not len(hashes):
            return
        owner, entry = classes[runs], sizes[runs]
        order = np.lexsort((hashes, texts, owner))
        owner, entry, hashes = owner[order], entry[order], hashes[order]
        starts = np.flatnonzero(np.diff(owner, prepend=~owner[0]))
        ends = np.append(starts[1:], len(owner))
        n = entry[starts].astype(np.int64)
        # shingles of this class alone come first in the order
        inside = prefix_length(n, percent) - (n - (ends - starts))
        alive = np.flatnonzero(inside > 0).tolist()
        for at in range(0, len(alive), 1000):
            some = alive[at:at + 1000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[starts[some]]), pa.array(n[some]),
                 pa.array([hashes[starts[i]:min(ends[i], starts[i] + inside[i])].astype(np.int64) for i in some], pa.list_(pa.int64())),
                 pa.array([np.sort(hashes[starts[i]:ends[i]]).tobytes() for i in some], pa.binary())],
                names=["class_id", "n_shingles", "prefix", "shared"])

    return (docs.select("doc_id", "text").mapInArrow(send_shingles, PACKED).repartitionById(parts, "part")
            .mapInArrow(count_and_return, PACKED).repartitionById(parts, "part")
            .mapInArrow(find_prefixes, "class_id long, n_shingles long, prefix array<long>, shared binary"))


def common_counts(owner: np.ndarray, tokens: np.ndarray, n: int) -> np.ndarray:
    """Matrix of common tokens of ``n`` sets given as (owner, token) entries.
    Tokens of few sets are counted pair by pair, the others by a product of
    incidence matrices, some thousand columns at a time."""
    order = np.lexsort((owner, tokens))
    owner, tokens = owner[order], tokens[order]
    starts = np.flatnonzero(np.diff(tokens, prepend=~tokens[0]))
    held = np.diff(starts, append=len(tokens))
    often = np.repeat(held > 24, held)
    out = np.zeros(n * n, dtype=np.int64)
    o, t = owner[~often], tokens[~often]
    for shift in range(1, 24):
        same = t[:-shift] == t[shift:]
        if not same.any():
            break
        out += np.bincount(o[:-shift][same] * n + o[shift:][same], minlength=n * n)
    out = out.reshape(n, n)
    column = np.repeat(np.arange((held > 24).sum()), held[held > 24])
    rows = owner[often]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = (column >= first) & (column < first + 4096)
        table = np.zeros((n, 4096), dtype=np.float32)
        table[rows[here], column[here] - first] = 1
        out += np.triu(table @ table.T, 1).astype(np.int64)
    return out + out.T


def spanning_links(classes: np.ndarray, sizes: np.ndarray, shared: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked class with the smallest class it is connected to here."""
    sets = [np.frombuffer(s, "<u8") for s in shared]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = common_counts(owner, np.concatenate(sets), len(sets))
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(sets))
    return classes[moved], classes[label[moved]]


def class_links(candidates: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Spanning links (a, b) between the classes of ``candidates``."""
    own = F.struct("n_shingles", "prefix")
    groups = candidates.groupBy(own.alias("key")).agg(F.min("class_id").alias("group_id"))
    by_shingle = groups.select("group_id", F.explode("key.prefix").alias("shingle"))
    leaders = by_shingle.groupBy("shingle").agg(F.min("group_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    families = components(by_shingle.join(leaders, "shingle").select(F.col("group_id").alias("a"), F.col("leader").alias("b")))
    # a group alone in its family still links its own members
    members = (candidates.join(groups, F.struct("n_shingles", "prefix") == F.col("key"))
               .join(families.withColumnRenamed("node", "group_id"), "group_id", "left")
               .select("class_id", "n_shingles", "shared", F.coalesce("component", "group_id").alias("family")))
    members = stored(members, "family-members")
    sizes = members.groupBy("family").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    bins = max(1, -(-members.count() // BLOCK))
    placed = (members.join(sizes, "family").withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    # small families share a task; large ones are compared block by block
    small = F.col("blocks") == 1
    unit = F.struct(F.when(small, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.col("family")).alias("of"),
                    F.when(small, -1).otherwise(F.least("block", "other")).alias("left"), F.greatest("block", "other").alias("right"))

    def compare(part):
        a, b = spanning_links(part.column("class_id").to_numpy(), part.column("n_shingles").to_numpy(),
                              part.column("shared").to_pylist(), percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (placed.select("class_id", "n_shingles", "shared", unit.alias("unit"))
            .groupBy("unit").applyInArrow(compare, "a long, b long"))


def linked_rows(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``document_classes`` with component, which is equal for all
    rows that are connected over links."""
    rows = stored(document_classes(docs, size), "document-classes")
    entries = rows.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = stored(classes_with_candidates(docs, entries, size, percent), "join-candidates")
    linked = components(class_links(candidates, percent))
    return rows.join(linked.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id"))


def near_duplicate_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles, class_id and component_id (the smallest doc_id
    reachable over links) of every document."""
    rows = linked_rows(docs, size, percent)
    smallest = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", "class_id",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of every linked group: the one with the smallest doc_id, NULL
    being the largest. Rows without shingles all stay."""
    rows = linked_rows(docs).where("n_shingles > 0")
    distinct = rows.groupBy("component", "doc_id", "row_key").agg(F.count("*").alias("n"))
    first = distinct.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    judged = distinct.join(first, "component").select("row_key", "n", (F.col("row_key") == F.col("first.row_key")).alias("stays"))
    # few rows stand more than once, and only those are brought together
    others = stored(judged.where("not stays or n > 1"), "rows-not-first")
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row_key().alias("row_key"))
    once = keyed.join(others, "row_key", "left_anti")
    repeated = keyed.join(others.where("stays"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.union(repeated).select("doc.*")
