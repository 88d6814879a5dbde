"""Removes lines that many documents share, such as menus and footers.

A line's key is the line without white space at its ends and with A-Z
lower-cased. Each document sends one row per distinct key, with a 128-bit hash
in place of the line; Spark counts the documents of every key, and the places
of common lines return to their documents, whose other lines stay in order.

Every row is a document of its own, also among rows with equal or NULL doc_id.
NULL text is one empty line and stays NULL. Empty lines have no key and always
stay. A text of any length is one task's work for as long as it is split. An
empty table gives an empty result. Columns of the documents may have any names:
they return inside the struct ``doc``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockseal.llm.worker import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Rows with equal doc_id and text lose the same lines, so these columns are
#: enough to bring the places back.
ROW_KEY = ["row_id", "text_key", "text_key2"]


def _line_hashes(min_chars: int):
    """Task function: a row for each distinct line key of each text."""

    def hashes(batches):
        import xxhash

        digest = xxhash.xxh3_128_digest
        for batch in batches:
            owner, keys, places = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found: dict[bytes, list[int]] = {}
                # bytes.lower changes A-Z only
                for at, line in enumerate(text.encode().lower().split(b"\n")):
                    key = line.strip(WHITE_SPACE)
                    if key and (min_chars == 1 or len(key.decode()) >= min_chars):
                        found.setdefault(key, []).append(at)
                owner += [row] * len(found)
                keys += [digest(k) for k in found]
                places += found.values()
            halves = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
            rows = batch.select(ROW_KEY).take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(places, pa.list_(pa.int32()))],
                names=[*ROW_KEY, "line_key", "line_key2", "places"])

    return hashes


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending places ``dropped``: the runs
    between them, joined."""
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
    end = lambda i: F.coalesce(F.get(dropped, i), F.size(lines))
    runs = F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i)))
    return F.array_join(F.flatten(runs), "\n")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Every document as ``doc`` (its own columns), with ``kept`` (the text
    without lines whose key has at least ``min_chars`` characters and occurs in
    at least ``min_docs`` documents), ``n_lines`` (before) and ``dropped``
    (ascending places of the lines removed)."""
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"].alias("row_id"),
        F.xxhash64(docs["text"]).alias("text_key"), F.xxhash64(F.lit(1), docs["text"]).alias("text_key2"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = stored(rows.where("doc.text is not null").select(*ROW_KEY, "doc.text").mapInArrow(
        _line_hashes(min_chars),
        f"row_id {id_type}, text_key long, text_key2 long, line_key long, line_key2 long, places array<int>"), "line-keys")
    common = lines.groupBy("line_key", "line_key2").count().where(F.col("count") >= min_docs).drop("count")
    # equal rows give equal lists of places, which the set takes once
    dropped = (lines.join(common, ["line_key", "line_key2"]).groupBy(*ROW_KEY)
               .agg(F.array_sort(F.flatten(F.collect_set("places"))).alias("dropped")))
    a, b = rows.alias("a"), dropped.alias("b")
    same_row = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ROW_KEY]
    found = a.join(b, same_row[0] & same_row[1] & same_row[2], "left").select("a.doc", "b.dropped")
    text = F.col("doc.text")
    # a lambda's argument is split once, a column inside one for every run
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: _without(lines, F.col("dropped")))[0]
    return found.select(
        "doc", F.when(F.col("dropped").isNull(), text).otherwise(kept).alias("kept"),
        F.coalesce(F.size(F.split(text, "\n")), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
