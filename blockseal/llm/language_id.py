"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. One binary classifier
over hashed character n-grams learns each bit; a text gets the language whose
codeword costs least, summing over the bits a loss that grows as a classifier
disagrees, weighted by how reliable that classifier is. Wrong bits are
outvoted by the others, and a close second place flags the text as ambiguous.

Classifiers learn from at most ``SAMPLE_DOCS`` labelled documents, spread
evenly over the languages; predictions read every whole text. NULL texts and
texts without a letter are ``und`` with score 0. Without labelled documents,
every text is ``und``. A text's result depends on that text alone: repeated rows
get equal results, and a tie goes to the language that sorts first. A long text
counts as a whole. An empty table gives an empty result. A NULL doc_id is
returned as it is, but such rows are never learned from; result columns named
like kept ones stand beside them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 2000
DIMENSIONS = 4096
TEXTS_AT_ONCE = 200
UNDETERMINED = "und"
AMBIGUOUS = 0.6  # scores below this are flagged


def features(texts: list[str]) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, per text."""
    packed = [b"  " + t.lower().encode("utf-8", "replace") + b" " for t in texts]
    sizes = np.array([len(p) for p in packed])
    # every text is followed by two spaces, its neighbour's or these
    raw = np.frombuffer(b"".join([*packed, b"  "]), dtype=np.uint8).astype(np.uint32)
    grams = (raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA77 + raw[2:] * 0xC2B2AE3D) >> 20
    owner = np.repeat(np.arange(len(texts)), sizes)
    counts = np.bincount(owner * DIMENSIONS + grams, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)
    return np.sqrt(counts / np.maximum(sizes[:, None], 1)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A row of plus and minus ones per language: every way to split them in
    two for up to five languages, else the best spread of several draws."""
    if n <= 5:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1).astype(np.float32)
    rng = np.random.default_rng(0)
    draws = [np.where(rng.random((n, 10 * int(np.ceil(np.log2(n))))) < 0.5, -1, 1) for _ in range(50)]
    apart = lambda m: np.max(m @ m.T - 10_000 * np.eye(n))
    return min(draws, key=apart).astype(np.float32)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray      # features x bits
    reliability: np.ndarray  # per bit

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the cheapest codeword and its share among all."""
        margins = np.clip(x @ self.weights, -2, 2)
        loss = np.exp(-margins[:, None, :] * self.codes[None]) @ self.reliability
        share = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return best, share[np.arange(len(x)), best]


def labelled_sample(docs: DataFrame, learn_from: Column, sample_docs: int = SAMPLE_DOCS) -> tuple[np.ndarray, list[str]]:
    """Features and languages of at most ``sample_docs`` documents, about as
    many of each language, picked by a hash of doc_id."""
    known = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return np.zeros((0, DIMENSIONS)), []
    each = max(1, sample_docs // len(sizes))
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(min(1.0, 1.2 * each / n))) for lang, n in sizes.items()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000

    def measure(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                x = features(part.column("text").to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("draw"), pa.array([r.tobytes() for r in x], pa.binary())],
                                                 names=["lang", "draw", "x"])

    rows = (known.select("text", "lang", draw.alias("draw")).where(draw < share)
            .mapInArrow(measure, "lang string, draw double, x binary").toPandas())
    rows = rows.sort_values(["lang", "draw"], kind="stable").groupby("lang").head(each)
    return np.array([np.frombuffer(x, np.float16) for x in rows["x"]], dtype=np.float32), rows["lang"].tolist()


def train(x: np.ndarray, languages: list[str]) -> Model | None:
    """One ridge classifier per bit, all solved at once over the sample."""
    names = sorted(set(languages))
    if not names:
        return None
    codes = codewords(len(names))
    wanted = codes[[names.index(lang) for lang in languages]].astype(np.float64)
    x64 = x.astype(np.float64)
    weights = x64.T @ np.linalg.solve(x64 @ x64.T + 0.01 * np.eye(len(x)), wanted)
    right = ((x64 @ weights > 0) == (wanted > 0)).mean(axis=0)
    return Model(names, codes, weights.astype(np.float32), (right / right.sum()).astype(np.float32))


def predict(docs: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with lang_pred, score (0 to 1)
    and ambiguous."""
    kept = docs.select(*keep)
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False)}).schema

    def label(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(len(keep)).to_pylist()]
                found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if model:
                    best, share = model.decode(features(texts))
                    clear = np.array([any(map(str.isalpha, t)) for t in texts])
                    found = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, clear)]
                    scores = np.where(clear, share, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(found), pa.array(scores.astype(np.float64)), pa.array(scores < AMBIGUOUS)],
                    names=schema.names)

    return docs.select(*keep, F.col("text").alias("text to read")).mapInArrow(label, schema)


def identify_languages(docs: DataFrame, learn_from: Column, keep: list[str] = ("doc_id",)) -> DataFrame:
    """Learn from the documents where ``learn_from`` holds and label all."""
    return predict(docs, train(*labelled_sample(docs, learn_from)), list(keep))
