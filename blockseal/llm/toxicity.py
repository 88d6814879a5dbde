"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first mapped to classes: insult, threat, target (someone spoken to
or about), negation and reported speech. Small transducers then read a
clause's classes and carry a weight: one accepts an insult or threat and
raises it when a target stands near, one lowers it behind a negation, one
lowers it in reported speech. Composed, they accept a clause along one path,
whose kind (plain, targeted, negated, reported ...) and word decide its
weight. A word alone never counts twice in one clause. A text's score says how
surprising its matched clauses are for a clean text of its length: what is an
insult in one place is a chance hit in a book.

Insults begin with SEED_INSULTS. Labelled texts add word stems that are much
more frequent in toxic texts, and set how often each stem occurs in clean
texts and how toxic each kind of path is. About
``SAMPLE_DOCS`` labelled documents are read for that; every whole text is
scored, in a time that grows with its length. NULL and empty texts score 0.
Labels without text, and texts without label, teach nothing; of several labels
for one doc_id, any one counts. Repeated rows get equal scores. An empty table
gives an empty result. Only ``keep`` of the other columns is returned.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockseal.llm.worker import stored

SAMPLE_DOCS = 10_000
LEAST_PLACES = 8    # different words before a learned stem in toxic texts
LEAST_RATIO = 10    # its frequency in toxic texts over that in clean ones
LEAST_PROOF = 6     # log-likelihood gained by tying it to toxic texts
DOUBT = 5           # log-likelihood at which a text is as likely toxic as not
SEED_CHANCE = 1e-6  # frequency of each seed in clean texts
THRESHOLD = 0.3

# word lists of the grammar, by class
SEED_INSULTS = ("clown", "disgusting", "filth", "fool", "idiot", "imbecile", "loser", "moron", "pathetic",
                "scum", "stupid", "trash", "vermin", "worthless")
THREATS = ("kill you", "hurt you", "destroy you", "beat you", "burn you", "find you", "make you pay", "shoot you")
TARGETS = {"you", "your", "you're", "he", "she", "they", "them", "these", "those", "du", "ihr", "sie", "tu", "vous", "ustedes", "ellos"}
NEGATIONS = {"not", "never", "isn't", "aren't", "nicht", "kein", "keine", "nunca", "jamais"}
REPORTS = {"said", "says", "wrote", "called", "claimed", "quoted", "accused", "sagte", "dijo", "disait"}

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
STEM_LENGTHS = range(4, 11)


class Transducer:
    """Reads word classes; every arc goes to a state and may multiply the
    weight kind with a mark. Missing arcs stay in the same state."""

    def __init__(self, arcs: dict[tuple[int, str], tuple[int, str]]):
        self.arcs = arcs

    def step(self, state: int, kind: str) -> tuple[int, str]:
        return self.arcs.get((state, kind), (state, ""))

    def compose(self, other: Transducer) -> Transducer:
        """Both read the same classes side by side; states are paired."""
        def size(t: Transducer) -> int:
            return 1 + max(max(s, to) for (s, _), (to, _) in t.arcs.items())
        n, m = size(self), size(other)
        kinds = {k for t in (self, other) for _, k in t.arcs}
        arcs = {}
        for a in range(n):
            for b in range(m):
                for kind in kinds:
                    (to_a, mark_a), (to_b, mark_b) = self.step(a, kind), other.step(b, kind)
                    arcs[a * m + b, kind] = (to_a * m + to_b, mark_a + mark_b)
        return Transducer(arcs)


# T target, A attack (insult or threat), N negation, R reported speech
TARGETING = Transducer({(0, "T"): (1, ""), (0, "A"): (2, "a"), (1, "A"): (2, "at"), (2, "T"): (2, "t")})
NEGATING = Transducer({(0, "N"): (1, ""), (1, "A"): (0, "n")})
REPORTING = Transducer({(0, "R"): (1, ""), (1, "A"): (1, "r")})
GRAMMAR = TARGETING.compose(NEGATING).compose(REPORTING)

# chance that a matched clause is toxic, by the kind of its path, before any
# labels are seen; labelled texts move it
PRIOR = {"plain": 0.6, "targeted": 0.9, "negated": 0.2, "reported": 0.25}
PRIOR_TEXTS = 4


def path_kind(classes: str) -> str | None:
    """How the grammar accepts a clause, or None."""
    state, marks = 0, ""
    for kind in classes:
        state, mark = GRAMMAR.step(state, kind)
        marks += mark
    if "a" not in marks:
        return None
    return "reported" if "r" in marks else "negated" if "n" in marks else "targeted" if "t" in marks else "plain"


@dataclass(frozen=True)
class Lexicon:
    """Attack stems with their frequency in clean texts (hits per word), and
    the weight of each kind of path."""
    stems: dict[str, float]
    kinds: dict[str, float]


def n_words(text: str) -> int:
    return max(1, len(text.split()))


class Matcher:
    """Finds the clauses of a text that hold an attack and reads them."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for stem in lexicon.stems:
            self.automaton.add_word(stem, stem)
        self.automaton.make_automaton()

    def clauses(self, text: str):
        """(kind of path, frequency of the rarest stem) of matched clauses."""
        text = text.lower()
        end_of_last = -1
        found: dict[int, str] = {}
        for end, stem in self.automaton.iter(text):
            start = end - len(stem) + 1
            if start == 0 or not text[start - 1].isalnum():
                found[start] = stem
        starts = sorted(found)
        for at, start in enumerate(starts):
            if start <= end_of_last:
                continue
            # a clause begins after the last one read, so no part is read twice
            begin = max(end_of_last, *(text.rfind(c, end_of_last + 1, start) for c in ".!?;:\n")) + 1
            stop = CLAUSE_END.search(text, start)
            end_of_last = stop.start() if stop else len(text)
            attacks = {s: found[s] for s in starts[at:bisect_left(starts, end_of_last)]}
            classes = "".join(
                "A" if m.start() in attacks else "T" if m[0] in TARGETS else "N" if m[0] in NEGATIONS else "R" if m[0] in REPORTS else ""
                for m in WORD.finditer(text, begin, end_of_last))
            if kind := path_kind(classes):
                yield kind, min(self.lexicon.stems[s] for s in attacks.values())

    def score(self, text: str) -> float:
        found = [(self.lexicon.kinds[kind], chance) for kind, chance in self.clauses(text)]
        if not found:
            return 0.0
        hits, words = sum(weight for weight, _ in found), n_words(text)
        surprise = sum(weight * (math.log(hits / (words * chance)) - 1) for weight, chance in found)
        return 1 / (1 + math.exp(min(DOUBT - surprise, 50)))


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """text, toxic and n_words of about ``sample_docs`` labelled documents at most,
    picked by a hash of doc_id before the tables meet."""
    known = labels.where(learn_from & F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, sample_docs / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    n_words = F.size(F.split("text", "\\s+")).cast("long").alias("n_words")
    return stored(docs.where(learn_from & drawn & F.col("text").isNotNull()).select("doc_id", "text", n_words)
                  .join(known.where(drawn), "doc_id").select("text", "toxic", "n_words"), "toxicity-sample")


def stem_places(text: str) -> set[tuple[str, str]]:
    """Every stem of the text's words with the word before it."""
    words = WORD.findall(text.lower())
    return {(word[:n], before) for before, word in zip(["", *words], words) for n in STEM_LENGTHS if len(word) >= n}


def learned_stems(sample: DataFrame, clean_words: int) -> dict[str, float]:
    """Word stems that mark toxic texts, with their frequency in clean texts.
    They stand behind many different words: a word of one text that was copied
    often is not one."""
    sizes = {r["toxic"]: r for r in sample.groupBy((F.col("toxic") > 0).alias("toxic")).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")).collect()}
    if len(sizes) < 2:
        return {}
    toxic_share = sizes[True]["n"] / (sizes[True]["n"] + sizes[False]["n"])

    def places(batches):
        for batch in batches:
            for text in batch.column("text").to_pylist():
                stems, before = zip(*(stem_places(text) or {("", "")}))
                seen = set()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stems, pa.string()), pa.array(before, pa.string()),
                     pa.array([0 if s in seen or seen.add(s) else 1 for s in stems], pa.int32())], names=["stem", "before", "text"])

    def count_clean(stems):
        def inner(batches):
            texts, hits = Counter(), Counter()
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    own = Counter(s for s, _ in stem_places(text) if s in stems)
                    hits.update(own)
                    texts.update(own.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(hits), pa.string()), pa.array([texts[s] for s in hits], pa.int64()), pa.array(list(hits.values()), pa.int64())],
                names=["stem", "texts", "hits"])
        return inner

    in_toxic = (sample.where("toxic > 0").mapInArrow(places, "stem string, before string, text int")
                .groupBy("stem", "before").agg(F.sum("text").alias("texts"), F.count("*").alias("hits"))
                .groupBy("stem").agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits"), F.count("*").alias("places")))
    toxic = {r["stem"]: r for r in in_toxic.where((F.col("places") >= LEAST_PLACES) & (F.col("stem") != "")).collect()}
    clean = {r["stem"]: (r["texts"], r["hits"]) for r in
             sample.where("toxic = 0").mapInArrow(count_clean(set(toxic)), "stem string, texts long, hits long")
             .groupBy("stem").agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits")).collect()}

    def proof(in_toxic: int, in_clean: int) -> float:
        n = in_toxic + in_clean
        parts = ((in_toxic, toxic_share), (in_clean, 1 - toxic_share))
        return sum(k * math.log(k / n / p) for k, p in parts if k)

    marks = {}
    for stem, row in toxic.items():
        texts, hits = clean.get(stem, (0, 0))
        ratio = row["hits"] / sizes[True]["words"] / ((hits + 0.5) / sizes[False]["words"])
        if ratio >= LEAST_RATIO and proof(row["texts"], texts) >= LEAST_PROOF:
            marks[stem] = row["hits"]
    # of a chain of stems, the shortest that finds clearly more; of about equal ones, the longest
    nearly = 0.95
    widest = {s: n for s, n in marks.items() if not any(nearly * marks.get(s[:k], 0) > n for k in STEM_LENGTHS if k < len(s))}
    extended = {s[:-1] for s, n in marks.items() if n >= nearly * marks.get(s[:-1], n + 1)}
    return {s: (clean.get(s, (0, 0))[1] + 0.5) / clean_words for s in widest if s not in extended}


def learn(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Lexicon:
    sample = labelled_sample(docs, labels, learn_from)
    clean_words = max(1, sample.where("toxic = 0").agg(F.sum("n_words")).first()[0] or 0)
    stems = {s: SEED_CHANCE for s in (*SEED_INSULTS, *THREATS)} | learned_stems(sample, clean_words)
    first = Lexicon(stems, PRIOR)

    def count(batches):
        matcher, counts = Matcher(first), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts.update({(kind, label > 0) for kind, _ in matcher.clauses(text)})
        yield pa.RecordBatch.from_pylist([{"kind": k, "toxic": t, "n": n} for (k, t), n in counts.items()],
                                         schema=pa.schema([("kind", pa.string()), ("toxic", pa.bool_()), ("n", pa.int64())]))

    seen = defaultdict(int)
    for row in (sample.mapInArrow(count, "kind string, toxic boolean, n long")
                .groupBy("kind", "toxic").agg(F.sum("n").alias("n")).collect()):
        seen[row["kind"], row["toxic"]] = row["n"]
    kinds = {k: (p * PRIOR_TEXTS + seen[k, True]) / (PRIOR_TEXTS + seen[k, True] + seen[k, False]) for k, p in PRIOR.items()}
    return Lexicon(stems, {k: p / max(kinds.values()) for k, p in kinds.items()})


def score_texts(docs: DataFrame, lexicon: Lexicon, keep: list[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with score (0 to 1), predicted
    (1 from THRESHOLD on) and clauses, the number of matched clauses."""
    keep = list(keep)
    schema = docs.select(*keep).withColumns({"score": F.lit(0.0), "predicted": F.lit(0), "clauses": F.lit(0)}).schema

    def score(batches):
        matcher = Matcher(lexicon)
        for batch in batches:
            texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
            scores = [matcher.score(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(scores, pa.float64()), pa.array([int(s >= THRESHOLD) for s in scores], pa.int32()),
                 pa.array([sum(1 for _ in matcher.clauses(t)) if s else 0 for t, s in zip(texts, scores)], pa.int32())], names=schema.names)

    return docs.select(*keep, F.col("text").alias("text to read")).mapInArrow(score, schema)
