"""Line removal, hard negatives and conversation repair, compared with plain
Python on small made-up tables with odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockseal.llm import conversation_repair, hard_negatives, line_dedup

ENDS = " \t\n\x0b\x0c\r"


def test_common_lines_go(spark):
    rng = random.Random(2)
    stock = ["Menu", " menu\t", "MENU\r", "Ärger", "ärger", "", "  ", "Home | About", "\x0bhome | about", " menu"]
    texts = ["\n".join(rng.choice([*stock, f"own {rng.random()}"]) for _ in range(rng.randrange(12))) for _ in range(60)]
    texts += [None, "", "\n", "menu", "menu\nmenu\nx", "\n".join(["menu"] * 50_000 + ["end"])]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "menu\na", "x", 1)] * 3 + [(None, "b\nmenu", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, dropped int")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(ENDS))
    n_docs = Counter(k for _, t, *_ in rows for k in {key(x) for x in (t or "").split("\n")})
    for least, chars in ((10, 1), (3, 5)):
        want = []
        for i, t, *_ in rows:
            gone = [k for k, x in enumerate((t or "").split("\n")) if len(key(x)) >= chars and n_docs[key(x)] >= least]
            kept = None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in set(gone))
            want.append((i, kept, (t or "").count("\n") + 1, gone))
        got = line_dedup.drop_common_lines(docs, least, chars)
        assert got.select("doc.*").columns == docs.columns
        got = [(r.doc.doc_id, r.kept, r.n_lines, r.dropped) for r in got.collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert line_dedup.drop_common_lines(docs.limit(0)).collect() == []


def plain_negatives(rows, is_anchor, positives, negatives):
    ints = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    out = []
    for a in filter(is_anchor, ints):
        scores = sorted((-sum(x * y for x, y in zip(v, ints[a][1])), i) for i, (_, v) in ints.items() if i != a)
        for p, positive in [s for s in scores if ints[s[1]][0] == ints[a][0]][:positives]:
            fits = [s for s in scores if ints[s[1]][0] != ints[a][0] and -80 * p <= -100 * s[0] <= -100 * p]
            out += [(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("width,spread", [(64, 0.3), (70, 0.05), (3, 1.0)])
def test_hard_negatives(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + spread * rng.normal(size=width)).round(3).tolist()) for i in range(400)]
    rows[41:60] = [(i, i % 2, rows[40][2]) for i in range(41, 60)]  # ties
    rows[0] = (0, 1, [0.0] * width)
    odd = [(1000, None, rows[1][2]), (1020, 1, None), (1040, 1, [None] * width), (1060, 1, [float("nan")] * width),
           (1080, 2, [float("inf")] * width), (1100, 2, [1e30] * width), (None, 2, rows[1][2]), rows[20], rows[20]]
    short = (1120, 3, rows[20][2][: width // 2])
    table = spark.createDataFrame([(*r, 0) for r in [*rows, *odd, short]], "vec_id long, label int, embedding array<double>, score int")
    got = hard_negatives.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 20 == 0, 4, 3)
    want = plain_negatives([*rows, short], lambda i: i % 20 == 0, 4, 3)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_score_intervals_hold():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(500, 128)) * 300)
    codes, alignments, missed = hard_negatives.encode(vectors)
    assert (missed < 0.3 * np.linalg.norm(vectors, axis=1)).all()
    low, high = hard_negatives.AnchorPlanes(vectors[0]).intervals(
        codes, np.bitwise_count(codes).sum(axis=2, dtype=np.int64), alignments, missed, np.linalg.norm(vectors, axis=1))
    assert ((low <= vectors @ vectors[0]) & (vectors @ vectors[0] <= high)).all()


def cheapest(turns):
    """Cost and edits by a search over all positions, states and strings."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}

    def inserts(found):
        for _ in range(3):
            for last, (cost, edits, kept) in list(found.items()):
                for role in set(follow[last]) - {"s"}:
                    new = (cost + 2, edits + "I", (*kept, (role, None)))
                    found[role] = min(found.get(role, new), new, key=lambda x: x[:2])
        return found

    for at, (role, must_go, cut) in enumerate(turns):
        found = {}
        for last, (cost, edits, kept) in inserts(best).items():
            ways = [(last, (cost + 3, edits + "D", kept))]
            if not must_go:
                ways += [(r, (cost + 2 * (e == "R") + cut, edits + e, (*kept, (r, at, e))))
                         for r in follow[last] for e in "KR" if (e == "K" and r == role) or (e == "R" and r != "s")]
            for to, new in ways:
                found[to] = min(found.get(to, new), new, key=lambda x: x[:2])
        best = found
    return min((v for k, v in inserts(best).items() if k in ("", "a")), key=lambda x: x[:2])


def plain_report(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or " " if role is None else role, " " if text is None else text))
    out = []
    for conv, turns in conversations.items():
        turns.sort()
        numbers = {t for known, t, *_ in turns if known}
        faults, seen, states = Counter(), set(), []
        for _, _, role, text in turns:
            end = text.rstrip(ENDS)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            faults[fault] += 1
            states.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        initials = [s[0] for s in states]
        cost, edits, kept = cheapest(states)
        names = {"u": "user", "a": "assistant"}
        lines = [f"{names[k[0]]}:" if k[1] is None else f"{turns[k[1]][2] if k[2] == 'K' else names[k[0]]}:{turns[k[1]][3]}" for k in kept]
        out.append((conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"],
                    faults["truncated"], sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
                    hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("stretch", [1, 5, 1 << 20])
def test_conversation_repair(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    # made-up turns with every kind of fault
    texts = ["Yes.", "No!", "Why? ", "cut off", " ", "", None, "a\n", "Fine.\n\t", "Ok"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "s"]
    rows = [(c, rng.choice([t, t, t, None, t + 3]), rng.choice(roles), rng.choice([*texts, f"{rng.random()}."]))
            for c in range(150) for t in range(rng.randrange(1, 12))]
    rows += [(500, t, ("user", "assistant")[t % 2 if t % 50 else 0], f"{t // 3} said." if t % 7 else f"{t}") for t in range(3000)]
    rows += [(501, 1, "user", "Same.")] * 700 + [(None, 1, "user", "Lost.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    got = conversation_repair.repair_report(table.repartition(6)).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert sorted(map(tuple, got.collect())) == plain_report(rows)
    assert conversation_repair.repair_report(table.limit(0)).collect() == []
