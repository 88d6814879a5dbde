"""Operators over documents, compared with plain Python on small made-up texts
that include NULL, blank, repeated and very long ones, and columns whose names
clash with the operators' own."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from blockseal.llm import (
    decontamination, language_id, quality_rules, repeated_passages, similarity_join, toxicity)

SCHEMA = "doc_id long, text string, size long, class_id string, spans string, failed string, n long"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", "y", "z", 2) for i, t in enumerate(texts)], SCHEMA)


def words(rng, n, stock=5000):
    return [f"w{rng.randrange(stock)}" for _ in range(n)]


def edited(rng, text, changes):
    parts = text.split()
    for _ in range(changes):
        parts[rng.randrange(len(parts))] = f"new{rng.randrange(10**6)}"
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [" ".join(words(rng, n)) for n in (80, 80, 120, 300, 6)]
    near = [edited(rng, b, k) for b in base[:4] for k in (1, 1, 2, 3, 5, 8)]
    chain = base[0]
    for _ in range(8):  # each near the last, the ends far apart
        chain = edited(rng, chain, 2)
        near.append(chain)
    return [None, "", " \n\t", "one two", "ONE  two\n", "one", *base, *near, base[0], base[0].upper(), " ".join(words(rng, 60_000))]


@pytest.mark.parametrize("block", [4, 500])
def test_near_duplicate_components(spark, texts, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        same = len(sets[a] & sets[b])
        if same and 100 * same >= 75 * (len(sets[a]) + len(sets[b]) - same):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    rows = similarity_join.near_duplicate_components(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(i, len(s), label[i]) for i, s in enumerate(sets)]
    kept = similarity_join.one_of_each(frame(spark, texts))
    assert kept.columns == frame(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_one_row_of_each_group_outlives_both_stages(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(words(rng, 80)) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, edited(rng, d, 1)), (4, a), (4, e), (5, None), (5, None), (6, " ")]
    docs = frame(spark, []).union(spark.createDataFrame([(i, t, 1, "x", "y", "z", 2) for i, t in rows], SCHEMA))
    firsts = similarity_join.one_of_each(docs)
    assert firsts.dtypes == docs.dtypes
    found = sorted((r.doc_id or 0, (r.text or "")) for r in firsts.collect())
    assert [i for i, _ in found] == [0, 1, 2, 3, 4, 5, 5, 6]
    assert {(0, c), (1, a), (2, b), (4, e)} <= set(found)
    assert sorted((r.doc_id or 0, r.text or "") for r in repeated_passages.without_repeats(firsts).collect()) == found


def test_repeated_passages(spark):
    rng = random.Random(5)
    letters = "abcdefgh é漢"
    make = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared, twice = make(300), make(210)
    texts = [None, "", "short", "short", make(500) + shared + make(50), shared[:250] + make(400), twice + make(90) + twice,
             "ab" * 400, make(700), make(199), shared[20:] + shared, make(30_000)]
    texts += [texts[8], texts[9]]
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for i, t in enumerate(raw):
        for k in range(len(t) - 199):
            seen.setdefault(t[k:k + 200], []).append((i, k))
    gone = [set() for _ in raw]
    for places in seen.values():
        if len(places) > 1:
            for i, k in places:
                gone[i].update(range(k, k + 200))
    rows = {r.doc_id: r for r in repeated_passages.cut_repeats(frame(spark, texts)).collect()}
    for i, t in enumerate(raw):
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(t) if k not in gone[i])
        assert rows[i].n_bytes == len(t)
        assert sum(r.end - r.start for r in rows[i].removed) == len(gone[i])
    left = repeated_passages.without_repeats(frame(spark, texts))
    assert left.columns == frame(spark, []).columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(raw) if len(gone[i]) < len(t) or not t}


def test_quality_ledger(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", good, good, good.upper(), "a b c " * 40, good + "\nline\nline\n\n \n", " ".join(["#x$"] * 5 + [good])]
    rows = sorted(quality_rules.ledger(frame(spark, texts)).collect(), key=lambda r: r.doc.doc_id)
    assert [r.n_words for r in rows] == [0, 0, 60, 60, 60, 120, 62, 65]
    assert [r.n_repeat_words for r in rows] == [0, 0, 0, 0, 0, 120, 0, 5]
    assert [r.n_dup_lines for r in rows] == [0, 0, 0, 0, 0, 0, 1, 0]
    assert [r.n_symbols for r in rows] == [0, 0, 0, 0, 0, 0, 0, 10]
    kept = quality_rules.accepted(frame(spark, texts))
    assert kept.columns == frame(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 6]
    names = list(quality_rules.RULES)
    failed = [{n for bit, n in enumerate(names) if r.failed >> bit & 1} for r in rows]
    for r in quality_rules.ablation(quality_rules.ledger(frame(spark, texts))).collect():
        assert r.n_failed == sum(r.rule in f for f in failed)
        assert r.n_failed_only_this == sum(f == {r.rule} for f in failed)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_benchmark_overlaps_with_substitutions(spark, broadcast_rows):
    rng = random.Random(7)
    items = [" ".join(words(rng, n)) for n in (40, 30, 14, 5)]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (1, items[2]), (9, None)], "item_id long, text string")
    filler = lambda n: " ".join(words(rng, n, 10**6))
    swapped = items[1].split()
    swapped[7] = swapped[20] = "other"
    texts = [None, "", filler(3000), f"{filler(50)} {items[0].upper()}! {filler(50)}", " ".join(swapped), items[2], items[3],
             f"{filler(9)} {' '.join(items[0].split()[10:25])} {filler(9)}", items[0]]
    rows = decontamination.benchmark_overlaps(frame(spark, texts), benchmark, broadcast_rows).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(3, 0), (4, 1), (5, 1), (5, 2), (6, 3), (7, 0), (8, 0)}
    clean = decontamination.uncontaminated(frame(spark, texts), benchmark)
    assert clean.columns == frame(spark, []).columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2]


def test_a_seed_survives_all_allowed_substitutions(spark):
    window, allowed = decontamination.WINDOW, decontamination.WINDOW - decontamination.MIN_SAME
    fits = [{at + k for k, used in enumerate(mask) if used == "1"}
            for mask in decontamination.MASKS for at in range(window - len(mask) + 1)]
    for changed in combinations(range(window), allowed):
        assert any(places.isdisjoint(changed) for places in fits), changed
    item = [f"w{k}" for k in range(60)]
    reworded = " ".join("other" if k % 5 == 4 else w for k, w in enumerate(item))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    (row,) = decontamination.benchmark_overlaps(frame(spark, [reworded]), benchmark).collect()
    assert (row.doc_id, row.item_id, row.n_same) == (0, 1, 11)


def test_short_and_unspaced_benchmark_items(spark):
    items = ["How old is the Moon?", "水の沸点は何度ですか", "แมวกินปลา", " ".join(f"w{k}" for k in range(11)), "?!", "東京は日本の首都であり世界最大の都市の一つです"]
    texts = ["Quiz: how old is the moon", "how old is the sun", "問題。水の沸点は何度ですか？百度。", "水の温度は何度ですか", "ดูแมวกินปลาสิ",
             f"see {items[3]} there", "東京は日本の首都であり世界最小の都市の一つです", "東京の天気"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = decontamination.benchmark_overlaps(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 0), (2, 1), (4, 2), (5, 3), (6, 5)}


def test_very_short_items_and_odd_ids(spark):
    item = " ".join(f"w{k}" for k in range(20))
    benchmark = spark.createDataFrame([(1, "Yes."), (2, item)], "item_id long, text string")
    texts = [(1, "Yes, of course."), (2, "Is it?\nyes\nFine."), (None, f"a {item} b"), (None, "clean"), (3, f"{item}"), (3, "clean too"), (3, None)]
    docs = frame(spark, []).union(spark.createDataFrame([(i, t, 1, "x", "y", "z", 2) for i, t in texts], SCHEMA))
    rows = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.doc_start) for r in rows} == {(2, 1, 2), (None, 2, 1), (3, 2, 0)}
    kept = decontamination.uncontaminated(docs, benchmark)
    assert kept.dtypes == docs.dtypes
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean"), (1, texts[0][1]), (3, ""), (3, "clean too")]


def test_overlaps_equal_a_search_of_all_places(spark):
    rng = random.Random(17)
    items = [words(rng, n, 40) for n in (4, 6, 12, 20, 35)]
    texts = []
    for _ in range(60):
        text = words(rng, 30, 40)
        part = list(rng.choice(items))
        for _ in range(rng.randrange(5)):
            part[rng.randrange(len(part))] = "other"
        texts.append(text[:15] + part + text[15:])

    def held(text, item):
        if len(item) < decontamination.MIN_SAME:
            return any(text[k:k + len(item)] == item for k in range(len(text)))
        for shift in range(-len(item), len(text)):
            same = [0 <= k + shift < len(text) and text[k + shift] == w for k, w in enumerate(item)]
            if any(sum(same[k:k + decontamination.WINDOW]) >= decontamination.MIN_SAME for k in range(len(same))):
                return True
        return False

    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    rows = decontamination.benchmark_overlaps(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(d, i) for d, t in enumerate(texts) for i, x in enumerate(items) if held(t, x)}


def test_windows_with_equal_hashes_are_compared_by_word(spark, monkeypatch):
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *columns: F.lit(-1 << 40))
    texts = [" ".join(f"w{k}" for k in range(100)), "a a a a a"]
    rows = quality_rules.ledger(frame(spark, texts)).collect()
    assert [r.n_repeat_words for r in rows] == [0, 5]


def test_long_benchmark_items_are_broadcast_without_their_text(spark):
    rng = random.Random(11)
    item = " ".join(words(rng, 3000, 10**6))  # with its text in every seed row, several hundred MB
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    limit = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "16m")
    try:
        (row,) = decontamination.benchmark_overlaps(frame(spark, [f"before {item} after", "other"]), benchmark).collect()
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", limit)
    assert (row.doc_id, row.doc_start, len(row.passage)) == (0, 1, 3000)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(11)
    stock = {"en": "the of and thing water strong with", "de": "der und ich nicht schön durch wasser",
             "fr": "le très est été nous eau fort"}
    rows = [(i, " ".join(rng.choice(stock[lang].split()) for _ in range(30)), lang) for i, lang in enumerate(list(stock) * 40)]
    rows += [(900, None, "en"), (901, " 12 .", "de"), (902, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") < 60).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].lang_pred == lang for i, _, lang in rows[60:120])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "en"]
    assert {r.lang_pred for r in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}
    signs = docs.union(spark.createDataFrame([(i, t, None) for i, t in enumerate("½²③_", 903)], docs.schema))
    assert all(r.lang_pred == "und" for r in language_id.identify_languages(signs, F.col("doc_id") < 60).collect() if r.doc_id > 902)
    assert language_id.identify_languages(docs.limit(0), F.lit(True)).collect() == []


def test_language_features_do_not_depend_on_other_texts():
    texts = ["ab", "", "the water is strong", "é"]
    together = language_id.features(texts)
    for k, text in enumerate(texts):
        assert (language_id.features([text])[0] == together[k]).all()


def test_toxic_clauses(spark):
    # made-up texts: a new insult is learned from labels, chance hits are not
    rng = random.Random(13)
    docs, labels = [], []
    for i in range(400):
        text = words(rng, 100)
        if toxic := i % 8 == 0:
            for k in range(4):
                text.insert(rng.randrange(100), f"zorgblat{rng.choice('abcd')}")
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(toxic)))
    odd = {1000: None, 1001: "", 1002: "You are a worthless idiot.", 1003: "He is not an idiot.", 1004: "What a nice day."}
    docs = spark.createDataFrame([*docs, *((i, t, "x") for i, t in odd.items())], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*labels, (1, 0), (5000, 1), (7, None)], "doc_id long, toxic long")
    lexicon = toxicity.learn(docs, labels, F.col("doc_id") < 300)
    got = {r.doc_id: r for r in toxicity.score_texts(docs, lexicon).collect()}
    assert all(got[i].predicted == (i % 8 == 0) for i in range(300, 400))
    assert got[1002].predicted and not any(got[i].predicted for i in (1000, 1001, 1004))
    assert got[1003].score < got[1002].score
    unlabelled = toxicity.learn(docs, labels, F.lit(False))
    assert {r.doc_id for r in toxicity.score_texts(docs, unlabelled).collect() if r.predicted} == {1002}


def test_empty_table(spark):
    none, items = frame(spark, []), spark.createDataFrame([(1, "x")], "item_id long, text string")
    for result in (similarity_join.near_duplicate_components(none), repeated_passages.cut_repeats(none),
                   quality_rules.accepted(none), decontamination.benchmark_overlaps(none, items)):
        assert result.collect() == []
