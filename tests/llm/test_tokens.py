import os
import zlib

import numpy as np
import pytest

from blockseal.llm import packing, token_files, tokens
from blockseal.llm.prefix_code import PrefixCode, code_lengths
from blockseal.llm.tokens import WordEncoder
from blockseal.llm.worker import worker_state

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# made-up texts with odd white space, symbols and scripts
TEXTS = ["one two", None, "", " ", "a  b \n c", "\n x", "tab\tb", "don't stop <|endoftext|> 12ab!!.. é  b",
         "x\0 y", "mañana, naïve; 漢字 кот", "word " * 3000, "one two"]
SCHEMA = "doc_id long, text string, length int, ids string, sequence_id string"


def library_ids(texts):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(TOKENIZER)
    t.encode_special_tokens = True
    return [t.encode(x or "", add_special_tokens=False).ids + [0] for x in texts]


def frame(spark, texts):
    # columns whose names clash with the operators' own
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_word_encoder_equals_library():
    got = [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(TOKENIZER).encode([t or "" for t in TEXTS])]
    assert got == [ids[:-1] for ids in library_ids(TEXTS)]


def test_word_encoder_forgets_rare_words_only_from_its_tables(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KEPT", 3)
    rng = np.random.default_rng(3)
    parts = ["a", "ab", " ", "\n", ".", ",", "'s", " é", "_", "1", "½", "ก", "\u0301", "\t", "\r", "\x85", "漢", "<|endoftext|>", "\0", "the "]
    texts = ["".join(rng.choice(parts, rng.integers(12))) for _ in range(3000)]
    got = [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(TOKENIZER).encode(texts)]
    assert got == [ids[:-1] for ids in library_ids(texts)]


def test_pieces_and_packing(spark):
    docs = frame(spark, TEXTS)
    want = library_ids(TEXTS)
    rows = packing.pack_documents(docs, TOKENIZER, capacity=64).collect()
    for i, ids in enumerate(want):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids)
        assert all(r.length == 64 for r in own[1:]) and own[0].length <= 64
        for r in own:
            part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_sequences_hold_the_ids(spark):
    docs = frame(spark, TEXTS[:6])
    pieces = packing.token_pieces(docs, TOKENIZER, capacity=16)
    packed = packing.pack_pieces(pieces.drop("ids"), capacity=16)
    got = packing.sequences(pieces, packed).collect()
    assert all(len(r.ids) == 4 * r.length for r in got)
    assert sorted(np.frombuffer(b"".join(bytes(r.ids) for r in got), "<u4").tolist()) == \
        sorted(i for ids in library_ids(TEXTS[:6]) for i in ids)


def test_best_fit_takes_the_tightest_open_sequence():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 33, 400)
    sequence, offset = packing.best_fit_decreasing(lengths, 32)
    rooms = []  # brute force: scan all open sequences
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in rooms if r >= lengths[i]]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - lengths[i])
        else:
            rooms.append(32 - lengths[i])
    used = np.bincount(sequence, weights=lengths)
    assert sorted(32 - used) == sorted(rooms)


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 0])
    free = code_lengths(counts, 20)
    assert (free * counts).sum() == _huffman_cost(counts)
    limited = code_lengths(counts, 4)
    assert limited.max() <= 4 and sum(2.0 ** -int(b) for b in limited if b) <= 1
    assert limited[8] == 0


def _huffman_cost(counts):
    import heapq
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        a = heapq.heappop(heap) + heapq.heappop(heap)
        total += a
        heapq.heappush(heap, a)
    return total


@pytest.mark.parametrize("symbols", [[3], [0, 0, 0], list(range(50)) * 40])
def test_prefix_code_round_trip(symbols):
    symbols = np.array(symbols)
    code = PrefixCode(code_lengths(np.bincount(symbols), 12))
    stream, at = code.pack(symbols, 16)
    counts = np.full(len(at), 16)
    counts[-1] = len(symbols) - 16 * (len(at) - 1)
    assert np.concatenate(code.unpack(stream, at, counts)).tolist() == symbols.tolist()


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 1500)
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 100)
    token_files.write_token_files(frame(spark, TEXTS).repartition(3), TOKENIZER, str(tmp_path / "out"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, ids in zip(rows, library_ids(TEXTS), strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        start += len(ids)


def test_documents_without_id_come_first(spark, tmp_path):
    texts = [(5, "five"), (None, "no id"), (None, "no id"), (-3, "minus"), (5, "five again"), (None, None)]
    token_files.write_token_files(spark.createDataFrame(texts, "doc_id long, text string"), TOKENIZER, str(tmp_path / "out"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, None, -3, 5, 5]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert bytes(rows[1].ids) == bytes(rows[2].ids)


def test_empty_table(spark, tmp_path):
    none = frame(spark, [])
    assert packing.pack_documents(none, TOKENIZER).collect() == []
    token_files.write_token_files(none, TOKENIZER, str(tmp_path / "out"))
    assert token_files.read_token_files(spark, str(tmp_path / "out")).collect() == []


def test_a_worker_keeps_one_kind_of_state():
    made = []
    for key in [("a", 1), ("a", 2), ("a", 1), ("b", 1), ("a", 1)]:
        worker_state(key, lambda: made.append(key))
    assert made == [("a", 1), ("a", 2), ("b", 1), ("a", 1)]
