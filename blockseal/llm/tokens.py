"""Text to token ids inside tasks, with the ``tokenizers`` library.

Most of the library's time on byte-level BPE files goes into splitting text,
and most words repeat, so ids are looked up per word: a text is cut before
every single space that starts a word and around single line ends, which are
token boundaries for the byte-level split rule. The ids of each distinct word are encoded once
and kept. Texts with other white space next to a space are encoded whole.
Both ways give the ids that the library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from blockseal.llm.worker import worker_state

# white space beside a space: the split rule groups such runs
RUN_OF_SPACE = re.compile(r"\s | \s|\x00")
RUN_OF_LINES = re.compile(r"\s\s")
# all white space but spaces and line ends, and the sign that marks the cuts
OTHER_SPACE = frozenset(c for c in map(chr, range(0x3001)) if c.isspace()) - {" ", "\n"} | {"\0"}
# the byte-level split rule, for the parts of unseen words
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
MAX_KEPT = 400_000  # words in each of two tables


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable ones for themselves, the others for code points from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of words as bytes. When the table is full, it becomes the old one,
    from which words still in use come back; the others are forgotten."""

    def __init__(self, tokenize, size: int):
        import regex

        self.tokenize = tokenize
        self.letters = byte_letters()
        self.parts_of = regex.compile(WORD_PARTS).findall
        self.space = self.letters[32]
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            body = word[1:] if word[:1] == " " else word
            if (letters_only := body.isalpha()) or len(parts := self.parts_of(word)) == 1:
                if letters_only and body.isascii():
                    letters = word.replace(" ", self.space)
                else:
                    letters = word.encode().decode("latin-1").translate(self.letters)
                packed = self.packed
                ids = b"".join([packed[t.id] for t in self.tokenize(letters)])
            else:
                ids = b"".join([self[p] for p in parts])
        if len(self) >= MAX_KEPT:
            self.old.clear()  # first, so that there are never three tables
            self.old.update(self)
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (spec.get("normalizer") is None and spec.get("post_processor") is None
                        and all(split.get(k) == v for k, v in BYTE_LEVEL_SPLIT.items()))
        self.known = WordIds(self.tokenizer.model.tokenize, self.tokenizer.get_vocab_size())

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, text: str) -> list[str] | None:
        """``text`` cut into words, or None if it has to stay whole."""
        if OTHER_SPACE.isdisjoint(text):
            if "  " in text or " \n" in text or "\n " in text:
                return None
            single_ends = "\n\n" not in text
        else:
            if RUN_OF_SPACE.search(text):
                return None
            single_ends = not RUN_OF_LINES.search(text)
        if single_ends:
            text = text.replace("\n", "\0\n\0")
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        words = [self._words(t) if self.by_word else None for t in texts]
        whole = iter(self._whole([t for t, w in zip(texts, words) if w is None]))
        return [next(whole) if w is None else b"".join(map(self.known.__getitem__, w)) for w in words]


def encoder(tokenizer_file: str) -> WordEncoder:
    return worker_state(("encoder", tokenizer_file), lambda: WordEncoder(tokenizer_file))


def encoded_batches(batches, tokenizer_file: str, end_id: int, texts_at_once: int = 500):
    """For Arrow batches of (doc_id, text): lists of doc ids and of their
    token ids (uint32 arrays ending in ``end_id``), a few hundred at a time."""
    enc = encoder(tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, texts_at_once):
            part = batch.slice(at, texts_at_once)
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield part.column("doc_id").to_pylist(), [
                np.frombuffer(ids + end, dtype="<u4") for ids in enc.encode(texts)]
