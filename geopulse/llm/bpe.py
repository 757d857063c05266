"""Exact BPE encoding in linear time, and decoding, for vocabularies that mark word ends.

A sequence of tokens is what BPE makes of a word exactly if every two neighbours are
*compatible*: merging the text of both yields the same two tokens again. So a word is encoded
without running its merges. An Aho-Corasick automaton lists every token that starts at each
position; the encoder takes the longest that is compatible with the token before it and steps
back where none is. Decoding copies token texts out of one byte table by offset.

The vocabulary is a ``tokenizers`` JSON file of kind BPE with a word-end suffix, byte-level
symbols, and NFC and lower-case normalization. The file is read where the plan is made; only
its content, which has a fixed size, travels to the executors.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.batches import parts

# Added to the code of a word's last symbol, so that it differs from the same byte elsewhere.
WORD_END = 256
# Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000


def character_ranges(below: int, *kinds: str) -> str:
    """Ranges for a character class: characters below a code whose Unicode category starts with a
    kind."""
    codes = [c for c in range(below) if unicodedata.category(chr(c)).startswith(kinds)]
    first = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    last = [c for c, after in zip(codes, [*codes[1:], -2]) if c != after - 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last))


@lru_cache(maxsize=2)
def word_pattern(below: int) -> re.Pattern:
    """The vocabulary's split into words, for texts of characters below a code: runs of letters,
    contractions, single digits, and runs of anything else but white space."""
    letter, number = character_ranges(below, "L"), character_ranges(below, "N")
    space = r"\t-\r\x85" + character_ranges(below, "Z")
    return re.compile(f"[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d|[{number}]|[^{space}{letter}{number}]+")


def split_words(text: str) -> list[str]:
    """Words of a normalized text. The pattern for Latin-1 is several times faster."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return word_pattern(sys.maxunicode + 1).findall(text)
    return word_pattern(256).findall(text)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where
    it is visible, else the next character from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextTable:
    """Texts of all ids in one byte string; ``join`` copies those of many ids at once."""

    def __init__(self, texts: Sequence[str]):
        pieces = [t.encode() + b" " for t in texts]
        self.size = np.array([len(p) for p in pieces], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def join(self, ids: np.ndarray | None) -> str:
        """The texts of ``ids``, joined by single spaces."""
        if ids is None or not len(ids):
            return ""
        ids = np.asarray(ids)
        size = self.size[ids]
        shift = self.start[ids] - (np.cumsum(size) - size)
        return self.bytes[np.arange(size.sum()) + np.repeat(shift, size)].tobytes()[:-1].decode()


class PairTable(dict):
    """Whether token ``b`` may follow token ``a``, filled as pairs occur; key ``a << 32 | b``."""

    def __init__(self, vocabulary: WordBpe):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, key: int) -> bool:
        if len(self) > 500_000:
            self.clear()
        self[key] = ok = self.vocabulary.compatible(key >> 32, key & 0xFFFFFFFF)
        return ok


class WordBpe(dict):
    """An encoder that remembers words: maps a normalized word to its ids as int32 bytes."""

    def __init__(self, content: str):
        super().__init__()
        spec = json.loads(content)
        vocab, symbols, suffix = spec["model"]["vocab"], byte_symbols(), spec["model"]["end_of_word_suffix"]

        def inner(token: str) -> str:
            codes = [symbols[c] for c in token.removesuffix(suffix)]
            if token.endswith(suffix):
                codes[-1] += WORD_END
            return "".join(map(chr, codes))

        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        # By token: the merge that makes it (-1: none) and its two halves; by two tokens: their merge.
        self.born, self.halves, self.merge = [-1] * size, {}, {}
        for rank, (a, b) in enumerate(pairs):
            token = vocab[a + b]
            self.born[token], self.halves[token] = rank, (vocab[a], vocab[b])
            self.merge[vocab[a], vocab[b]] = rank
        self.follows = PairTable(self)
        self.length = [0] * size
        self.matches = ahocorasick.Automaton()
        for text, token in vocab.items():
            # A token that BPE never makes from its own text occurs in no encoding.
            if token not in self.halves or self.compatible(*self.halves[token], before=self.born[token]):
                codes = inner(text)
                self.length[token] = len(codes)
                self.matches.add_word(codes, token)
        self.matches.make_automaton()

    def compatible(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether no merge crosses the border between ``a`` and ``b`` ahead of merge ``before``.

        Takes both tokens apart, last merge first. The pieces at the border would have merged with
        each other if their merge ranks ahead of the one that used either up; of equal merges the
        left one goes first."""
        born, merge, halves = self.born, self.merge, self.halves
        while True:
            if merge.get((a, b), before) < before:
                return False
            if born[a] > born[b]:
                before, a = born[a], halves[a][1]
            elif born[b] >= 0:
                before, b = born[b] + 1, halves[b][0]
            else:
                return True

    def __missing__(self, word: str) -> bytes:
        codes = word.encode().decode("latin-1")
        codes = codes[:-1] + chr(ord(codes[-1]) + WORD_END)
        follows = self.follows
        path = [token for _, token in self.matches.iter_long(codes)]
        if not all([follows[a << 32 | b] for a, b in zip(path, path[1:])]):
            path = self.step_back(codes)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = array("i", path).tobytes()
        return ids

    def step_back(self, codes: str) -> list[int]:
        """Ids of a word whose longest tokens from the left don't all fit together."""
        length, follows, path, at, end = self.length, self.follows, [], 0, len(codes)
        options: list[list[int]] = [[] for _ in codes]  # tokens by start, the longest last
        for last, token in self.matches.iter(codes):
            options[last - length[token] + 1].append(token)
        while at < end:
            here = options[at]
            while here:
                token = here.pop()
                to = at + length[token]
                # A position whose options are used up leads nowhere.
                if (to == end or options[to]) and (not path or follows[path[-1] << 32 | token]):
                    path.append(token)
                    at = to
                    break
            else:
                at -= length[path.pop()]
        return path

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text. Special tokens written out in the text get their own ids."""
        out = []
        for i, part in enumerate(self.special_pattern.split(text or "") if self.special_pattern else [text or ""]):
            if i % 2:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                # Letter by letter: a capital sigma has one lower-case form wherever it stands.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(map(self.__getitem__, split_words(part)))
        return np.frombuffer(b"".join(out), dtype=np.int32)


def token_texts(content: str) -> list[str]:
    """The text of every id, word-end marks included."""
    spec = json.loads(content)
    texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [texts.get(i, "") for i in range(max(texts) + 1)]


@lru_cache(maxsize=1)
def encoder(content: str) -> WordBpe:
    return WordBpe(content)


@lru_cache(maxsize=1)
def decoder(texts: tuple[str, ...]) -> TextTable:
    return TextTable(texts)


def codec(spark: SparkSession, path: str):
    """``(encode, decode)`` for the vocabulary file at ``path``.

    ``encode`` turns a text column into an ``array<int>`` of ids, ``decode`` turns such a column
    into text. Both keep every other column as it is. A null or empty text has no ids, and no or
    null ids decode to an empty text."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    vocabulary, written = spark.sparkContext.broadcast(content), spark.sparkContext.broadcast(tuple(token_texts(content)))

    # Results go out in small parts, so that a worker holds no second copy of a whole batch.
    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(vocabulary.value)
        for batch in texts:
            for part in parts(batch):
                yield pd.Series([bpe.encode(t) for t in part], dtype=object)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = decoder(written.value)
        for batch in ids:
            for at in range(0, len(batch), 500):
                yield pd.Series([table.join(i) for i in batch.iloc[at : at + 500]], dtype=object)

    return encode, decode


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by one space."""
    return F.concat_ws(" ", ids.cast("array<string>"))
