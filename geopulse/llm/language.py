"""Language identification by unigram pieces, summed over all segmentations.

Each language gets a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum, over all ways to cut it into pieces, of the product of
their probabilities; the forward algorithm computes it in one pass over the word. A text's
language is the one under which its words are most probable together.

The piece probabilities are learned from labelled rows by expectation maximization: counts of
pieces, each weighted by the share of segmentations that use it, give the next probabilities.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.batches import parts
from geopulse.llm.storage import stored

UNDETERMINED = "und"
# Runs of letters; a longer run is scored in parts of this many.
LETTERS = re.compile(r"[^\W\d_]{1,32}")
LATIN_LETTERS = re.compile("[a-zßà-öø-ÿªµº]{1,32}")  # the same in lower-case Latin-1, and faster
START, UNKNOWN = "▁", "�"
REMEMBERED_WORDS = 250_000
# Texts get one of so many places by their hash; those with the first places are learned from.
PLACES = 1 << 40


def has_letters(text: Column) -> Column:
    """Whether a text has a letter; a null text has none."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def letter_runs(text: str) -> list[str]:
    """The words of a text: its runs of letters in lower case."""
    text = text.lower()
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        runs = LETTERS.findall(text)
        # Number signs such as ½ match too, but are no letters.
        return runs if all(map(str.isalpha, runs)) else [w for run in runs for w in "".join(c if c.isalpha() else " " for c in run).split()]
    return LATIN_LETTERS.findall(text)


def letter_pieces(path: str) -> list[str]:
    """Pieces of a SentencePiece model made of lower-case letters, with or without the word-start
    mark, and one that stands for any other letter."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    kept = {p for p in pieces if (q := p.removeprefix(START)).isalpha() and q == q.lower()}
    return [START, UNKNOWN, *sorted(kept)]


class Pieces:
    """Finds the pieces of a word; letters that no piece covers count as the unknown one."""

    def __init__(self, pieces: list[str]):
        self.letters = {p for p in pieces if len(p) == 1}
        self.matches = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()

    def of(self, word: str) -> tuple[int, list[tuple[int, int, int]]]:
        """The word's length and its pieces as (start, end, piece), in order of their ends."""
        if not self.letters.issuperset(word):
            word = "".join(c if c in self.letters else UNKNOWN for c in word)
        return len(word) + 1, [(e + 1 - n, e + 1, i) for e, (i, n) in self.matches.iter(START + word)]


def learn(words: pd.DataFrame, pieces: list[str], rounds: int) -> np.ndarray:
    """Piece probabilities of one language from its words and their counts."""
    finder = Pieces(pieces)
    cut = [(c, *finder.of(w)) for w, c in zip(words["word"], words["n"])]
    p = np.full(len(pieces), 1.0 / len(pieces))
    for _ in range(rounds):
        seen, now = np.full(len(pieces), 0.01), p.tolist()
        for n, size, spans in cut:
            ahead, back = [1.0] + [0.0] * size, [0.0] * size + [1.0]
            for a, b, i in spans:
                ahead[b] += ahead[a] * now[i]
            for a, b, i in reversed(spans):
                back[a] += back[b] * now[i]
            for a, b, i in spans:
                seen[i] += n * ahead[a] * now[i] * back[b] / ahead[size]
        p = seen / seen.sum()
    return p


@dataclass(eq=False)
class LanguageModel:
    """Languages, pieces, and for each piece its probability in every language. Its size is set
    by the vocabulary and the number of languages, not by the corpus."""

    languages: list[str]
    pieces: list[str]
    probability: np.ndarray


def fit(docs: DataFrame, pieces: list[str], rows_per_language: int = 200, rounds: int = 2) -> LanguageModel:
    """Learn from rows of ``text, lang``, about ``rows_per_language`` different texts of each language
    (all where there are fewer), chosen by a hash of the text. Copies of a text count once. Rows
    without a language or without letters are left out; if no others exist, the model is empty.
    Letters that these texts don't have count as unknown ones, and pieces with them are dropped."""
    labelled = docs.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).select("text", "lang")
    labelled = labelled.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(PLACES)))
    # The text with the first place is always taken, so no language is left without one.
    distinct = labelled.select("lang", F.xxhash64("text").alias("content"), "place").distinct()
    texts = distinct.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).collect()
    if not texts:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)))
    last = F.create_map(*[F.lit(x) for r in texts for x in (r["lang"], max(r["first"], int(PLACES * min(1, rows_per_language / r["n"]))))])
    chosen = labelled.where(F.col("place") <= last[F.col("lang")]).select("lang", "text").distinct()
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{1,32}"), 0)).alias("word"))
    counted = stored(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "words")
    letters = {r[0] for r in counted.select(F.explode(F.split("word", ""))).distinct().collect()} | {START, UNKNOWN}
    pieces = [p for p in pieces if letters.issuperset(p)]

    def of_language(words: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": [words["lang"].iloc[0]], "p": [learn(words, pieces, rounds)]})

    found = sorted(counted.groupBy("lang").applyInPandas(of_language, "lang string, p array<double>").collect())
    return LanguageModel([r["lang"] for r in found], pieces, np.array([r["p"] for r in found]).reshape(len(found), -1).T)


class Scorer:
    """Log probabilities of words in every language, computed for many new words at once and
    remembered."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        letters = sorted({c for piece in model.pieces for c in piece})
        # A letter's column in the trie; 0 stands for the end of a word.
        self.column = np.full(sys.maxunicode + 1, letters.index(UNKNOWN) + 1, dtype=np.int16)
        self.column[0] = 0
        self.column[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        # A trie of the pieces. Node 0 is a dead end, node 1 the root.
        nodes, edges = {"": 1}, []
        for piece in model.pieces:
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes) + 1
                    edges.append((nodes[piece[: n - 1]], self.column[ord(piece[n - 1])], nodes[piece[:n]]))
        self.next = np.zeros((len(nodes) + 1, len(letters) + 1), dtype=np.int32)
        for node, letter, to in edges:
            self.next[node, letter] = to
        self.probability = np.zeros((len(nodes) + 1, len(self.languages)))
        self.probability[[nodes[p] for p in model.pieces]] = model.probability
        self.longest = max(map(len, model.pieces))
        self.row: dict[str, int] = {}
        self.table = np.zeros((0, len(self.languages)))

    def forward(self, words: list[str]) -> np.ndarray:
        """Log of the probability of each word, summed over its segmentations."""
        letters = self.column[np.array([START + w for w in words]).view(np.uint32).reshape(len(words), -1)]
        size = (letters > 0).sum(axis=1)
        ahead = np.zeros((letters.shape[1] + 1, len(words), len(self.languages)))
        ahead[0] = 1
        for at in range(letters.shape[1]):
            word, node = np.arange(len(words)), np.ones(len(words), dtype=np.int32)
            for end in range(at, min(at + self.longest, letters.shape[1])):
                node = self.next[node, letters[word, end]]
                word, node = word[node > 0], node[node > 0]
                if not len(word):
                    break
                ahead[end + 1, word] += ahead[at, word] * self.probability[node]
        return np.log(ahead[size, np.arange(len(words))])

    def learn_words(self, words: set[str]) -> None:
        new = sorted(words.difference(self.row), key=len)  # of like length together
        if len(self.row) + len(new) > REMEMBERED_WORDS:
            self.row, self.table, new = {}, self.table[:0], sorted(words, key=len)
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        self.table = np.concatenate([self.table, *(self.forward(new[i : i + 5000]) for i in range(0, len(new), 5000))])

    def score(self, texts: list[str]) -> list[tuple[str, float]]:
        """For each text the most probable language and its share of the probability of all."""
        words = [letter_runs(t) for t in texts]
        self.learn_words(set().union(*words))
        out = []
        for own in words:
            if not own or not self.languages:
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.table[np.fromiter(map(self.row.__getitem__, own), np.int64, len(own))].sum(axis=0)
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


@lru_cache(maxsize=1)
def scorer(model: LanguageModel) -> Scorer:
    return Scorer(model)


def identifier(spark: SparkSession, model: LanguageModel):
    """A function from a text column to ``struct<lang_pred string, score double>``. A text that is
    null or has no letters is ``und`` with score 0."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = scorer(sent.value)
        for batch in texts:
            found = [x for part in parts(batch) for x in known.score(part)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify


def held_out(doc_id: Column) -> Column:
    """The third of all documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1
