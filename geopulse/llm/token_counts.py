"""Token counts under a unigram vocabulary, without writing the tokens down.

The best segmentation of a word into pieces is found from left to right: the best score of each
prefix follows from those of shorter prefixes. Words that begin alike share these scores, so the
distinct words are put in a trie and each of its nodes is scored once; the node where a word ends
holds the word's number of tokens. Sorting the words lists the trie depth first, so a stack with
the current path is all that needs to be kept. A text's count is the sum over its words.

The vocabulary is a SentencePiece file. It ranks its pieces but gives no probabilities; a piece of
rank r counts as 1 / (r + 1), as word frequencies do. A character without a piece costs a token for
each of its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from geopulse.llm.batches import parts

START = "▁"
REMEMBERED_WORDS = 300_000


class TrieCounter:
    """Numbers of tokens of words, remembered."""

    def __init__(self, pieces: tuple[str, ...]):
        # Millionths of logarithms, as whole numbers: equal sums are equal in any order.
        score = {p: -round(1e6 * math.log(rank + 1)) for rank, p in enumerate(pieces, 1)}
        # Ends of pieces are listed too, without a score: where a string isn't one, no longer one is.
        self.score = dict.fromkeys(p[i:] for p in pieces for i in range(1, len(p))) | score
        self.unknown = -round(1e6 * math.log(len(pieces) + 2))
        self.counts: dict[str, int] = {}

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each word; ``words`` are sorted."""
        out, path, before, known = [], [(0, 0)], "", self.score.get
        for word in words:
            word = START + word
            # Scores of the prefix that this word shares with the last one stay.
            del path[len(commonprefix((before, word))) + 1 :]
            for end in range(len(path), len(word) + 1):
                size = len(word[end - 1].encode(errors="replace"))
                score, tokens = path[end - 1]
                best = (score + size * self.unknown, -tokens - size)
                for start in range(end - 1, -1, -1):
                    own = known(word[start:end], False)
                    if own is False:
                        break
                    if own is not None:
                        score, tokens = path[start]
                        best = max(best, (score + own, -tokens - 1))
                path.append((best[0], -best[1]))
            out.append(path[-1][1])
            before = word
        return out

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text: those of its words between white space."""
        words = [t.split() for t in texts]
        new = set().union(*words).difference(self.counts)
        if len(self.counts) + len(new) > REMEMBERED_WORDS:
            self.counts, new = {}, set().union(*words)
        ordered = sorted(new)
        self.counts.update(zip(ordered, self.count_words(ordered)))
        return [int(np.fromiter(map(self.counts.__getitem__, w), np.int64, len(w)).sum()) for w in words]


@lru_cache(maxsize=1)
def trie_counter(pieces: tuple[str, ...]) -> TrieCounter:
    return TrieCounter(pieces)


def ranked_pieces(path: str) -> tuple[str, ...]:
    """Pieces of a SentencePiece model by rank, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return tuple(model.id_to_piece(i) for i in sorted(ids, key=lambda i: -model.get_score(i)))


def token_counter(spark: SparkSession, pieces: tuple[str, ...]):
    """A function from a text column to its number of tokens; a null or empty text has none."""
    sent = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf(LongType())
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = trie_counter(sent.value)
        for batch in texts:
            yield pd.Series([n for part in parts(batch) for n in counter.count(part)], dtype="int64")

    return count
