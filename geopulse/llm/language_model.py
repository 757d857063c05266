"""Log probabilities of texts under a small attention model and under word frequencies.

A text is its words, with A-Z in lower case, and an end. Two models score it:

* word frequencies, counted over all texts that may be learned from, with 1 added to each count;
* a causal self-attention model over subword ids (:mod:`geopulse.llm.attention`). It tells the most
  frequent subwords apart; the others share one code, and are told apart by their frequency.

Both learn from all these texts. For the attention model they are dealt into groups. In each round every
group goes on from the same weights, and the mean of what they reach is where the next round starts.

Words that make up a large part of the corpus are few; their counts go to every task. For the others,
each occurrence is joined with its word's count. No text is shuffled to be scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import attention
from geopulse.llm.storage import stored
from geopulse.llm.words import Words, split_words, text_parts

# No word is empty, so this stands for the end of a text.
END = ""
# Words with at least this share of all tokens count as frequent: there are 300,000 at most.
FREQUENT = 1 / 300_000
# Subwords told apart by the attention model, less one: a square number.
CODES = 32**2
# Texts of a group that the attention model learns from, at least (or all).
LEAST_TEXTS = 2_500
# Rounds of learning, and how many there are at most where the texts are few.
ROUNDS, MOST_ROUNDS = 3, 10


class Subwords:
    """Ids of texts under a SentencePiece vocabulary, with its end mark as each text's last id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.number = self.model.get_piece_size()

    def of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each word has."""
        found = [ids if word else [self.model.eos_id()] for word, ids in zip(words, self.model.encode(words, num_threads=1))]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, size.sum()), size

    def of_texts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        ids, size = self.of_words([*words.distinct, END])
        order = np.argsort(np.concatenate([words.text, np.arange(words.texts)]), kind="stable")
        place = np.concatenate([words.place, np.full(words.texts, len(words.distinct))])[order]
        text = np.concatenate([words.text, np.arange(words.texts)])[order]
        own, begin = size[place], np.cumsum(size) - size
        shift = begin[place] - (np.cumsum(own) - own)
        return ids[np.repeat(shift, own) + np.arange(own.sum())], np.bincount(text, weights=own, minlength=words.texts).astype(np.int64)


@lru_cache(maxsize=1)
def subwords(path: str) -> Subwords:
    return Subwords(path)


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs, and :data:`END` once for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch.column(0)):
                words = split_words(batch.column(0)[part])
                n = np.bincount(words.place, minlength=len(words.distinct))
                rows = {"word": [*words.distinct, END], "n": np.append(n, words.texts)}
                yield pa.RecordBatch.from_pydict(rows, pa.schema({"word": pa.string(), "n": pa.int64()}))

    found = texts.select(text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass(eq=False)
class LanguageModel:
    """What a task needs to score texts. Its size is bounded by the vocabulary and by ``FREQUENT``."""

    vocabulary: str
    tokens: int
    words: int
    frequent: dict[str, int]
    code: np.ndarray
    rare: np.ndarray
    weights: attention.Weights


def subword_counts(counts: DataFrame, vocabulary: str) -> np.ndarray:
    """How often each subword occurs, from the counts of words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = subwords(vocabulary)
        total = np.zeros(known.number)
        for batch in batches:
            ids, size = known.of_words(batch["word"].tolist())
            total += np.bincount(ids, weights=np.repeat(batch["n"].to_numpy(), size), minlength=known.number)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used].astype(np.int64)})

    total = np.zeros(subwords(vocabulary).number)
    for i, n in counts.mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n")).collect():
        total[i] = n
    return total


def code_table(total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By subword its code, and the log of its share among those with the same code; by code its
    frequency. The last code stands for all subwords that are not among the most frequent."""
    top = np.argsort(-total, kind="stable")[: CODES - 1]
    code = np.full(len(total), CODES - 1)
    code[top] = np.arange(len(top))
    others = np.where(code == CODES - 1, total + 1, 0)
    rare = np.where(others > 0, np.log(np.maximum(others, 1) / max(others.sum(), 1)), 0)
    return code, rare, np.bincount(code, weights=total + 0.01, minlength=CODES) + 0.01


def rounds_of(texts: DataFrame) -> list[DataFrame]:
    """For each round of learning the texts that it reads, with the ``part`` that they are learned in; together
    all of ``texts``, rows of ``doc_id, text``. The first round, in which the weights are still random, reads
    part of one group, and the others read every group, each text once. A single group is read as a whole in
    every round, and the more often the smaller it is."""
    number = texts.count()
    if not number:
        return []
    groups, later = number // LEAST_TEXTS, ROUNDS - 1
    if groups < 2:
        whole = stored(texts.select("text", F.lit(0).cast("long").alias("part")), "learned")
        return [whole] * max(ROUNDS, min(MOST_ROUNDS, 2 * LEAST_TEXTS // number))
    # By id and text, so that copies of a text go to different groups.
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups * later))
    dealt = stored(texts.select("text", part.alias("part")), "learned")
    return [dealt.where("part = 0"), *(dealt.where(F.col("part") % later == turn) for turn in range(later))]


def train_weights(texts: DataFrame, vocabulary: str, code: np.ndarray, weights: attention.Weights) -> attention.Weights:
    """Weights after all rounds over ``texts`` (see :func:`rounds_of`)."""
    names, rounds, reached = sorted(weights), rounds_of(texts), []
    for turn, now in enumerate(rounds):

        def learn(rows: pd.DataFrame) -> pd.DataFrame:
            ids, size = subwords(vocabulary).of_texts(split_words(pa.array(rows["text"].tolist(), pa.string())))
            inputs, targets, wanted, _ = attention.windows(code[ids], size, CODES)
            found = attention.train(weights, inputs, targets, wanted, seed=turn)
            return pd.DataFrame({"weights": [np.concatenate([found[n].ravel() for n in names]).astype(float)]})

        trained = now.groupBy("part").applyInPandas(learn, "weights array<double>")
        mean = trained.select(F.posexplode("weights").alias("at", "w")).groupBy("at").agg(F.avg("w")).toPandas().sort_values("at")
        if len(mean):
            cuts = np.cumsum([weights[n].size for n in names])[:-1]
            parts = np.split(mean.iloc[:, 1].to_numpy(np.float32), cuts)
            weights = {n: part.reshape(weights[n].shape) for n, part in zip(names, parts)}
            reached.append(weights)
    # Many rounds over the same few texts end a little apart; their mean is better than the last one.
    last = reached[ROUNDS + 1 :] if len(rounds) > ROUNDS + 1 else []
    return {n: np.mean([w[n] for w in last], axis=0) for n in names} if last else weights


def fit(texts: DataFrame, vocabulary: str) -> tuple[LanguageModel, DataFrame]:
    """A model learned from rows of ``doc_id, text``, and the counts of all their words."""
    texts = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(word_counts(texts), "words")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = dict(map(tuple, counts.where(F.col("n") >= max(1, tokens * FREQUENT)).collect()))
    code, rare, frequency = code_table(subword_counts(counts, vocabulary))
    fan = int(CODES**0.5)
    weights = train_weights(texts, vocabulary, code, attention.new_weights(frequency.reshape(fan, fan)))
    return LanguageModel(vocabulary, tokens, words, frequent, code, rare, weights), counts


class TextScorer:
    def __init__(self, model: LanguageModel):
        self.model, self.subwords, self.attention = model, subwords(model.vocabulary), attention.Scorer(model.weights)

    def attend(self, words: Words) -> np.ndarray:
        """Log10 of the probability of each text."""
        ids, size = self.subwords.of_texts(words)
        total = np.bincount(np.repeat(np.arange(words.texts), size), weights=self.model.rare[ids], minlength=words.texts)
        inputs, targets, wanted, text = attention.windows(self.model.code[ids], size, CODES)
        found = (self.attention.of(inputs, targets) * wanted).sum(axis=1, dtype=float)
        return (total + np.bincount(text, weights=found, minlength=words.texts)) / np.log(10)


@lru_cache(maxsize=1)
def text_scorer(model: LanguageModel) -> TextScorer:
    return TextScorer(model)


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``: its tokens, those that
    were learned, and log10 of its probability by word frequencies and by the attention model. A null
    text counts as empty: it has one token, the end. Equal ids are scored each on their own."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(model)
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    names = ["row", "doc_id", "word", "n_tokens", "n_known", "base", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scorer = sent.value, text_scorer(sent.value)
        for batch in batches:
            for part in text_parts(batch.column(2)):
                rows, words = batch.column(0)[part].to_numpy(), split_words(batch.column(2)[part])
                count = np.fromiter((model.frequent.get(w, 0) for w in words.distinct), np.int64, len(words.distinct))[words.place]
                end = model.frequent.get(END, 0)

                def by_text(weight: np.ndarray, words: Words = words) -> np.ndarray:
                    return np.bincount(words.text, weights=weight, minlength=words.texts)

                figures = [by_text(np.ones(len(count))) + 1, by_text(count > 0) + (end > 0), by_text(np.log10(count + 1)) + np.log10(end + 1), scorer.attend(words)]
                figures = [pa.array(x.astype(kind.to_pandas_dtype())) for x, kind in zip(figures, kinds)]
                yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(1)[part], pa.nulls(len(rows), pa.string()), *figures], names)
                # Occurrences of other words, whose counts are joined below.
                rest = count == 0
                others = pa.array(words.distinct, pa.string()).take(pa.array(words.place[rest]))
                none = [pa.nulls(len(others), kind) for kind in kinds]
                yield pa.RecordBatch.from_arrays([pa.array(rows[words.text[rest]]), pa.nulls(len(others), batch.column(1).type), others, *none], names)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    spread = f"row long, doc_id {docs.schema[doc_id].dataType.simpleString()}, word string, n_tokens long, n_known long, base double, score double"
    # A document's rows come from one task, so they agree in its number.
    found = stored(numbered.mapInArrow(run, spread), "scores")
    rare = found.where("word is not null").select("row", "word").join(counts.where(F.col("n") < max(1, model.tokens * FREQUENT)), "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("further"))
    whole = found.where("word is null").drop("word").join(rare, "row", "left")
    unit = float(np.log10(model.tokens + model.words + 1))
    return whole.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("further", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"), "score",
    )


def held_out(doc_id: Column) -> Column:
    """The seventh of all documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_documents(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """Scores of all ``docs``, rows of ``doc_id, text``, by a model learned from those not held out."""
    model, counts = fit(docs.where(~held_out(F.col("doc_id"))), vocabulary)
    return score_texts(docs, model, counts).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
