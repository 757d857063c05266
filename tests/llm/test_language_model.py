import math
import os
import random
import zlib
from collections import Counter

import numpy as np

from geopulse.llm import attention, language_model

SPACE = " \t\n\v\f\r"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def split(text):
    words = [""]
    for c in lowered(text):
        if c in SPACE:
            words.append("")
        else:
            words[-1] += c
    return [w for w in words if w]


def made_up_texts():
    rnd = random.Random(4)
    syllables = ["ka", "lo", "mi", "tre", "su", "na", "bu", "ven", "di", "go"]
    word = lambda: rnd.choice(["the", "of", "and"]) if rnd.random() < 0.5 else "".join(rnd.choices(syllables, k=4))
    texts = [" ".join(word() for _ in range(rnd.choice([3, 40, 200]))) for _ in range(600)]
    return texts + [None, "", " \t\n", "Ünï code ÀB\x1fC", "same same", "same same", "x " * 3_000, "y" * 5_000, "▁ </s> <s>"]


def test_scores_equal_plain_counts(spark, tokenizers):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id int, text string, score string")
    found = {r["doc_id"]: r for r in language_model.score_documents(spark, docs, os.path.join(tokenizers, "piece_bpe_32k.model")).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    count = Counter(w for i, t in rows if not held[i] for w in [*split(t), None])
    total = sum(count.values())
    base = score = 0
    for i, text in rows:
        tokens = [*split(text), None]
        plain = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens)
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert math.isclose(r["base_score"], plain, rel_tol=1e-9) and r["score"] < 0
        if held[i] and i < 600:
            base, score = base + plain, score + r["score"]
    assert len(found) == len(rows) and score > base
    assert found[604]["score"] == found[605]["score"]


def test_nothing_to_learn_from(spark, tokenizers):
    held = [i for i in range(50) if zlib.crc32(str(i).encode()) % 7 == 2]
    docs = spark.createDataFrame([(i, "a few words") for i in held], "doc_id long, text string")
    vocabulary = os.path.join(tokenizers, "piece_bpe_32k.model")
    found = language_model.score_documents(spark, docs, vocabulary).collect()
    assert {(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found} == {(4, 0, 0)} and len(found) == len(held)
    assert language_model.score_documents(spark, docs.limit(0), vocabulary).isEmpty()


def test_every_text_is_learned_from(spark, monkeypatch):
    texts = spark.range(400).selectExpr("id as doc_id", "concat('made up ', id) as text")
    for least in (20, 1_000):
        monkeypatch.setattr(language_model, "LEAST_TEXTS", least)
        read = Counter(r["text"] for now in language_model.rounds_of(texts)[1:] for r in now.collect())
        assert len(read) == 400 and len(set(read.values())) == 1


def test_every_code_is_predicted_once_and_causally():
    rng = np.random.default_rng(1)
    weights = attention.new_weights(rng.random((4, 4)) + 0.1)
    weights = {n: w + rng.standard_normal(w.shape).astype(np.float32) * np.float32(0.2) for n, w in weights.items()}
    size = np.array([1, 24, 25, 100, 0])
    codes = rng.integers(0, 16, size.sum())
    inputs, targets, wanted, text = attention.windows(codes, size, 16)
    assert targets[wanted].tolist() == codes.tolist() and np.bincount(text, wanted.sum(axis=1), 5).tolist() == size.tolist()
    found = attention.Scorer(weights, rows=3).of(inputs, targets)
    # The probabilities of all codes at one place sum to 1, and later codes don't change earlier ones.
    each = [attention.Scorer(weights).of(inputs, np.full_like(targets, code)) for code in range(16)]
    assert np.allclose(np.exp(each).sum(axis=0), 1, atol=1e-4)
    changed = inputs.copy()
    changed[:, 20:] = 3
    assert np.allclose(attention.Scorer(weights).of(changed, targets)[:, :12], found[:, :12], atol=1e-5)


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    weights = {n: w.astype(np.float64) for n, w in attention.new_weights(rng.random((3, 3)) + 0.1, width=4).items()}
    inputs, targets, wanted, _ = attention.windows(rng.integers(0, 9, 70), np.array([50, 20]), 9)
    slopes = attention.gradients(weights, inputs, targets, wanted)

    def loss(name, at, by):
        moved = {n: w.copy() for n, w in weights.items()}
        moved[name].flat[at] += by
        return -attention.Scorer({n: w.astype(np.float32) for n, w in moved.items()}).of(inputs, targets)[wanted].mean(dtype=float)

    for name in weights:
        at = int(np.abs(slopes[name]).argmax())
        assert abs((loss(name, at, 0.01) - loss(name, at, -0.01)) / 0.02 - slopes[name].flat[at]) < 0.002, name
