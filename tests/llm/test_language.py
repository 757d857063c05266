import os
import random

import numpy as np
from pyspark.sql import functions as F

from geopulse.llm.language import START, UNKNOWN, LanguageModel, Scorer, fit, identifier, letter_pieces, letter_runs


def test_forward_sums_all_segmentations():
    pieces = [START, UNKNOWN, "a", "b", "ab", "aba", START + "a", "ba"]
    p = np.random.default_rng(1).random((len(pieces), 2))
    model = Scorer(LanguageModel(["x", "y"], pieces, p))

    def total(text, lang):
        return 1.0 if not text else sum(p[i, lang] * total(text[len(q):], lang) for i, q in enumerate(pieces) if text.startswith(q))

    words = ["a", "abab", "bbaab", "abacab"]
    plain = [[np.log(total(START + w.replace("c", UNKNOWN), lang)) for lang in (0, 1)] for w in words]
    assert np.allclose(model.forward(words), plain)


def test_held_out_texts_get_their_language(spark, tokenizers):
    rnd = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tun"], "bb": ["sch", "ung", "ver", "zu"]}
    text = lambda lang: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(text(lang), lang) for lang in ("aa", "bb") for _ in range(60)]
    learned = spark.createDataFrame(rows[::2] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = fit(learned, letter_pieces(os.path.join(tokenizers, "piece_bpe_32k.model")))
    odd = [(None, "und"), ("", "und"), ("12 !?", "und"), ("kalomi" * 9000, "aa"), ("日本 " + rows[-1][0], "bb")]
    asked = spark.createDataFrame(rows[1::2] + odd, "text string, score string")
    found = asked.withColumn("found", identifier(spark, model)("text"))
    for r in found.collect():
        assert r["found"]["lang_pred"] == r["score"] and 0 <= r["found"]["score"] <= 1
    assert found.where(F.lit(False)).isEmpty()
    nothing = fit(learned.where(F.lit(False)), [START, UNKNOWN, "a"])
    assert [r[0] for r in asked.select(identifier(spark, nothing)("text")["lang_pred"]).distinct().collect()] == ["und"]


def test_copies_count_once_and_every_language_is_learned(spark):
    pieces = [START, UNKNOWN, *"abcdefghij"]
    # One language has few texts with many copies, one a single text, and one no letters.
    rows = [(f"abba {'abcde'[i % 5] * 3}", "copied") for i in range(5000)] + [("fgh", "single")] * 3000 + [("12 !", "digits")] * 50
    model = fit(spark.createDataFrame(rows, "text string, lang string"), pieces, rows_per_language=2)
    assert model.languages == ["copied", "single"]
    few = fit(spark.createDataFrame(rows, "text string, lang string").distinct(), pieces, rows_per_language=2)
    assert few.pieces == model.pieces and np.allclose(few.probability, model.probability)
    nothing = fit(spark.createDataFrame([("12 !", "digits"), ("", "digits")], "text string, lang string"), pieces)
    assert nothing.languages == []


def test_long_pieces_of_the_vocabulary_are_kept(tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    words = {p for i in range(model.get_piece_size()) if (p := model.id_to_piece(i)).strip(START).isalpha() and p == p.lower()}
    assert max(map(len, words)) > 10 and words <= set(letter_pieces(path))


def test_number_signs_are_no_letters():
    assert letter_runs("①② ½ — ¾ Ⅷ €") == [] and letter_runs("Œuvre½x ②") == ["œuvre", "x"]
