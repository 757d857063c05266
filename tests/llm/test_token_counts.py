import math
import os
import random

from geopulse.llm.token_counts import START, TrieCounter, ranked_pieces, token_counter

PIECES = (START, "a", "b", "ab", START + "a", "ba", "aba", "bb", START + "ab")


def best(word, score, unknown):
    """The best segmentation by trying all: score, then fewer tokens."""
    if not word:
        return 0, 0
    size = len(word[0].encode())
    options = [(size * unknown, -size, word[1:])] + [(score[p], -1, word[len(p):]) for p in score if word.startswith(p)]
    return max((s + rest[0], n + rest[1]) for s, n, after in options for rest in [best(after, score, unknown)])


def test_counts_equal_all_segmentations():
    rnd = random.Random(1)
    words = sorted({"".join(rnd.choices("abbaé", k=rnd.randint(1, 8))) for _ in range(200)})
    score = {p: -round(1e6 * math.log(i + 1)) for i, p in enumerate(PIECES, 1)}
    counts = TrieCounter(PIECES).count_words(words)
    plain = [-best(START + w, score, -round(1e6 * math.log(len(PIECES) + 2)))[1] for w in words]
    assert counts == plain


def test_texts(spark, tokenizers):
    pieces = ranked_pieces(os.path.join(tokenizers, "piece_bpe_32k.model"))
    texts = [None, "", " \n", "the cat", "the", "cat", "日本語 😀", "word " * 50_000, "x" * 20_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n_tokens string")
    n = [r[0] for r in docs.select(token_counter(spark, pieces)("text")).collect()]
    assert n[:3] == [0, 0, 0] and n[3] == n[4] + n[5] and n[7] == 50_000 * (n[7] // 50_000) and min(n[3:]) > 0
    assert docs.limit(0).select(token_counter(spark, pieces)("text")).isEmpty()
