import random

import numpy as np

from geopulse.llm.repetition import find_repetition, find_runs


def plain_runs(words):
    """Every stretch that no neighbour extends, by trying all periods from small to large."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(12, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive(rnd, size):
    words = [rnd.randrange(rnd.choice([1, 2, 3, 50])) for _ in range(rnd.choice([1, 3, 8, 30]))]
    while len(words) < size:
        # Copies of what is there already, now and then with a change.
        start = rnd.randrange(len(words))
        words += words[start : start + rnd.choice([5, 20, 90])] * rnd.choice([1, 2, 3, 9])
        if rnd.random() < 0.5:
            words[rnd.randrange(len(words))] = rnd.randrange(3)
    return words[:size]


def test_runs_equal_plain_search():
    rnd = random.Random(8)
    for _ in range(60):
        texts = [repetitive(rnd, rnd.choice([0, 1, 11, 12, 60, 250, 500])) for _ in range(12)]
        texts.append([0, 1] * 60 + [1, 0] * 70)
        texts.append([0, 0, 1] * 50 + [0, 1] * 50 + [0, 0, 1] * 50)
        text, runs = find_runs(np.array(sum(texts, []), dtype=np.int64), np.array(list(map(len, texts))))
        for i, words in enumerate(texts):
            assert list(map(tuple, runs[text == i].tolist())) == plain_runs(words), words


def test_one_word_many_times_and_no_texts():
    text, runs = find_runs(np.zeros(1_000_000, dtype=np.int64), np.array([1_000_000]))
    assert text.tolist() == [0] and runs.tolist() == [[0, 1_000_000, 1]]
    assert len(find_runs(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))[0]) == 0


def test_collapsed_texts(spark):
    line = "All rights are reserved by the owner "
    rows = [(1, f"Intro\t {line * 3} end", "x"), (2, None, "x"), (3, "  ", None), (4, "a b a b a b a b a b", None), (5, "É é " * 8, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = {r["doc_id"]: (list(map(tuple, r["repetition"]["runs"])), r["repetition"]["collapsed"]) for r in find_repetition(docs).collect()}
    assert found == {1: ([(1, 21, 7)], f"Intro {line}end"), 2: ([], ""), 3: ([], ""), 4: ([], "a b a b a b a b a b"), 5: ([(0, 16, 2)], "É é")}
    assert find_repetition(docs.limit(0)).isEmpty()
