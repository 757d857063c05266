import random

from geopulse.llm.near_duplicates import drop_near_duplicates, near_duplicates, signatures


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def letters(shingles):
    return sum(len(word) for shingle in shingles for word in shingle)


def made_up_documents():
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdefghij", k=rnd.choice([2, 5, 12])))
    docs = []
    for _ in range(40):
        base = [word() for _ in range(rnd.choice([3, 30, 120]))]
        docs.append(" ".join(base))
        for _ in range(rnd.choice([0, 1, 3, 25])):
            edited = [w if rnd.random() > rnd.choice([0, 0.01, 0.03]) else word() for w in base]
            docs.append(" ".join(edited))
    docs += [None, None, "", "  ", "Same  Text", "same text", "x " * 30_000]
    rows = list(enumerate(docs))
    rnd.shuffle(rows)
    return rows + [(3, docs[3]), (None, "another one"), (None, docs[5])]


def test_groups_equal_all_pairs(spark):
    rows = made_up_documents()
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and letters(a & sets[j]) >= 0.8 * letters(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i) if sets[i] else ("alone", i), []).append(doc_id)
    expected = sorted((d, min(x for x in ids if x is not None)) for ids in groups.values() for d in ids if d is not None and any(x is not None for x in ids))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, size int")
    found = near_duplicates(docs).collect()
    got = sorted((r["id"], r["group"]) for r in found if r["id"] is not None for _ in range(r["copies"]))
    assert got == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len([t for t in texts if shingle_set(t)]) == len([k for k in groups if not isinstance(k, tuple)])
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_signatures_estimate_jaccard():
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(400)]
    a, b = " ".join(words[:300]), " ".join(words[60:360])
    (x, y, z), _ = signatures([a, b, ""], 4096)
    true = len(shingle_set(a) & shingle_set(b)) / len(shingle_set(a) | shingle_set(b))
    assert abs((x == y).mean() - true) < 0.04 and not z.any()
    # One shingle in common; the other has a word of twenty letters for one of five.
    (x, y), _ = signatures(["aaaaa b c d e aaaaaaaaaaaaaaaaaaaa", "aaaaa b c d e"], 4096)
    assert abs((x == y).mean() - 9 / 33) < 0.04
    # Five shingles, one of them twice, against that one.
    (x, y), _ = signatures(["p q r s t " * 2, "p q r s t"], 4096)
    assert abs((x == y).mean() - 1 / 5) < 0.04


def test_copy_with_a_block_repeated_many_times(spark):
    rnd = random.Random(12)
    rows = []
    for i in range(0, 100, 2):
        words = ["".join(rnd.choices("abcdefghij", k=7)) for _ in range(204)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:100] + words[50:100] * 20 + words[100:]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"], r["group"]) for r in found) == [(i, i - i % 2) for i in range(100)]
