import random

from geopulse.llm.fingerprints import K, S, anchors, fingerprint, likeness, passages, substring_hashes
from geopulse.llm.neighbours import with_next


def made_up_text(rnd, n):
    return " ".join("".join(rnd.choices("abcdefghijklmnopé", k=rnd.randint(2, 9))) for _ in range(n))


def test_anchors_follow_from_their_own_text():
    import numpy as np

    text = made_up_text(random.Random(2), 80)
    inner = substring_hashes(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64), S)
    plain = [i for i in range(len(text) - K + 1) if (w := inner[i : i + K - S + 1].tolist()) and min(w) in (w[0], w[-1])]
    at, codes = anchors(text)
    assert at.tolist() == plain
    moved, same = anchors("before it " + text)
    assert set(codes.tolist()) <= set(same.tolist()) and set((at + 10).tolist()) <= set(moved.tolist())


def test_likeness():
    rnd = random.Random(3)
    a, b = made_up_text(rnd, 2000), made_up_text(rnd, 2000)
    mixed = a[: len(a) * 2 // 3] + b[: len(a) // 3]
    same, near, far = (likeness(fingerprint(a), fingerprint(x)) for x in (a, mixed, b))
    assert same == 1 and 0.5 < near < 0.85 and far < 0.05
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0
    assert likeness(fingerprint("ab"), fingerprint("ab")) == 1 and likeness(fingerprint("ab"), fingerprint("ba")) == 0


def test_long_texts_show_every_edit_and_shared_passage():
    rnd = random.Random(5)
    text, other = made_up_text(rnd, 20_000), made_up_text(rnd, 20_000)
    own = fingerprint(text)
    words = text.split(" ")
    for _ in range(50):
        i = rnd.randrange(10, len(words) - 10)
        edited = fingerprint(" ".join([*words[:i], "quux", *words[i + 1:]]))
        assert edited != own and 0.99 < likeness(own, edited) < 1
    passage = text[50_000:50_400]
    (start, there, size), = passages(own, fingerprint(other[:9_000] + passage + other[9_000:]))
    assert 0 <= start - 50_000 < K - S and there - 9_000 == start - 50_000 and size > 60
    assert not len(passages(own, fingerprint(other)))


def test_repeated_passages_are_matched_once_each():
    line = "the same line again and again; "
    few, many = fingerprint(line * 100), fingerprint(line * 300)
    assert abs(likeness(few, many) - 0.5) < 0.01 and likeness(many, many) == 1
    assert passages(many, many)[:, :2].tolist() == [[anchors(line * 300)[0][0]] * 2]
    assert likeness(fingerprint("a" * 5000), fingerprint("a" * 5000)) == 1


def test_every_document_meets_the_next(spark):
    rnd = random.Random(4)
    ids = rnd.sample(range(10**6), 500) + [7, 7, 7, None, None]
    rows = [(i, rnd.choice([None, "", "é", made_up_text(rnd, 3)]), "x") for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range string")
    order = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = [(i, t, following[1]) for (i, t), following in zip(order, order[1:] + order[:1])]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    for size in (20, 10_000):
        got = with_next(docs, lambda i, t, following: (i, t, following), "doc_id long, text string, after string", range_rows=size)
        assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)
    assert with_next(docs.limit(0), lambda *x: x, "doc_id long, text string, after string").isEmpty()
    one = with_next(docs.where("doc_id > 7").limit(1), lambda i, t, following: (i, t, following), "doc_id long, text string, after string").first()
    assert one["text"] == one["after"]
