import random

import pyarrow as pa

from geopulse.llm.words import split_words, text_parts


def test_parts_of_many_texts_equal_plain_splits():
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("aBcÉß€😀", k=rnd.choice([1, 4, 30])))
    texts = [rnd.choice([None, "", " \t"]) if rnd.random() < 0.1 else "".join(word() + rnd.choice(" \n\t\v\f\r\u00a0") for _ in range(rnd.randrange(300)))
             for _ in range(3_000)]
    array = pa.array(texts, pa.string())
    parts = list(text_parts(array, size=50_000))
    assert len(parts) > 10 and [i for p in parts for i in range(p.start, p.stop)] == list(range(len(texts)))
    for lower in (True, False):
        for part in parts:
            words = split_words(array[part], lower)
            found = [[] for _ in range(words.texts)]
            for text, place in zip(words.text.tolist(), words.place.tolist()):
                found[text].append(words.distinct[place])
            plain = [(t or "").encode().lower() if lower else (t or "").encode() for t in texts[part]]
            assert found == [[w.decode() for w in t.split()] for t in plain]
