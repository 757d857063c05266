import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.llm import hard_negatives as module
from geopulse.llm.hard_negatives import CoverTree, hard_negatives


def plain_search(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            inside = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(inside[:5], 1)]
    return sorted(out)


def made_up_vectors(n):
    rnd = random.Random(6)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, rnd.choice([0, 1, 2]), [x + rnd.gauss(0, 0.3) for x in rnd.choice(centres)]) for i in range(n)]
    rows += [(n + i, i % 3, [0.5, 0.25, 0.0, -1.0, 0.125, 0.0]) for i in range(40)]  # equal ones
    return rows + [(5_000, None, [1.0] * 6), (5_010, 1, None), (5_020, 1, [None] * 6), (5_030, 2, [float("nan")] * 6), (5_040, 1, []),
                   (5_050, 1, [0.0] * 6), (5_060, 1, [1.0, 2.0]), (5_070, 1, [1.0, 1.0]), (5_080, 0, [1.0, 1.9])]


@pytest.mark.parametrize("numbers", [1 << 21, 1_500])
def test_equals_plain_search(spark, monkeypatch, numbers):
    monkeypatch.setattr(module, "GROUP_NUMBERS", numbers)
    rows = made_up_vectors(900)
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, unit int")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, lambda i: i % 10 == 0)
    if numbers > 1_500:
        assert hard_negatives(table.limit(0), F.lit(True)).isEmpty()


def test_tree_skips_nodes_and_misses_nothing():
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-9, 9, 8) * 50 + rng.integers(-20, 20, (300, 8)) for _ in range(20)]).astype(float)
    tree, ids, read = CoverTree(vectors), np.arange(len(vectors)), []
    leaves = [rows for rows in tree.rows if rows is not None]
    assert sorted(np.concatenate(leaves).tolist()) == ids.tolist() and max(map(len, leaves)) < 700

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(np.size(key))
            return np.asarray(self)[key]

    tree.vectors = vectors.view(Counted)
    for query in vectors[::500]:
        scores = vectors @ query
        top = int(np.sort(scores)[-50])
        (found,) = tree.best(query, ids % 2 == 0, ids, [top - 5_000], [top], 5)
        expected = sorted((-int(s), i) for i, s in enumerate(scores) if i % 2 == 0 and top - 5_000 <= s <= top)[:5]
        assert found == expected
    assert sum(read) < 0.3 * len(vectors) * len(vectors[::500])
