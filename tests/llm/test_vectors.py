import numpy as np

from geopulse.llm.vectors import link_vectors


def test_links_equal_brute_force(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((60, 24))
    vectors = [c + rnd.standard_normal(24) * s for c in centres for s in rnd.choice([0, 0.05, 0.1, 0.2], rnd.integers(1, 12))]
    vectors += [centres[0] + rnd.standard_normal(24) * 0.05 for _ in range(1500)]  # a large group
    vectors += [vectors[-1]] * 40 + [vectors[0] * 1e-200, vectors[1] * 1e200]
    x = np.stack(vectors)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    least = np.arange(len(x))
    while True:
        new = np.minimum(least, np.where(near, least, len(x)).min(axis=1))
        if (new == least).all():
            break
        least = new
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(10_000 + i, v, "x") for i, v in enumerate(odd)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(docs).collect()}
    assert got == {i: (int(near[i].sum()), int(least[i]), least[i] == i) for i in range(len(x))} | {10_000 + i: (0, 10_000 + i, True) for i in range(len(odd))}
    assert link_vectors(docs.limit(0)).isEmpty()
