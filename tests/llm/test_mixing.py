import random
import re
from collections import Counter

from pyspark.sql import functions as F

from geopulse.llm.mixing import mix_sources, write_order


def targets(sizes):
    """Fills up sources by weight until none exceeds three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full) or 1
        share = {s: 3.0 * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        over = {s for s in sizes if share[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not over:
            return share
        full |= over


def test_mixture_meets_its_targets(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(3000):
        source = rnd.choice(["a"] * 8 + ["b", "é", "Z", None, "tiny"[: rnd.randint(3, 4)]])
        rows.append((i, " \t".join(["w"] * rnd.choice([0, 1, 20, 60, 400])), source, "x"))
    rows += [(5000, None, "only empty", "x"), (1, "again", "a", "x"), (1, "again", "a", "x"), (None, "no id", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mix_sources(docs, shard_words=50_000)
    taken, sizes, expected = Counter(), Counter(), {}
    out = mixed.collect()
    assert len(out) == len(rows)
    for r in out:
        m = r["mix"]
        assert m["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert len(m["shards"]) <= 3
        sizes[r["source"]] += m["size"]
        taken[r["source"]] += m["size"] * len(m["shards"])
        expected[r["source"]] = m["target"]
    for source, target in targets(sizes).items():
        assert abs(expected[source] - target) < 1e-6 * max(1, target)
        assert abs(taken[source] - target) <= max(30, 0.01 * target)
    again = mix_sources(docs.repartition(5), shard_words=50_000)
    key = lambda r: (str(r["doc_id"]), r["text"] or "", r["mix"]["shards"])
    assert sorted(map(key, again.collect())) == sorted(map(key, out))
    written = write_order(mixed)
    assert written.columns == docs.columns and written.count() == sum(len(r["mix"]["shards"]) for r in out)
    words = Counter(s for r in out for s in r["mix"]["shards"] for _ in range(r["mix"]["size"]))
    assert len(words) == 8 and max(words.values()) < 2 * min(words.values())
    assert mix_sources(docs.where(F.lit(False))).isEmpty()
