import os
import random

from geopulse.llm.sharding import assign_shards, write_shards


def test_only_full_buckets_are_split(spark, scratch):
    rnd = random.Random(5)
    rows = [(i, "é" * rnd.choice([0, 10, 300, 900]), "x") for i in range(4000)]
    rows += [(7000, "y" * 50_000, "x"), (None, None, "x"), (None, "z", "x")] + [(8000, "w" * 900, "x")] * 60
    docs = spark.createDataFrame(rows, "doc_id long, text string, bytes string")
    limit = 20_000
    found = assign_shards(docs, limit).collect()
    assert len(found) == len(rows)
    shards = {}
    for r in found:
        assert r["shard"].bit_length() == r["shard_bits"] + 1
        shards.setdefault(r["shard"], []).append(r)
    size = {s: sum(len((r["text"] or "").encode()) for r in own) for s, own in shards.items()}
    for s, own in shards.items():
        heavy = {(r["doc_id"], r["text"]) for r in own if r["text"]}
        assert size[s] <= limit or len(heavy) == 1
        # No shard lies inside another one, and a split bucket was full.
        above = [s >> i for i in range(1, s.bit_length())]
        assert not shards.keys() & set(above)
        if above:
            assert sum(n for t, n in size.items() if t.bit_length() >= above[0].bit_length() and t >> (t.bit_length() - above[0].bit_length()) == above[0]) > limit
    write_shards(docs, os.path.join(scratch, "out"), limit)
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == len(rows)
    assert assign_shards(docs.limit(0), limit).isEmpty()
