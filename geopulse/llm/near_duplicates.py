"""Near-duplicate documents by ProbMinHash, banding, and exact verification.

A document is the set of its five-word shingles, each with the letters of its words as weight, so that
long words tell more than short ones. How often a shingle occurs does not matter, so a copy that repeats
a passage many times stays like its original. Every shingle is a Poisson process with its weight as rate:
its arrivals fall on random slots of the signature, and each slot keeps the earliest arrival of any
shingle. Two signatures then agree in a slot with a probability equal to the documents' similarity: the
weight of the shingles they share over that of all their shingles. Links are defined on the same measure.
A shingle stops as soon as its next arrival comes too late for every slot.

Documents that agree in a whole band of slots meet in a bucket, and there their similarity is
computed exactly. Exact copies are folded before all this, so a group of copies
costs as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from geopulse.llm.batches import group_slices, parts, whole_groups
from geopulse.llm.storage import stored
from geopulse.operators.graph import connected_components, undirected

SHINGLE_WORDS = 5
# 16 bands of 4 slots: a pair with similarity 0.8 misses every band with probability 0.0002.
BANDS, BAND_SLOTS = 16, 4
# Shingles of a bucket that one task compares at a time with as many others.
BLOCK_SHINGLES = 1_000_000
# 64-bit words of the map that tells which texts need not be shuffled for comparison.
FILTER_WORDS = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    distinct = sorted(set(words))
    padded = pd.util.hash_array(np.array(distinct, dtype=object), categorize=False)
    codes = dict(zip(distinct, padded.tolist()))
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, shingle, weight)``, sorted, for the distinct shingles of many texts. Words are
    what white space separates, in lower case. A text of one to four words is one shingle."""
    words = [t.lower().split() for t in texts]
    size = np.array([len(w) for w in words], dtype=np.int64)
    every = [x for w in words for x in w]
    codes = np.concatenate([word_codes(every), np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    letters = np.concatenate([np.fromiter(map(len, every), np.int64, len(every)), np.zeros(SHINGLE_WORDS, dtype=np.int64)])
    document = np.repeat(np.arange(len(texts)), size)
    place = np.arange(len(document)) - np.repeat(np.cumsum(size) - size, size)
    start = np.flatnonzero(place <= np.maximum(size - SHINGLE_WORDS, 0)[document])
    shingle, weight = np.full(len(start), 7, dtype=np.uint64), np.zeros(len(start), dtype=np.int64)
    for i in range(SHINGLE_WORDS):
        inside = place[start] + i < size[document[start]]
        shingle = mix(shingle * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, codes[start + i], np.uint64(0)))
        weight += np.where(inside, letters[start + i], 0)
    document = document[start]
    order = np.lexsort((shingle, document))
    document, shingle, weight = document[order], shingle[order], weight[order]
    first = np.flatnonzero(np.r_[True, (document[1:] != document[:-1]) | (shingle[1:] != shingle[:-1])][: len(order)])
    return document[first], shingle[first], weight[first]


def signatures(texts: list[str], slots: int = BANDS * BAND_SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """ProbMinHash signatures, a row for each text, and the texts' numbers of distinct shingles.
    A text without words has zeros."""
    document, shingle, weight = shingles(texts)
    size = np.bincount(document, minlength=len(texts))
    earliest = np.full(len(texts) * slots, np.inf)
    winner = np.zeros(len(texts) * slots, dtype=np.uint64)
    time, seed = np.zeros(len(shingle)), mix(shingle + np.uint64(1))
    while len(shingle):
        # The next arrival of every shingle that may still be in time, and its slot.
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log((seed >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weight
        at = document * slots + (mix(seed ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        winner[at[won]] = shingle[won]
        on = time < earliest.reshape(-1, slots).max(axis=1)[document]
        document, shingle, weight, time, seed = document[on], shingle[on], weight[on], time[on], seed[on]
    return winner.reshape(-1, slots), size


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    keys = np.zeros((len(signature), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for slot in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature.reshape(-1, BANDS, BAND_SLOTS)[:, :, slot])
    return keys.view(np.int64)


@F.pandas_udf(StructType([StructField("size", LongType()), StructField("bands", ArrayType(LongType()))]))
def banded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        size, keys = [], []
        for part in parts(batch):
            signature, n = signatures(part)
            size.extend(n.tolist())
            keys.extend(band_keys(signature))
        yield pd.DataFrame({"size": size, "bands": keys})


ShingleSet = tuple[np.ndarray, np.ndarray]


def shingle_sets(texts: pd.Series) -> list[ShingleSet]:
    """The sorted distinct shingles of each text, and their weights."""
    sets: list[ShingleSet] = []
    for part in parts(texts):
        document, shingle, weight = shingles(part)
        cuts = np.searchsorted(document, np.arange(1, len(part)))
        sets.extend(zip(np.split(shingle, cuts), np.split(weight, cuts)))
    return sets


def link(sets: list[ShingleSet], threshold: float) -> list[tuple[int, int]]:
    """Pairs that join every two sets with a similarity of at least ``threshold``, directly or through
    others: a spanning forest of the similarity graph, found breadth first."""
    left = np.arange(len(sets))
    number = np.array([len(shingle) for shingle, _ in sets])
    size = np.array([weight.sum() for _, weight in sets])
    found, queue = [], []
    while len(left):
        if queue:
            one = queue.pop()
        else:
            one, left = int(left[0]), left[1:]
        near = left[np.minimum(size[left], size[one]) >= threshold * np.maximum(size[left], size[one])]
        if not len(near):
            continue
        own, items = sets[one][0], np.concatenate([sets[i][0] for i in near])
        at = np.minimum(np.searchsorted(own, items), len(own) - 1)
        begin = np.cumsum(number[near]) - number[near]
        shared = np.add.reduceat(np.where(own[at] == items, np.concatenate([sets[i][1] for i in near]), 0), begin)
        new = near[shared >= threshold * (size[near] + size[one] - shared)]
        found.extend((one, int(i)) for i in new)
        queue.extend(new.tolist())
        left = np.setdiff1d(left, new, assume_unique=True)
    return found


def bucket_links(threshold: float):
    """Reads rows ``bucket, node, text`` with each bucket's rows together; returns linked nodes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "bucket"):
            rows = rows.drop_duplicates(["bucket", "node"])
            texts = rows.drop_duplicates("node")
            known = dict(zip(texts["node"], shingle_sets(texts["text"])))
            nodes = rows["node"].tolist()
            found = []
            for group in group_slices(rows["bucket"]):
                members = nodes[group]
                found.extend((members[x], members[y]) for x, y in link([known[n] for n in members], threshold))
            yield pd.DataFrame(found, columns=["src", "dst"])

    return run


def content_key(text: Column) -> Column:
    """A 64-bit hash that stands for a text; two of ten billion different texts share one in about
    three cases."""
    return F.xxhash64(text)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``content, buckets``: where texts that agree in a band are to be compared. ``texts`` has one
    row for each content.

    Buckets with the same members as another one are dropped. A bucket with more shingles than a
    task should hold is cut into blocks, with a bucket for every two blocks."""
    members = texts.where("size > 0").select("content", "size", F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"), F.expr("bit_xor(xxhash64(content))").alias("members")
    ).where("n > 1")
    # Few keys are shared. Stored, so that Spark knows this before it joins them with all members.
    buckets = stored(buckets.groupBy("n", "total", "members").agg(F.min("key").alias("key")), "shared")
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES)
    own, other = F.pmod(F.xxhash64("content", F.lit(1)), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    met = members.join(buckets.select("key", "total"), "key").select("key", "content", own.alias("own"), other.alias("other"))
    bucket = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return met.groupBy("content").agg(F.collect_set(bucket).alias("buckets"))


def likely_among(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The ``rows`` whose ``content`` is in ``members``, and few others, found without a shuffle.

    The members set bits in a map of ``FILTER_WORDS`` times 64 bits, so what is broadcast has the
    same bound for any number of members. An exact join is to follow."""
    word, bit = F.pmod("content", F.lit(FILTER_WORDS)), F.shiftrightunsigned("content", 58).cast("int")
    marks = members.select(word.alias("__word"), F.expr("shiftleft(1L, cast(shiftrightunsigned(content, 58) as int))").alias("mark"))
    marks = marks.groupBy("__word").agg(F.bit_or("mark").alias("__marks"))
    found = rows.withColumn("__at", word).join(F.broadcast(marks), F.col("__at") == F.col("__word"))
    return found.where(F.getbit("__marks", bit) == 1).select(rows.columns)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``content, id, copies, group, kept``: a row for each distinct pair of text and id.

    ``content`` is the text's :func:`content_key` and ``copies`` the number of rows with that text
    and id. ``group`` is the smallest id among all documents that a chain of links joins: equal
    texts, and texts with a similarity of at least ``threshold``.
    ``kept`` marks one row of each group, that with the smallest id (a null id counts as largest).
    Null texts and texts without words are like no other: their group is their own id and they are
    kept."""
    keyed = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), content_key(F.col(text)).alias("content"))
    sketches = stored(keyed.select("id", "content", banded("text").alias("s")).select("id", "content", "s.*"), "sketches")
    rows = sketches.groupBy("content", "id").agg(F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"))
    # Equal texts are compared once: by the row with the smallest id.
    texts = sketches.groupBy("content").agg(F.first("size").alias("size"), F.first("bands").alias("bands"), F.min("id").alias("first"))
    texts = stored(texts, "texts")
    wanted = stored(shared_buckets(texts).join(texts.select("content", "first"), "content"), "buckets")
    compared = likely_among(keyed, wanted)
    wanted = wanted.withColumnRenamed("content", "node")
    together = compared.join(wanted, (F.col("content") == F.col("node")) & F.col("id").eqNullSafe(F.col("first")))
    together = together.select(F.explode("buckets").alias("bucket"), "node", "text").repartition("bucket").sortWithinPartitions("bucket")
    links = stored(together.mapInPandas(bucket_links(threshold), "src long, dst long"), "links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    component = connected_components(nodes, undirected(links))
    rows = rows.join(component, rows["content"] == component["node"], "left")
    rows = stored(rows.select("content", "id", "copies", "size", F.coalesce("component", "content").alias("component")), "rows")
    order = F.struct(F.col("id").isNull().alias("last"), "id", "content")
    # Stored, so that Spark can split the rows of a large group in the join below.
    best = stored(rows.where("size > 0").groupBy("component").agg(F.min(order).alias("best")), "best")
    alone = F.col("size") == 0
    return rows.join(best, "component", "left").select(
        "content", "id", "copies",
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("group"),
        (alone | (order == F.col("best"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates, all their columns
    unchanged. Rows that agree in text and id count as one."""
    kept = near_duplicates(docs, doc_id, text, threshold).where("kept")
    kept = stored(kept.select(F.xxhash64("content", "id").alias("__row")), "kept")
    # One key for the join and for repeated rows, so that texts are shuffled once.
    keyed = docs.withColumn("__row", F.xxhash64(content_key(F.col(text)), F.col(doc_id)))
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
