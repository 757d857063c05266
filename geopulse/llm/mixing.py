"""Mixing sources to target weights with exact quotas and no document left to chance.

Each source's documents fall into blocks by a hash, in an order that a seed permutes. A source
whose target is several times its size is read that many times; the rest of its target is met by
the first blocks in the order, and by a choice of documents from the block where the target falls.

The blocks are then dealt to output shards down a binary tree. At each node, the blocks for its
left half are drawn without replacement from those it holds, so each source's count there follows
a multivariate hypergeometric distribution: every shard gets a fair mixture, and the quotas of all
sources add up exactly. Which blocks go where follows from the counts, as each shard takes the next
ones in the permuted order. Within a shard, a second hash gives the documents' order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a block, unless a source would have more than the most blocks.
BLOCK_DOCUMENTS, MOST_BLOCKS = 64, 4096


def words(text: Column) -> Column:
    """A document's size: its words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never null and keeps a null source apart from all others."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Adds ``target`` to rows of ``key, source, source_size``: the words each source gives.

    Sources in order of their code points, null last, weigh ``weights`` in turn and share the total
    size. No target exceeds ``most`` times its source's size; what is cut off is shared by weight
    among the others, until none is above. Sources are sorted by the level of words per weight at
    which they reach their limit; running sums give the level that the others share."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.array(*map(F.lit, weights))[F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))].cast("double")
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spare = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", spare / F.sum("weight").over(after))
    # The first source that stays below its limit has the level of all that follow.
    level = F.min_by(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")),
                     F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("limit") / F.col("weight"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return rows.select("key", "source", "source_size", target.alias("target"))


def fill(gap: float, sizes: list[int]) -> list[bool]:
    """Which of ``sizes`` to take so that their sum comes close to ``gap``: the largest that still
    fits, again and again, and a last one if that brings the sum nearer."""
    taken = [False] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    for i in order:
        if sizes[i] <= gap:
            taken[i], gap = True, gap - sizes[i]
    over = [i for i in order if not taken[i] and sizes[i] < 2 * gap]
    if over:
        taken[over[-1]] = True
    return taken


def deal(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """``key, shard, n``: how many of each source's blocks go to each of ``2 ** levels`` shards."""

    def halve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        node, n = int(rows["shard"].iloc[0]), rows["n"].to_numpy()
        draw = np.random.default_rng([seed, node + (1 << 40)])
        # Of an odd number, either half may get the odd one.
        left = draw.multivariate_hypergeometric(n, int((n.sum() + draw.integers(2)) // 2), method="marginals")
        out = pd.concat([rows.assign(shard=2 * node, n=left), rows.assign(shard=2 * node + 1, n=n - left)])
        return out[out["n"] > 0]

    nodes = blocks.groupBy("key").agg(F.count(F.lit(1)).alias("n")).select("key", F.lit(1).cast("long").alias("shard"), "n")
    for _ in range(levels):
        nodes = nodes.groupBy("shard").applyInPandas(halve, "key string, shard long, n long")
    return nodes.withColumn("shard", F.col("shard") - (1 << levels))


def choose_blocks(sized: DataFrame, sources: DataFrame, shard_words: int, seed: int) -> DataFrame:
    """``key, block, whole, part, gap``: the shards that get a source's block whole, and for the block
    where the source's target falls, the shard that gets a part of it, of ``gap`` words."""
    blocks = sized.join(sources, "key").groupBy("key", block(sized["h"], F.col("blocks")).alias("block")).agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - times * F.col("source_size")
    blocks = blocks.join(sources, "key").select("key", "block", "words", times.alias("times"), (rest - before).alias("gap"))
    # The last reading of a block is numbered 0; it may be a part.
    turns = F.sequence(F.when(F.col("gap") > 0, 0).otherwise(1), F.col("times").cast("int"))
    turns = F.when((F.col("gap") > 0) | (F.col("times") > 0), turns)
    read = blocks.select("*", F.explode(turns).alias("turn"))
    at = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("key", "block", "turn", F.lit(seed)), "block", "turn"))
    read = stored(read.withColumn("at", at), "read")
    shards = sources.agg(F.sum("target")).first()[0] or 0
    dealt = deal(read, max(0, math.ceil(math.log2(max(1, shards / shard_words)))), seed)
    upto = F.sum("n").over(Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    dealt = dealt.withColumn("upto", upto).select("key", "shard", F.explode(F.sequence(F.col("upto") - F.col("n") + 1, "upto")).alias("at"))
    part = (F.col("turn") == 0) & (F.col("gap") < F.col("words"))
    return read.join(dealt, ["key", "at"]).groupBy("key", "block").agg(
        F.sort_array(F.collect_list(F.when(~part, F.col("shard")))).alias("whole"),
        F.max(F.when(part, F.col("shard"))).alias("part"), F.max(F.when(part, F.col("gap"))).alias("gap"),
    )


def block(h: Column, blocks: Column) -> Column:
    return F.floor(F.pmod(h, F.lit(1 << 30)) / float(1 << 30) * blocks).cast("int")


def part_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "h"], ascending=False)
    return rows[fill(float(rows["gap"].iloc[0]), rows["size"].tolist())][["key", "h"]]


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3, shard_words: int = 10_000_000, seed: int = 11) -> DataFrame:
    """Adds ``mix``: ``struct<size, source_size, target, shards, place>``. ``shards`` has an output
    shard for each time that the mix takes the document, at most ``most`` times; it is empty for one
    that is left out. ``place`` orders the documents of a shard.

    The result depends on ids, texts, sources and the seed only, not on how the rows are stored. Rows
    with the same id and size are taken together. Null sources form a source of their own.
    Documents without words weigh nothing and come along with their block."""
    own = docs.withColumns({"__key": source_key(F.col(source)), "__size": words(F.col(text))})
    own = own.withColumn("__h", F.xxhash64(doc_id, "__size", F.lit(seed)))
    sized = stored(own.select(F.col("__key").alias("key"), F.col(source).alias("source"), F.col("__size").alias("size"), F.col("__h").alias("h")), "sizes")
    sources = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    blocks = F.least(F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.lit(MOST_BLOCKS))
    counted = stored(sources.withColumn("blocks", blocks), "sources")
    targets = source_targets(counted.select("key", "source", "source_size"), weights, float(most))
    sources = stored(targets.join(counted.select("key", "blocks"), "key").drop("source"), "targets")
    plan = stored(choose_blocks(sized, sources, shard_words, seed), "blocks")
    cut = sized.join(sources, "key").withColumn("block", block(F.col("h"), F.col("blocks"))).join(plan.where("gap is not null"), ["key", "block"])
    cut = cut.groupBy("key", "h", "gap").agg(F.sum("size").alias("size"))
    chosen = stored(cut.groupBy("key").applyInPandas(part_of_block, "key string, h long").withColumn("chosen", F.lit(True)), "chosen")
    # Every column gets a prefix, so that none clashes with one of the documents.
    sources, plan, chosen = (t.toDF(*[f"__{side}_{c}" for c in t.columns]) for side, t in (("s", sources), ("p", plan), ("c", chosen)))
    placed = own.join(sources, F.col("__key") == F.col("__s_key")).withColumn("__block", block(F.col("__h"), F.col("__s_blocks")))
    placed = placed.join(plan, (F.col("__key") == F.col("__p_key")) & (F.col("__block") == F.col("__p_block")), "left")
    placed = placed.join(chosen, (F.col("__key") == F.col("__c_key")) & (F.col("__h") == F.col("__c_h")), "left")
    whole = F.coalesce("__p_whole", F.array().cast("array<long>"))
    shards = F.when(F.col("__c_chosen"), F.concat(whole, F.array("__p_part"))).otherwise(whole)
    mix = F.struct(F.col("__size").alias("size"), F.col("__s_source_size").alias("source_size"), F.col("__s_target").alias("target"),
                   shards.alias("shards"), F.xxhash64("__h").alias("place"))
    return placed.select(*docs.columns, mix.alias("mix"))


def write_order(mixed: DataFrame) -> DataFrame:
    """The mixture itself: each row as often as it was taken, dealt out by shard, in the shard's own
    shuffled order."""
    taken = mixed.withColumn("__shard", F.explode("mix.shards"))
    dealt = taken.repartition("__shard").sortWithinPartitions("__shard", F.xxhash64("mix.place", "__shard"))
    return dealt.drop("mix", "__shard")
