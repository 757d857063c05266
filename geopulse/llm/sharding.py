"""Shards of bounded size by extendible hashing.

A document's hash is read bit by bit. All documents start in one bucket; a bucket with more bytes
than a shard may hold is split on the next bit, and only such a bucket is. What remains is a
directory of hash prefixes of different lengths. Adding documents later splits the shards they
overfill and leaves the others alone.

The bytes are summed once for short ranges of the hash. Their sums over longer ranges tell at
which bit each range stops splitting, so no bucket is split by moving documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import stored

BITS = 60


def prefix(code: Column, bits: Column | int) -> Column:
    """The first ``bits`` of a hash of ``BITS`` bits, with a one in front. Prefixes of different
    lengths differ, and 1 is the bucket of all documents."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.call_function("shiftright", code + F.lit(1 << BITS), (F.lit(BITS) - bits).cast("int"))


def split_depths(ranges: DataFrame, deepest: int, limit: int) -> DataFrame:
    """``range, depth``: the number of bits after which the bucket of each range fits ``limit``, or
    ``deepest``. ``ranges`` has ``range`` (a prefix of that length) and ``bytes``."""
    shift = F.call_function("shiftright", F.col("range"), F.lit(deepest) - F.col("depth"))
    levels = ranges.select("range", "bytes", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("depth")).withColumn("bucket", shift)
    full = levels.groupBy("bucket").agg(F.sum("bytes").alias("sum")).where(F.col("sum") > limit).select("bucket")
    # A range passes through the full buckets above it, one for each bit.
    passed = levels.join(full, "bucket").groupBy("range").agg(F.count(F.lit(1)).alias("depth"))
    return ranges.select("range").join(passed, "range", "left").select(
        "range", F.least(F.coalesce("depth", F.lit(0)), F.lit(deepest)).cast("int").alias("depth"))


def assign_shards(docs: DataFrame, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``shard``, a hash prefix with a one in front, and ``shard_bits``, its length.

    The texts of a shard have at most ``limit`` bytes in UTF-8, unless a single text, or rows equal in
    id and text, have more. Null and empty texts weigh nothing and get a shard like any other."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    code = F.call_function("shiftrightunsigned", F.xxhash64(doc_id, text), F.lit(64 - BITS))
    sized = stored(docs.select(code.alias("code"), size.alias("bytes")), "sizes")
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    # About 64 ranges for each shard.
    coarse = min(BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + 6)
    ranges = stored(sized.groupBy(prefix(F.col("code"), coarse).alias("range")).agg(F.sum("bytes").alias("bytes")), "ranges")
    directory = stored(split_depths(ranges, coarse, limit), "directory")
    # A range that is too large by itself is looked at bit by bit to the end.
    large = ranges.where(F.col("bytes") > limit).select("range")
    inside = sized.withColumn("range", prefix(F.col("code"), coarse)).join(large, "range")
    fine = inside.groupBy(prefix(F.col("code"), BITS).alias("range")).agg(F.sum("bytes").alias("bytes"))
    inner = split_depths(fine, BITS, limit)
    # Inside such a range every bucket above it is full, though it sees only its own bytes.
    inner = stored(inner.select(F.col("range").alias("__code"), F.greatest("depth", F.lit(coarse)).alias("__inner")), "inner")
    keyed = docs.withColumn("__full", prefix(code, BITS)).withColumn("__part", prefix(code, coarse))
    found = keyed.join(directory.toDF("__range", "__depth"), F.col("__part") == F.col("__range"), "left")
    found = found.join(inner, F.col("__full") == F.col("__code"), "left")
    depth = F.coalesce("__inner", "__depth")
    shard = F.call_function("shiftright", F.col("__full"), F.lit(BITS) - depth)
    return found.select(*docs.columns, shard.alias("shard"), depth.alias("shard_bits"))


def write_shards(docs: DataFrame, path: str, limit: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as Parquet with a folder for each shard."""
    sharded = assign_shards(docs, limit, doc_id, text)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
