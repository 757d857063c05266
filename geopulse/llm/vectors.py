"""Near-duplicate vectors by counting collisions of projections.

The vectors are sorted along many random directions. Near vectors lie near each other in every one
of these lists, so two vectors that meet in few lists are not similar. A single direction leaves a
fixed share of all vectors in each window, so a list is first cut into cells along several coarse
directions; their number grows with the logarithm of the table, and the candidates of a vector stay
about as many. Two vectors collide in a list if they share its cell and each lies in the window
around the other. Pairs with enough collisions are verified by their exact cosine.

Collisions are counted where a pair meets: the position in every list follows from the vector and a
seed. A pair is counted in the first list in which it collides, so no pair is ever written out; a task
returns a number of links for each vector, and enough links to join them up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from geopulse.llm.batches import group_slices, whole_groups
from geopulse.llm.storage import stored
from geopulse.operators.graph import connected_components, undirected

# Width of a cell along a direction on which unit vectors spread with a deviation of 1.
CELL = 2.0
LEAST_COLLISIONS = 2
BLOCK = 1_024


@dataclass(frozen=True)
class Lists:
    """Random directions of all lists, made from a seed wherever they are needed."""

    dimension: int
    coarse: int
    lists: int
    window: float
    seed: int = 17

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By vector and list: its cell, and its place in the sorted list."""
        draw = np.random.default_rng(self.seed)
        directions = draw.standard_normal((self.dimension, self.lists * (self.coarse + 1)))
        along = (vectors @ directions).reshape(len(vectors), self.lists, self.coarse + 1)
        steps = np.floor((along[:, :, 1:] + draw.random((self.lists, self.coarse)) * CELL) / CELL).astype(np.int64)
        cell = np.arange(self.lists, dtype=np.int64) + np.zeros((len(vectors), 1), dtype=np.int64)
        for i in range(self.coarse):
            cell = cell * np.int64(6364136223846793005) + steps[:, :, i] * np.int64(1442695040888963407) + 1
        return cell, along[:, :, 0]


def calibrate(n: int, dimension: int, cosine: float, missed: float) -> Lists:
    """Cells and lists for ``n`` vectors, so that a pair exactly at ``cosine`` fails to collide often
    enough with a probability of at most ``missed``."""
    distance = math.sqrt(2 - 2 * cosine)
    # Chances to share a cell along one direction: of a pair at the limit, and of an unrelated one.
    gap = np.linspace(0, CELL, 2001)[:-1] + CELL / 4000
    chance = lambda spread: float((2 / spread / math.sqrt(2 * math.pi) * np.exp(-((gap / spread) ** 2) / 2) * (1 - gap / CELL)).mean() * CELL)
    near, far = chance(max(distance, 1e-3)), chance(math.sqrt(2))
    coarse = max(1, math.ceil(math.log(max(2, n / 200)) / -math.log(far)))
    p, lists = near**coarse * 0.9999, LEAST_COLLISIONS
    while sum(math.comb(lists, k) * p**k * (1 - p) ** (lists - k) for k in range(LEAST_COLLISIONS)) > missed:
        lists += 1
    return Lists(dimension, coarse, lists, 4 * distance)


def unit_vectors(stacked: list[np.ndarray]) -> np.ndarray:
    vectors = np.stack(stacked).astype(np.float64)
    # Scaled first, so that the squares of very large or small numbers stay in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def links_in_cell(cells: np.ndarray, along: np.ndarray, vectors: np.ndarray, weight: np.ndarray, side: np.ndarray,
                  at: int, window: float, cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links of vectors that share a cell of list ``at``: by vector the weight of those it links
    with, and pairs that join the linked ones up.

    ``side`` tells two blocks of a large cell apart; if there are two, only pairs across count."""
    n, lists = cells.shape
    number, joined, pairs = np.zeros(n, dtype=np.int64), np.arange(n), []
    across = side.min() != side.max()
    step = max(1, 2_000_000 // (n * lists))
    for start in range(0, n, step):
        rows = slice(start, min(start + step, n))
        met = (cells[rows, None] == cells[None]) & (np.abs(along[rows, None] - along[None]) <= window)
        wanted = met[:, :, at] & ~met[:, :, :at].any(axis=2) & (met.sum(axis=2) >= LEAST_COLLISIONS)
        wanted &= side[rows, None] != side[None] if across else np.arange(start, rows.stop)[:, None] != np.arange(n)
        if not wanted.any():
            continue
        near = wanted & (vectors[rows] @ vectors.T >= cosine)
        number[rows] = near @ weight
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            others = np.flatnonzero(near[i])
            # One pair for each group that this vector isn't joined to yet.
            groups, where = np.unique(joined[others], return_index=True)
            new = groups != joined[start + i]
            if new.any():
                pairs.extend((start + i, int(j)) for j in others[where[new]])
                joined[np.isin(joined, groups)] = joined[start + i]
    return number, pairs


def find_links(distinct: DataFrame, lists: Lists, cosine: float) -> DataFrame:
    """``node, links, other`` from distinct vectors ``node, embedding, copies``: numbers of links to be
    summed by node, and nodes to join (a row without one repeats its own)."""

    @F.pandas_udf(ArrayType(LongType()))
    def cells(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list(lists.places(unit_vectors(embeddings.tolist()))[0]))

    placed = distinct.select("node", F.posexplode(cells("embedding")).alias("list", "cell"))
    sizes = placed.groupBy("list", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A cell with many vectors is cut into blocks, and every two blocks meet in a group of their own.
    blocks = F.ceil(F.col("n") / BLOCK)
    own, other = F.pmod(F.xxhash64("node"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    met = placed.join(sizes, ["list", "cell"]).select("node", "list", "cell", own.alias("own"), other.alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    met = met.select("node", "list", F.xxhash64("list", "cell", low, high).alias("group"), (F.col("own") > low).alias("side"))
    rows = met.join(distinct, "node").repartition("group").sortWithinPartitions("group")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "group"):
            vectors, nodes = unit_vectors(frame["embedding"].tolist()), frame["node"].to_numpy()
            (places, along), at = lists.places(vectors), frame["list"].to_numpy()
            weight, side, out = frame["copies"].to_numpy(), frame["side"].to_numpy(), []
            for g in group_slices(frame["group"]):
                number, pairs = links_in_cell(places[g], along[g], vectors[g], weight[g], side[g], int(at[g.start]), lists.window, cosine)
                own = nodes[g]
                out.extend((own[i], number[i], own[i]) for i in np.flatnonzero(number))
                out.extend((own[i], 0, own[j]) for i, j in pairs)
            yield pd.DataFrame(out, columns=["node", "links", "other"])

    return rows.mapInPandas(run, "node long, links long, other long")


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95,
                 missed: float = 0.0001) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: a row for each row of ``vectors``.

    ``n_links`` counts the other rows whose cosine, in double precision, is at least ``cosine``. A pair
    exactly at that limit is missed with a probability of at most ``missed``, a nearer one less often.
    ``component_id`` is the smallest id that a chain of links reaches, and ``kept`` marks its row.
    Vectors that are null, empty or zero, or hold null or non-finite numbers, link with nothing, nor do
    vectors of different dimensions. Equal vectors are compared once and counted in full."""
    value = F.col(embedding).cast("array<double>")
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(vec_id).alias("id"), value.alias("embedding"), sound.alias("sound"), F.xxhash64(value).alias("node"))
    distinct = rows.where("sound").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("dimension", F.size("embedding")), "vectors")
    found = None
    for dimension, n in sorted(map(tuple, distinct.groupBy("dimension").count().collect())):
        own = distinct.where(F.col("dimension") == dimension).drop("dimension")
        links = find_links(own, calibrate(n, dimension, cosine, missed), cosine)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "links")
    edges = found.where("other != node").select(F.col("node").alias("src"), F.col("other").alias("dst"))
    component = connected_components(distinct.select("node"), undirected(edges))
    number = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = component.join(distinct.select("node", "copies"), "node").join(number, "node", "left")
    rows = stored(rows.select("id", "node", "sound").join(classes, "node", "left"), "rows")
    least = rows.where("sound").groupBy("component").agg(F.min("id").alias("least"))
    out = rows.join(least, "component", "left").select(
        F.col("id").alias("vec_id"),
        F.when(F.col("sound"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
        F.when(F.col("sound"), F.col("least")).otherwise(F.col("id")).alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
