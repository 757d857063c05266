"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The score of two rows is their inner product. One more component gives all vectors the same length, so
that they lie on a sphere and a high inner product means a small angle. Rows are dealt into groups of
bounded size, and each group is searched by a cover tree: a node covers its rows within a radius, which
shrinks from level to level. The angle to a node's centre and its radius bound the scores of all its rows.
A search descends into the node with the highest bound first, skips nodes whose scores can't lie in the
wanted window or among the best, and computes the scores of a leaf's rows exactly.

Anchors come in blocks too, and every block meets every group, so no task holds a whole side.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.batches import group_slices, whole_groups
from geopulse.llm.storage import stored

# Numbers in the vectors of one group of rows or block of anchors.
GROUP_NUMBERS = 1 << 21
LEAF_ROWS = 256
# Rows that a centre must cover on average. Where they lie too far apart for this, a node stays a leaf.
LEAST_COVERED = 16
SHRINK = 1.25
# Above this, sums of products are not exact as floating-point numbers.
EXACT = 1 << 53


class CoverTree:
    """Rows by nested centres with covering radii, as angles in the space with one more component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        plain = vectors.astype(np.float64)
        squares = (plain * plain).sum(axis=1)
        self.length = float(np.sqrt(squares.max(initial=0)))
        points = np.column_stack([plain, np.sqrt(np.maximum(self.length**2 - squares, 0))]) / (self.length or 1)
        # By node: centre, radius, first and last child (none for a leaf), and a leaf's rows.
        self.centre, self.radius, self.children, self.rows = [], [], [], []
        waiting = [(self._add(points, np.arange(len(points)), 0), 2.0)] if len(points) else []
        while waiting:
            node, reach = waiting.pop()
            rows = self.rows[node]
            if len(rows) <= LEAF_ROWS or self.radius[node] < 1e-5:
                continue
            # The node's centre stays one; each next centre is a row that no centre covers yet.
            centre, covers, reach = self.centre[node], [], reach / SHRINK
            while len(rows) and len(covers) * LEAST_COVERED <= len(self.rows[node]):
                near = ((points[rows] - points[centre]) ** 2).sum(axis=1) <= reach**2
                near |= rows == centre
                covers.append((centre, rows[near]))
                rows = rows[~near]
                centre = rows[0] if len(rows) else 0
            if len(rows):
                continue
            first = len(self.centre)
            waiting.extend((self._add(points, near, centre), reach) for centre, near in covers)
            self.children[node], self.rows[node] = (first, len(self.centre)), None
        self.radius, self.centres = np.array(self.radius), plain[self.centre] if self.centre else plain

    def _add(self, points: np.ndarray, rows: np.ndarray, centre: int) -> int:
        self.centre.append(int(centre))
        self.radius.append(float(np.arccos(np.clip(points[rows] @ points[centre], -1, 1)).max()))
        self.children.append(None)
        self.rows.append(rows)
        return len(self.centre) - 1

    def best(self, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, lows: list[int | None], tops: list[int | None],
             number: int) -> list[list[tuple[int, int]]]:
        """For each window of scores from ``lows`` to ``tops`` (null: no limit) the first ``number`` allowed
        rows, as negative score and id: by score downwards, then by id."""
        found: list[list[tuple[int, int]]] = [[] for _ in tops]
        if not len(self.vectors):
            return found
        plain = query.astype(np.float64)
        size = float(np.sqrt(plain @ plain)) * self.length
        angle = np.arccos(np.clip(self.centres @ plain / (size or 1), -1, 1))
        # A margin for rounding.
        highest = size * np.cos(np.maximum(angle - self.radius - 1e-6, 0)) + 1e-6 * size + 1e-6
        lowest = size * np.cos(np.minimum(angle + self.radius + 1e-6, np.pi)) - 1e-6 * size - 1e-6

        def wanted(node: int) -> bool:
            return any((low is None or highest[node] >= low) and (top is None or lowest[node] <= top)
                       and (len(own) < number or highest[node] >= -own[-1][0]) for low, top, own in zip(lows, tops, found))

        queue = [(-highest[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not wanted(node):
                continue
            if self.children[node]:
                for child in range(*self.children[node]):
                    if wanted(child):
                        heapq.heappush(queue, (-highest[child], child))
                continue
            rows = self.rows[node]
            rows = rows[allowed[rows]]
            scores = self.vectors[rows] @ query
            for i, (low, top) in enumerate(zip(lows, tops)):
                inside = np.ones(len(rows), dtype=bool)
                if low is not None:
                    inside &= (scores >= low) & (scores <= top)
                if len(found[i]) == number:
                    inside &= scores >= -found[i][-1][0]
                if inside.any():
                    own, at = scores[inside], ids[rows[inside]]
                    order = np.lexsort((at, -own))[:number]
                    found[i] = sorted(found[i] + list(zip((-own[order]).astype(np.int64).tolist(), at[order].tolist())))[:number]
        return found


def search(rows: DataFrame, anchors: DataFrame, number: int, share: tuple[int, int]) -> DataFrame:
    """``anchor, top, id, score``. For ``anchors`` with an empty list ``tops``, the first ``number`` rows of
    their label in each group; else for each of ``tops`` those of other labels with a score between it and
    the share (in hundredths, from and to) of it."""
    sizes = rows.groupBy("dimension").agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"))
    groups = lambda n: F.ceil(F.col(n) * F.col("dimension") / GROUP_NUMBERS)
    sizes = stored(sizes.select("dimension", groups("rows").alias("groups"), groups("anchors").alias("blocks")), "sizes")

    def dealt(side: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        at, each = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(1), F.col(other)))
        side = side.join(sizes, "dimension").where(F.col(other) > 0).select("*", at.alias("at"), each.alias("each"))
        group, block = ("each", "at") if query else ("at", "each")
        tops = F.col("tops") if query else F.array().cast("array<long>")
        return side.select(F.xxhash64("dimension", F.pmod(F.col(group), F.col("groups")), F.pmod(F.col(block), F.col("blocks"))).alias("unit"),
                           F.lit(query).alias("query"), "id", "label", "vector", tops.alias("tops"))

    units = dealt(rows, "groups", "blocks", False).unionByName(dealt(anchors, "blocks", "groups", True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (rows.iloc[unit] for rows in whole_groups(batches, "unit") for unit in group_slices(rows["unit"])):
            vectors = np.stack(frame["vector"].tolist())
            if float(np.abs(vectors).max()) ** 2 * vectors.shape[1] < EXACT:
                vectors = vectors.astype(np.float64)
            query, ids, out = frame["query"].to_numpy(), frame["id"].to_numpy(), []
            labels = pd.factorize(frame["label"])[0]
            own_ids, own_labels, tree = ids[~query], labels[~query], CoverTree(vectors[~query])
            tops = frame["tops"].tolist()
            for i in np.flatnonzero(query).tolist():
                if len(tops[i]):
                    windows, allowed = [int(t) for t in tops[i]], own_labels != labels[i]
                    lows, highs = [-(-share[0] * t // 100) for t in windows], [share[1] * t // 100 for t in windows]
                else:
                    windows, lows, highs, allowed = [0], [None], [None], (own_labels == labels[i]) & (own_ids != ids[i])
                for top, found in zip(windows, tree.best(vectors[i], allowed, own_ids, lows, highs, number)):
                    out.extend((ids[i], top, other, -score) for score, other in found)
            yield pd.DataFrame(out, columns=["anchor", "top", "id", "score"])

    found = units.repartition("unit").sortWithinPartitions("unit").mapInPandas(run, "anchor long, top long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "top").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= number)


def hard_negatives(vectors: DataFrame, anchor: Column, vec_id: str = "vec_id", label: str = "label", embedding: str = "embedding",
                   number: int = 5, share: tuple[int, int] = (80, 100), steps: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The positives of a row for which ``anchor`` holds are the ``number`` other rows of its label with the
    highest scores. For each of them, the negatives are the first ``number`` rows of other labels whose score
    lies within ``share`` hundredths of the positive's. Of equal scores, the smaller id comes first. Scores are
    inner products of components in whole ``steps`` of 1 and must fit a long.

    Rows without an id, a label or a vector, with an empty vector, or with null or non-finite components take
    no part. Vectors of different dimensions don't meet. Ids are to be unique: a row is no positive of its own id."""
    value = F.col(embedding).cast("array<double>")
    sound = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & sound & (F.size(value) > 0)).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
        F.transform(value, lambda x: F.floor(x * steps)).alias("vector"), F.size(value).alias("dimension"))
    rows = stored(rows, "rows")
    anchors = rows.where("anchor")
    positives = search(rows, anchors.withColumn("tops", F.array().cast("array<long>")), number, share)
    positives = stored(positives.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("top")), "positives")
    tops = positives.where("top >= 0").groupBy("anchor").agg(F.collect_set("top").alias("tops"))
    negatives = search(rows, anchors.drop("anchor").join(tops.withColumnRenamed("anchor", "id"), "id"), number, share)
    return positives.join(negatives, ["anchor", "top"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
