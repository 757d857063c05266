"""Graph algorithms over edge lists, as iterative DataFrame jobs.

Every iteration is a join of the edge list with the current per-node state followed by a
grouped aggregate (partial aggregation collapses a hub's contributions before the shuffle).
State is checkpointed into the shared checkpoint folder each round, which both bounds the
lineage and lets a lost executor resume from the last round instead of the first. The only
values brought to the driver are per-round scalars (how many nodes changed, a total).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.session import work_dir


def _persist(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Distinct undirected edges between different nodes, listed in both directions as
    ``src, dst``."""
    one = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(
        F.least(a, b).alias("x"), F.greatest(a, b).alias("y")
    ).distinct()
    return one.select(F.col("x").alias("src"), F.col("y").alias("dst")).unionByName(
        one.select(F.col("y").alias("src"), F.col("x").alias("dst"))
    )


def connected_components(nodes: DataFrame, adj: DataFrame) -> DataFrame:
    """``node, component`` where component is the smallest node reachable from the node.

    Alternates two rewrites of the edge list that keep its components: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. The list shrinks to one
    edge from each node to its component's smallest node in a number of rounds that grows with
    the logarithm of the node count, also for long chains. ``adj`` lists edges in both
    directions; nodes without edges are their own component."""
    edges = _persist(adj.where(F.col("src") > F.col("dst")).select(F.col("src").alias("u"), F.col("dst").alias("v")))
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _persist(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    return nodes.join(edges, nodes.node == edges.u, "left").select("node", F.coalesce("v", "node").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """``node, score``: PageRank over distinct directed edges ``src, dst``; nodes without
    out-edges spread their score evenly over all nodes. Stops when no score moves by more than
    ``tol`` relative to itself. One aggregate per round yields both the convergence test and
    the score held by nodes without out-edges, so each round costs one join, one grouped sum
    and one small action."""
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = _persist(edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    flagged = _persist(
        nodes.join(out_deg, nodes.node == out_deg.src, "left").select("node", F.col("deg").isNull().alias("sink"))
    )
    ranks = _persist(flagged.select("node", "sink", F.lit(1.0 / n).alias("score")))
    lost = ranks.where("sink").agg(F.sum("score")).first()[0] or 0.0
    while True:
        # Merge joins: a broadcast would pass all nodes through the driver in every round.
        contrib = links.join(ranks.hint("merge"), links.src == ranks.node).groupBy("dst").agg(
            F.sum(F.col("score") * F.col("w")).alias("inflow")
        )
        base = (1.0 - damping) / n + damping * lost / n
        new = _persist(
            flagged.join(contrib.hint("merge"), flagged.node == contrib.dst, "left").select(
                "node", "sink", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")
            )
        )
        stats = new.join(ranks.select("node", F.col("score").alias("old")).hint("merge"), "node").agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("moved"),
            F.sum(F.when(F.col("sink"), F.col("score"))).alias("lost"),
        ).first()
        ranks, lost = new, stats["lost"] or 0.0
        if stats["moved"] < tol:
            return ranks.select("node", "score")


def core_numbers(adj: DataFrame) -> DataFrame:
    """``node, degree, core``: k-core number of each node with an edge, by the distributed
    h-index iteration (a node's estimate becomes the h-index of its neighbours' estimates,
    starting from its degree, until nothing changes)."""
    adj = _persist(adj)
    degree = adj.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    est = _persist(degree.select("node", "degree", F.col("degree").alias("core")))
    while True:
        seen = adj.join(est.select(F.col("node").alias("dst"), F.col("core").alias("nb")), "dst")
        per_value = seen.groupBy(F.col("src").alias("node"), "nb").agg(F.count(F.lit(1)).alias("k"))
        at_least = Window.partitionBy("node").orderBy(F.col("nb").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h = per_value.withColumn("cum", F.sum("k").over(at_least)).groupBy("node").agg(
            F.max(F.least(F.col("nb"), F.col("cum"))).alias("h")
        )
        new = _persist(
            est.join(h, "node", "left").select(
                "node", "degree", F.least(F.col("core"), F.coalesce(F.col("h"), F.lit(0))).cast("bigint").alias("core")
            )
        )
        changed = new.join(est.select("node", F.col("core").alias("old")), "node").where(F.col("core") != F.col("old"))
        est = new
        if changed.isEmpty():
            return est


def bfs_hops(adj: DataFrame, source: int) -> DataFrame:
    """``node, hops``: least number of edges from ``source`` to each reachable node."""
    spark = adj.sparkSession
    adj = _persist(adj)
    visited = _persist(spark.createDataFrame([(int(source), 0)], "node long, hops int"))
    frontier = visited
    for depth in count(1):
        reached = (
            frontier.join(adj, frontier.node == adj.src).select(F.col("dst").alias("node")).distinct()
            .join(visited, "node", "left_anti")
        )
        frontier = _persist(reached.select("node", F.lit(depth).alias("hops")))
        if frontier.isEmpty():
            return visited
        visited = _persist(visited.unionByName(frontier))


def triangle_counts(adj: DataFrame) -> DataFrame:
    """``node, degree, triangles`` for every node with an edge.

    Edges are oriented from the lower to the higher (degree, id) rank, so every node has at
    most about sqrt(2m) out-neighbours; each triangle is then found exactly once as a path
    u -> v -> w closed by an edge u -> w. A hub has a high rank and hence few out-edges, so
    no node's neighbourhood is ever expanded in full."""
    adj = _persist(adj)
    degree = adj.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    oriented = (
        adj.join(degree.select(F.col("node").alias("src"), F.col("degree").alias("ds")), "src")
        .join(degree.select(F.col("node").alias("dst"), F.col("degree").alias("dd")), "dst")
        .where(F.struct(F.col("ds"), F.col("src")) < F.struct(F.col("dd"), F.col("dst")))
        .select("src", "dst")
    )
    oriented = _persist(oriented)
    paths = oriented.select(F.col("src").alias("u"), F.col("dst").alias("v")).join(
        oriented.select(F.col("src").alias("v"), F.col("dst").alias("w")), "v"
    )
    closed = paths.join(oriented.select(F.col("src").alias("u"), F.col("dst").alias("w")), ["u", "w"], "left_semi")
    per_node = closed.select(F.explode(F.array("u", "v", "w")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return degree.join(per_node, "node", "left").select(
        "node", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def label_propagation(nodes: DataFrame, adj: DataFrame, rounds: int = 10) -> DataFrame:
    """``node, community``: synchronous label propagation; each round a node adopts the label
    most common among its neighbours (ties to the smaller label), keeping its own label when
    it has no neighbours. Stops early when no label changes."""
    labels = _persist(nodes.select("node", F.col("node").alias("label")))
    for _ in range(rounds):
        votes = adj.join(labels, adj.src == labels.node).groupBy(F.col("dst").alias("node"), "label").agg(
            F.count(F.lit(1)).alias("votes")
        )
        best = votes.groupBy("node").agg(F.max(F.struct("votes", (F.lit(0) - F.col("label")).alias("neg"))).alias("b"))
        new = _persist(
            labels.join(best, "node", "left").select(
                "node", F.coalesce(F.lit(0) - F.col("b.neg"), F.col("label")).alias("label")
            )
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return labels.withColumnRenamed("label", "community")
