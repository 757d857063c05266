"""Contact-graph jobs: components, influence, embeddedness, reach, triangles, communities.

The graph's nodes are users; an edge joins sender and recipient of a message (both set).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import graph
from geopulse.plans import common


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return common.events(spark, root).where(
        (F.col("event_type") == "message") & F.col("message_from").isNotNull() & F.col("message_to").isNotNull()
    ).select(F.col("message_from").alias("src"), F.col("message_to").alias("dst"))


def _nodes(msgs: DataFrame) -> DataFrame:
    return msgs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def contact_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the undirected contact graph: the smallest user id of each
    user's component and the component's size. Users seen only in self-messages stand alone."""
    msgs = _messages(spark, root)
    comp = graph.connected_components(_nodes(msgs), graph.undirected(msgs))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def contact_pagerank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every user in the directed message graph (repeats give one edge)."""
    ev = common.events(spark, root).where(F.col("event_type") == "message")
    nodes = ev.select(F.explode(F.array("message_from", "message_to")).alias("node")).where(
        F.col("node").isNotNull()
    ).distinct()
    edges = (
        ev.where(F.col("message_from").isNotNull() & F.col("message_to").isNotNull()
                 & (F.col("message_from") != F.col("message_to")))
        .select(F.col("message_from").alias("src"), F.col("message_to").alias("dst"))
        .distinct()
    )
    return graph.pagerank(nodes, edges, damping).select(F.col("node").alias("user_id"), "score")


def contact_core_number(spark: SparkSession, root: str) -> DataFrame:
    """Degree and k-core number of every user with at least one contact."""
    adj = graph.undirected(_messages(spark, root))
    return graph.core_numbers(adj).select(F.col("node").alias("user_id"), "degree", "core")


def busiest_sender(spark: SparkSession, root: str) -> int | None:
    """The sender with the most message rows (ties to the smaller id)."""
    msgs = common.events(spark, root).where(
        (F.col("event_type") == "message") & F.col("message_from").isNotNull()
    )
    top = (
        msgs.groupBy("message_from").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("message_from").asc())
        .first()
    )
    return None if top is None else top["message_from"]


def contact_hops(spark: SparkSession, root: str) -> DataFrame:
    """Least number of contact hops from the busiest sender to every user reachable from it."""
    source = busiest_sender(spark, root)
    if source is None:
        return spark.createDataFrame([], "user_id long, hops int")
    adj = graph.undirected(_messages(spark, root))
    return graph.bfs_hops(adj, source).select(F.col("node").alias("user_id"), F.col("hops").cast("int"))


def contact_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Per user with a contact: distinct neighbours and closed triangles they belong to."""
    adj = graph.undirected(_messages(spark, root))
    return graph.triangle_counts(adj).select(F.col("node").alias("user_id"), "degree", "triangles")


def contact_communities(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Communities of densely corresponding users by label propagation, with their sizes."""
    msgs = _messages(spark, root)
    labels = graph.label_propagation(_nodes(msgs), graph.undirected(msgs), rounds)
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "community").select(F.col("node").alias("user_id"), "community", "community_size")
