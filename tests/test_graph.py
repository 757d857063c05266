"""Graph jobs against plain-Python versions on the small tables."""

import os
from collections import defaultdict, deque

import pytest

from geopulse.plans import graph


@pytest.fixture(scope="module")
def contact_graph(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    msgs = [
        (r["src"], r["dst"])
        for r in graph._messages(spark, root).collect()
    ]
    nodes = {u for e in msgs for u in e}
    adj = defaultdict(set)
    for a, b in msgs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return root, msgs, nodes, adj


def test_components(spark, contact_graph):
    root, _, nodes, adj = contact_graph
    comp = {}
    for start in sorted(nodes):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            u = todo.pop()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        for u in seen:
            comp[u] = (min(seen), len(seen))
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in graph.contact_components(spark, root).collect()}
    assert got == comp


def test_pagerank(spark, contact_graph):
    root, msgs, nodes, _ = contact_graph
    out = defaultdict(set)
    for a, b in msgs:
        if a != b:
            out[a].add(b)
    n = len(nodes)
    rank = {u: 1.0 / n for u in nodes}
    for _ in range(500):
        lost = sum(rank[u] for u in nodes if not out[u])
        new = {u: 0.15 / n + 0.85 * lost / n for u in nodes}
        for u in nodes:
            for v in out[u]:
                new[v] += 0.85 * rank[u] / len(out[u])
        rank = new
    got = {r["user_id"]: r["score"] for r in graph.contact_pagerank(spark, root).collect()}
    assert set(got) == set(rank)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for u, s in rank.items():
        assert got[u] == pytest.approx(s, rel=1e-6)


def test_core_numbers(spark, contact_graph):
    root, _, _, adj = contact_graph
    deg = {u: len(vs) for u, vs in adj.items()}
    core, left, k = {}, dict(deg), 0
    while left:
        k = max(k, min(left.values()))
        peel = [u for u, d in left.items() if d <= k]
        while peel:
            u = peel.pop()
            if u not in left:
                continue
            core[u] = k
            del left[u]
            for v in adj[u]:
                if v in left:
                    left[v] -= 1
                    if left[v] <= k:
                        peel.append(v)
    got = {r["user_id"]: (r["degree"], r["core"]) for r in graph.contact_core_number(spark, root).collect()}
    assert got == {u: (deg[u], core[u]) for u in deg}


def test_hops_and_triangles(spark, contact_graph):
    root, msgs, _, adj = contact_graph
    counts = defaultdict(int)
    for a, _ in msgs:
        counts[a] += 1
    source = min(counts, key=lambda u: (-counts[u], u))
    hops, todo = {source: 0}, deque([source])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                todo.append(v)
    got = {r["user_id"]: r["hops"] for r in graph.contact_hops(spark, root).collect()}
    assert got == hops
    tri = {u: sum(1 for v in adj[u] for w in adj[u] if v < w and w in adj[v]) for u in adj}
    got = {r["user_id"]: (r["degree"], r["triangles"]) for r in graph.contact_triangles(spark, root).collect()}
    assert got == {u: (len(adj[u]), tri[u]) for u in adj}


def test_long_chain_is_one_component(spark):
    from pyspark.sql import functions as F

    from geopulse.operators.graph import connected_components, undirected

    order = [(i * 389) % 1000 for i in range(1000)]  # ids jump about along the chain
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(2000, 2001)], "src long, dst long")
    nodes = spark.range(1000).union(spark.createDataFrame([(2000,), (2001,), (3000,)], "id long")).toDF("node")
    got = dict(connected_components(nodes, undirected(edges)).collect())
    assert got == {**{i: 0 for i in range(1000)}, 2000: 2000, 2001: 2000, 3000: 3000}
    assert connected_components(nodes.limit(0), undirected(edges.where(F.lit(False)))).isEmpty()


def test_pagerank_sends_no_table_through_the_driver(spark, monkeypatch):
    from geopulse.operators import graph

    plans, persist = [], graph._persist

    def recorded(df):
        out = persist(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(graph, "_persist", recorded)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(1, 5)], "node long")
    graph.pagerank(nodes, edges, tol=0.1)
    # The first three are written once, the others in every round.
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans[3:])
