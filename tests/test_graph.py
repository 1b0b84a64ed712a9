"""Graph jobs against brute-force computations over the same edges."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from engagekit.operators.graph import attention_rank, connected_components, label_propagation, two_hop_reach, undirected
from engagekit.plans import graph
from engagekit.plans.common import delivered_events, events


def _adjacency(edge_rows):
    adj = defaultdict(set)
    for u, v in edge_rows:
        adj[u].add(v)
        adj[v].add(u)
    return adj


def _brute_two_hop(adj):
    out = {}
    for u, nbrs in adj.items():
        reach = set().union(*(adj[v] for v in nbrs)) - nbrs - {u}
        out[u] = (len(nbrs), len(reach))
    return out


def _brute_components(adj):
    label = {}
    for start in sorted(adj):
        if start in label:
            continue
        stack, members = [start], []
        label[start] = start
        while stack:
            x = stack.pop()
            members.append(x)
            for y in adj[x]:
                if y not in label:
                    label[y] = start
                    stack.append(y)
    return label


def _edges(spark, rows):
    return undirected(spark.createDataFrame(rows, "src long, dst long"))


# A hub (1) with many spokes, a second hub (2) sharing some spokes, a triangle,
# a chain and a separate pair, so that hubs meet long paths.
SMALL_GRAPH = (
    [(1, x) for x in range(10, 30)]
    + [(2, x) for x in range(20, 40)]
    + [(10, 11), (11, 12), (12, 10), (39, 50), (50, 51), (51, 52), (60, 61), (61, 60), (62, 62), (None, 5)]
)


def test_two_hop_reach_matches_brute_force(spark):
    far = 10**12  # ids that lie in other blocks
    rows = SMALL_GRAPH + [(1, far), (far, far + 40000), (far + 40000, -7), (0, -7)]
    got = {r.node: (r.degree, r.two_hop) for r in two_hop_reach(_edges(spark, rows)).collect()}
    adj = _adjacency([(a, b) for a, b in rows if a is not None and b is not None and a != b])
    assert got == _brute_two_hop(adj)


def test_two_hop_reach_is_the_same_with_few_or_many_hubs(spark):
    """Thirty hubs of different size, whose spokes overlap and are linked at random (made-up ids far apart)."""
    rng = np.random.default_rng(5)
    rows = [(int(h), 1000 + 97 * int(x)) for h in range(30) for x in rng.choice(200, 5 + 4 * h, replace=False)]
    rows += [(1000 + 97 * int(a), 1000 + 97 * int(b)) for a, b in rng.integers(0, 260, (150, 2))]
    want = _brute_two_hop(_adjacency([(a, b) for a, b in rows if a != b]))
    for hubs in (1, 6, 20):
        assert {r.node: (r.degree, r.two_hop) for r in two_hop_reach(_edges(spark, rows), hubs).collect()} == want
    assert two_hop_reach(_edges(spark, [(1, 1)])).count() == 0


def test_two_hop_reach_job_matches_brute_force(spark, sf001):
    edges = graph.contact_edges(events(spark, sf001))
    adj = _adjacency([(r.u, r.v) for r in edges.collect()])
    got = {r.profile_id: (r.degree, r.two_hop) for r in graph.two_hop_reach(spark, sf001).collect()}
    assert got == _brute_two_hop(adj)
    assert max(d for d, _ in got.values()) > 20


def test_components_match_brute_force(spark):
    got = {r.node: r.component for r in connected_components(_edges(spark, SMALL_GRAPH)).collect()}
    adj = _adjacency([(a, b) for a, b in SMALL_GRAPH if a is not None and b is not None and a != b])
    assert got == _brute_components(adj)


def test_component_job_laws(spark, sf001):
    rows = graph.interaction_components(spark, sf001).collect()
    comp = {r.profile_id: r.component_id for r in rows}
    edges = graph.contact_edges(events(spark, sf001)).collect()
    assert all(comp[r.u] == comp[r.v] for r in edges)
    assert comp == _brute_components(_adjacency([(r.u, r.v) for r in edges]))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.component_id] += 1
    assert all(r.component_size == sizes[r.component_id] for r in rows)
    assert all(comp[c] == c for c in sizes)


def _dense_rank(edges, damping=0.85):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[ix[d], ix[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    # Solve r = (1-d)/N + d (M r + D/N) exactly as a linear system.
    a = np.eye(n) - damping * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, r))


def test_attention_rank_matches_exact_solution(spark):
    rows = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (3, 2, 2.0), (4, 1, 1.0), (2, 5, 1.0)]
    got = {r.node: r.rank for r in attention_rank(spark.createDataFrame(rows, "src long, dst long, weight double")).collect()}
    want = _dense_rank(rows)
    assert abs(sum(got.values()) - 1) < 1e-6
    assert all(abs(got[k] - want[k]) <= 1e-3 * want[k] for k in want)


def test_attention_rank_job_matches_exact_solution(spark, sf001):
    weighted = graph.attention_edges(delivered_events(spark, sf001)).collect()
    want = _dense_rank([(r.src, r.dst, r.weight) for r in weighted])
    got = {r.profile_id: r.rank for r in graph.profile_attention_rank(spark, sf001).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-6
    assert all(abs(got[k] - want[k]) <= 1e-3 * want[k] for k in want)


def test_communities_cover_every_profile_once(spark, sf001):
    df = graph.interaction_communities(spark, sf001)
    rows = df.collect()
    nodes = graph.contact_edges(events(spark, sf001)).select(F.explode(F.array("u", "v"))).distinct().count()
    assert len(rows) == len({r.profile_id for r in rows}) == nodes
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.community_id] += 1
    assert all(r.community_size == sizes[r.community_id] for r in rows)


def test_communities_are_the_planted_groups(spark):
    """Five rings of ten, each fully linked inside and joined to the next by one edge."""
    inside = [(10 * g + a, 10 * g + b) for g in range(5) for a in range(10) for b in range(a)]
    between = [(10 * g, 10 * ((g + 1) % 5) + 5) for g in range(5)]
    labels = {r.node: r.label for r in label_propagation(_edges(spark, inside + between)).collect()}
    assert [len({labels[10 * g + a] for a in range(10)}) for g in range(5)] == [1] * 5
    assert len(set(labels.values())) == 5
