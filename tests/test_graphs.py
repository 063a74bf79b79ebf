import math

import numpy as np
import pytest

from meterline.plans import graphs
from meterline.plans.trips import BRONZE_SQL
from tests.oracle import assert_matches_sql, duck

CASES = [
    (graphs.zone_reachability, graphs.ZONE_REACHABILITY_SQL),
    (graphs.zone_connected_components, graphs.ZONE_CONNECTED_COMPONENTS_SQL),
    (graphs.zone_triangle_count, graphs.ZONE_TRIANGLE_COUNT_SQL),
    (graphs.neighbor_cost_average, graphs.NEIGHBOR_COST_AVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql, rel=1e-9)


def _edges(root):
    return duck(root).execute(graphs._EDGES_SQL).fetchall()


def test_pagerank_fixed_brute_force(spark, small):
    edges = _edges(small)
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(10):
        recv = {}
        for s, r in ranks.items():
            for d in out.get(s, []):
                recv[d] = recv.get(d, 0.0) + r / len(out[s])
        ranks = {v: 0.15 + 0.85 * x for v, x in recv.items()}
    got = {r.id: r.rank for r in graphs.zone_pagerank_fixed(spark, small).collect()}
    assert set(got) == set(ranks)
    for v, r in ranks.items():
        assert math.isclose(got[v], r, rel_tol=1e-9)


def test_pagerank_converged_exact(spark, small):
    edges = _edges(small)
    ids = sorted({v for e in edges for v in e})
    pos = {v: i for i, v in enumerate(ids)}
    outdeg = {}
    for s, _ in edges:
        outdeg[s] = outdeg.get(s, 0) + 1
    m = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        m[pos[d], pos[s]] += 1.0 / outdeg[s]
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15))
    rows = graphs.zone_pagerank_converged(spark, small).collect()
    zones = duck(small).execute("SELECT count(*) FROM taxi_zones").fetchone()[0]
    assert len(rows) == zones
    for r in rows:
        if r.id in pos:
            assert math.isclose(r.rank, exact[pos[r.id]], rel_tol=1e-3)
        else:
            assert r.rank is None


def test_shortest_distance_dijkstra(spark, small):
    import heapq
    rows = duck(small).execute(f"""
        SELECT pickup_location_id, dropoff_location_id, min(CASE WHEN trip_distance >= 0 THEN trip_distance END)
        FROM ({BRONZE_SQL}) WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
          AND pickup_location_id <> dropoff_location_id GROUP BY 1, 2""").fetchall()
    adj = {}
    verts = {42}
    for s, d, w in rows:
        verts |= {s, d}
        if w is not None:
            adj.setdefault(s, []).append((d, w))
    dist = {42: 0.0}
    heap = [(0.0, 42)]
    while heap:
        dd, v = heapq.heappop(heap)
        if dd > dist.get(v, math.inf):
            continue
        for u, w in adj.get(v, []):
            if dd + w < dist.get(u, math.inf):
                dist[u] = dd + w
                heapq.heappush(heap, (dd + w, u))
    got = {r.id: r.dist for r in graphs.zone_shortest_distance(spark, small).collect()}
    assert set(got) == verts
    for v in verts:
        want = dist.get(v, math.inf)
        assert (math.isinf(want) and math.isinf(got[v])) or math.isclose(got[v], want, rel_tol=1e-9)


def test_top_ranked_and_clusters(spark, small):
    top = graphs.top_ranked_named_zones(spark, small).orderBy("rank_position").collect()
    assert [r.rank_position for r in top] == list(range(1, len(top) + 1))
    assert all(a.rank >= b.rank for a, b in zip(top, top[1:]))
    clusters = graphs.cluster_zone_graph(spark, small).collect()
    assert len({r.id for r in clusters}) == len(clusters)
    assert {r.cluster for r in clusters} <= set(range(5))
