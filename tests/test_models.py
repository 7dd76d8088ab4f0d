import datetime as dt
import os

import numpy as np
import pytest

from ridelake.operators.graph import pagerank


def _power_iteration(edges, damping=0.85, iters=2000):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    pos = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[pos[u], pos[v]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
            else:
                flow += r[i] / n
        r = (1 - damping) / n + damping * flow
    return {node: r[pos[node]] for node in nodes}


def test_pagerank_matches_power_iteration_with_dangling_node(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 2), (1, 4, 1), (5, 1, 2)]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in want:
        assert abs(got[node] - want[node]) < 1e-9
