"""Clusters of whole-number vectors against a plain loop."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from playlytics.llm.centroids import cluster_vectors


def slow_clusters(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    in_order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in in_order[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        assigned = [nearest(v)[1] for _, v in kept]
        members = [[v for (_, v), a in zip(kept, assigned, strict=True) if a == k] for k in range(len(centroids))]
        centroids = [[sum(column) // len(m) for column in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return [
        (i, k, d, sum(e for _, e, j in found if j == k), total, hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for i, d, k in found
    ]


@pytest.mark.parametrize("count", [0, 5, 150])
def test_clusters_equal_a_plain_loop(spark, count):
    rng = random.Random(count)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(64)]) for i in range(count)]
    unusable = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] * 64), (905, [-math.inf] * 64)]
    repeated = [*rows[:3], *[(None, v) for _, v in rows[:2]], *[(950 + i, [0.25] * 64) for i in range(20 if count else 0)]]
    table = spark.createDataFrame([*rows, *unusable, *repeated], "vec_id long, embedding array<double>").selectExpr("*", "1 AS vector", "2 AS cluster")
    got = [tuple(r) for r in cluster_vectors(table).collect()]
    assert sorted(map(str, got)) == sorted(map(str, slow_clusters([*rows, *unusable, *repeated])))
