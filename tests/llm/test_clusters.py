"""Clusters of vectors against a plain version in whole numbers, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from dosewise.llm import clusters


def plain(rows, k, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return min(range(len(apart)), key=lambda j: (apart[j], j)), min(apart)

    for _ in range(rounds):
        own = [nearest(v)[0] for _, v in kept]
        for j in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == j]
            if members:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    last = [(i, *nearest(v)) for i, v in kept]
    total = {j: sum(d for _, c, d in last if c == j) for j in range(len(centroids))}
    return sorted((i, c, d, total[c], sum(total.values()), centroids[c]) for i, c, d in last)


@pytest.mark.parametrize("spread", [0.1, 5.0, 0.0])
def test_clusters_equal_a_plain_version(spark, monkeypatch, spread):
    """Narrow vectors are known from their codes, wide ones are fetched; without spread all distances tie."""
    monkeypatch.setattr(clusters, "BLOCK", 37)
    rnd = random.Random(4)
    rows = [(i, [rnd.gauss(rnd.choice([0, spread]), spread) for _ in range(8)]) for i in range(500)]
    rows += rows[:20] + [(5, [spread] * 8), (600, [40.0] + [0.0] * 7), (601, [0.0] * 7), (602, None), (603, []), (None, [0.0] * 8)]
    rows += [(700 + k, [0.0] * 7 + [x]) for k, x in enumerate([None, math.nan, math.inf, -math.inf])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, labels int")
    found = clusters.cluster(table.repartition(3), clusters=5, dimensions=8).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 5, 3, 8)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(k, [0.5, float(k)]) for k in range(3)], "vec_id long, embedding array<float>")
    assert sorted(r.distance for r in clusters.cluster(table, dimensions=2).collect()) == [0, 0, 0]
    assert clusters.cluster(table.limit(0), dimensions=2).count() == 0
