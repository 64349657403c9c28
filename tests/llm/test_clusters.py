"""Clusters equal those of plain k-means, vector for vector."""

import hashlib
import math
import random

import numpy as np

from mortwx.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain(rows, dimension, count, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:count]
    centroids = [v for _, v in start]

    def assigned():
        squares = [[sum((x - y) ** 2 for x, y in zip(v, c)) for c in centroids] for _, v in kept]
        return [(min(s), s.index(min(s))) for s in squares]

    for _ in range(rounds):
        groups = {}
        for (_, v), (_, c) in zip(kept, assigned()):
            groups.setdefault(c, []).append(v)
        for c, vs in groups.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs)]
    found = assigned()
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), names[c]) for (i, _), (d, c) in zip(kept, found))


def test_clusters_equal_those_of_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(clusters.filled_batches, "__defaults__", (37,))
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(4)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.1))) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # made-up copies of one vector
    rows += [(2000, None), (2001, []), (2002, [1.0, 2.0, 3.0]), (2003, [1.0, None, 0.0, 0.0]), (2004, [float("nan"), 0.0, 0.0, 0.0]), (2005, [float("inf"), 0.0, 0.0, 0.0]), (None, [0.0] * 4)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    for count in (1, 5):
        got = clusters.k_means(table, dimension=4, clusters=count).collect()
        assert sorted(tuple(r) for r in got) == plain(rows, 4, count, 10)


def test_few_or_no_vectors(spark):
    rows = [(5, [0.5, 0.0]), (6, [0.5, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    assert sorted(tuple(r) for r in clusters.k_means(table, dimension=2).collect()) == plain(rows, 2, 8, 10)
    assert clusters.k_means(table, dimension=3).collect() == []


def test_most_vectors_are_not_rescanned_once_centroids_rest():
    rng = np.random.default_rng(1)
    centroids = np.array([[0, 0], [1000, 0]])
    vectors = (centroids[rng.integers(0, 2, 500)] + rng.integers(-50, 50, (500, 2))).astype(np.int64)
    found, expiry, heap = np.zeros(500, np.int32), np.full(500, -np.inf), np.arange(500)
    popped, heap = clusters.rescan(vectors, found, expiry, heap, centroids, np.zeros(2))
    assert len(popped) == 500
    popped, _ = clusters.rescan(vectors, found, expiry, heap, centroids + 10, np.full(2, 30.0))
    assert len(popped) == 0
