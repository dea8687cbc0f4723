"""Clusters against a plain k-means that compares every vector with every centroid."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm import clustering


def plain(points, k, rounds):
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [list(points[i]) for i in first]
    near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        of = {i: near(p)[1] for i, p in points.items()}
        for n in range(len(centroids)):
            if mine := [points[i] for i in points if of[i] == n]:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: near(p) for i, p in points.items()}, centroids


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    points = {i: [int(x) for x in rng.integers(-3, 4, 4)] for i in range(300)}  # many ties and equal vectors
    found = clustering.cluster(spark.createDataFrame(list(points.items()), "vec_id long, point array<int>"), k=7, rounds=3).collect()
    expected, centroids = plain(points, 7, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
    for r in found:
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.26]), (2, None), (3, [0.1]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (None, [1e300, -1e300])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", clustering.scaled_point(F.col("embedding"), 2, 4).alias("point"))
    assert [r.point for r in vectors.collect()] == [[2, -2], None, None, None, None, None, [1 << 20, -(1 << 20)]]
    assert sorted((r.vec_id or 0, r.distance) for r in clustering.cluster(vectors).collect()) == [(0, 0), (1, 0)]
    assert clustering.cluster(vectors.where("vec_id = 2")).collect() == []
