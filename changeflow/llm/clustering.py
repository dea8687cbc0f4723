"""Clusters around centroids, with exact nearest centroids by the threshold algorithm.

Each dimension keeps a list of the centroids' values in order. From a vector's own
value the lists are walked outward, nearest value first, and every centroid that
turns up is measured in full. What hasn't turned up yet lies at least as far away
as the frontiers of all lists together, so the walk ends once that sum is larger
than the best distance. Vectors are taken in blocks, all of a block's lists at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.work import small_table, stored

#: Vectors that are compared at once.
BLOCK = 1_024
#: Larger components count as this, so that sums of squares fit into 64 bits.
LARGEST = 1 << 20
ASSIGNED = "vec_id long, cluster int, distance long"
SUMS = "cluster int, dimension int, total long, n long"
CLUSTERS = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"


def scaled_point(vector: Column, dimensions: int, scale: int) -> Column:
    """The integers floor(scale * x) of a vector; null if it hasn't ``dimensions`` finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale).cast("double"), F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
    return F.when((F.size(vector) == dimensions) & whole, F.transform(vector, lambda x: bounded(x).cast("int")))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (of equal ones the smallest), and the squared distance."""
    (n, dimensions), k = vectors.shape, len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    right = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in range(dimensions)], axis=1)
    left, axis = right - 1, np.arange(dimensions)
    far = np.iinfo(np.int64).max
    distance, seen = np.full((n, k), far), np.zeros((n, k), bool)
    walking = np.arange(n)
    for _ in range(k):
        x, low, high = vectors[walking], left[walking], right[walking]
        below = np.where(low >= 0, x - lists[np.maximum(low, 0), axis], far)
        above = np.where(high < k, lists[np.minimum(high, k - 1), axis] - x, far)
        down = below <= above
        found = np.zeros((len(walking), k), bool)
        found[np.arange(len(walking))[:, None], order[np.where(down, low, high), axis]] = True
        row, number = np.nonzero(found & ~seen[walking])
        row = walking[row]
        seen[row, number] = True
        distance[row, number] = ((vectors[row] - centroids[number]) ** 2).sum(axis=1)
        left[walking], right[walking] = low - down, high + ~down
        frontier = (np.where(down, below, above) ** 2).sum(axis=1)
        walking = walking[frontier <= distance[walking].min(axis=1)]
        if not len(walking):
            break
    return distance.argmin(axis=1), distance.min(axis=1)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            yield rows, rows["point"].flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, vectors in _blocks(batches, dimensions):
            cluster, _ = nearest(vectors, centroids)
            np.add.at(total, cluster, vectors)
            count += np.bincount(cluster, minlength=k)
        used = np.repeat(count > 0, dimensions)
        columns = [np.repeat(np.arange(k, dtype=np.int32), dimensions), np.tile(np.arange(dimensions, dtype=np.int32), k), total.ravel(), np.repeat(count, dimensions)]
        yield pa.RecordBatch.from_arrays([pa.array(c[used]) for c in columns], [f.split()[0] for f in SUMS.split(", ")])

    moved = centroids.copy()
    for r in points.mapInArrow(add_up, SUMS).groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["dimension"]] = r["total"] // r["n"]
    return moved


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``k`` centroids that moved ``rounds`` times.

    ``vectors`` has vec_id and point, an array of integers that is equally long in
    all rows; a null point takes no part. The first centroids are the vectors with
    the smallest SHA-256 of "seed:vec_id" (null ids last, then by value). Returns
    vec_id, cluster (from 0), distance (squared), cluster_inertia and inertia (the
    distances of its cluster and of all, added up) and centroid_sha256 (of the
    centroid's numbers, joined by commas). With fewer than ``k`` vectors there are
    as many clusters; without any, the result is empty.

    The driver holds the centroids and the sums per cluster and dimension only.
    """
    spark = vectors.sparkSession
    points = stored(vectors.where("point IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "point"), "points")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "point").limit(k).collect()
    if not first:
        return spark.createDataFrame([], f"{ASSIGNED}, {CLUSTERS.split(', ', 1)[1]}")
    centroids = np.array([r["point"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches, centroids.shape[1]):
            number, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays([rows["vec_id"], pa.array(number.astype(np.int32)), pa.array(distance)], [f.split()[0] for f in ASSIGNED.split(", ")])

    assigned = stored(points.mapInArrow(assign, ASSIGNED), "assigned")
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = small_table(spark, [(i, total, sum(inertia.values()), digest(centroids[i])) for i, total in inertia.items()], CLUSTERS)
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
