"""Centroid clustering of integer vectors with tables of squared differences.

A rounded vector has few different values, so each task lists those that
occur in a dimension and works out their squared difference to every centroid
once.  A distance is then a sum of table entries, exact and without a product
for each vector.  A round moves only sums for each centroid and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.shared import staged
from mercato.sources.tables import read_table

LARGEST = 1 << 27  # of a rounded component; squared distances then fit into 64 bits
ROWS = 4096  # vectors whose tables are made together


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each integer vector to each centroid, dimension by dimension."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        values, place = np.unique(column, return_inverse=True)
        total += ((values[:, None] - centres) ** 2)[place]
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of vectors with the number of their nearest centroid, the smaller one of equals, and its distance."""
    for at in range(0, len(vectors), ROWS):
        block = vectors[at: at + ROWS]
        far = distances(block, centroids)
        cluster = far.argmin(axis=1)
        yield block, cluster, far[np.arange(len(block)), cluster]


def rounded(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``(vec_id, point)``: ``floor(scale * x)`` of each component, for vectors with ``size`` usable ones."""
    def usable(x):
        return F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False))  # false for null, NaN and infinity

    value = F.col("embedding")
    return vectors.where((F.size(value) == size) & F.forall(value, usable)).select(
        F.col("vec_id").cast("long"), F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def matrix(points: pa.Array, size: int) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the rounded-down mean of the nearest points; one without points stays."""
    cells, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((cells, size), np.int64), np.zeros(cells, np.int64)
        for batch in batches:
            for block, cluster, _ in nearest(matrix(batch.column(0), size), centroids):
                for k in np.unique(cluster):
                    total[k] += block[cluster == k].sum(axis=0)
                count += np.bincount(cluster, minlength=cells)
        filled = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(filled, size)), pa.array(np.tile(np.arange(size), len(filled))), pa.array(total[filled].ravel()),
             pa.array(np.repeat(count[filled], size))], names=["cluster", "dimension", "total", "n"])

    found = points.select("point").mapInArrow(sums, "cluster long, dimension long, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    after = centroids.copy()
    for row in found.groupBy("cluster", "dimension").agg(*exact).collect():  # one row for each number of a centroid
        after[row.cluster, row.dimension] = int(row.total) // int(row.n)
    return after


def cluster(vectors: DataFrame, cells: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Clusters of ``vectors(vec_id, embedding)`` after ``rounds`` updates of the centroids.

    One row for each usable vector: ``vec_id``, ``cluster``, squared ``distance`` to its centroid, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), ``centroid_sha256``.  The centroids start as the vectors
    whose ``seed:vec_id`` has the smallest SHA-256, so equal tables give equal clusters however they are stored; vectors
    without ``vec_id`` never start one.  With fewer vectors than ``cells`` there are fewer centroids,
  without any ``vec_id`` none, and the result is empty.

    Left out are vectors that are null, of another size than ``size``, or hold a component that is null, not finite, or
    ``LARGEST / scale`` and more (a distance could pass 64 bits).  Repeated vectors and ids each keep their row.
    """
    points = staged(rounded(vectors, size, scale), "rounded-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(order, "point").limit(cells).collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        points = points.limit(0)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(points, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(nearest(matrix(batch.column(1), size), centroids))
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([x[1] for x in found]), pa.int32()),
                                                  pa.array(np.concatenate([x[2] for x in found]))], names=["vec_id", "cluster", "distance"])

    rows = staged(points.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "vector-clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = {r.cluster: r.inertia for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = [(k, inertia[k], sum(inertia.values()), digests[k]) for k in inertia]
    clusters = rows.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable row of ``embeddings``."""
    return cluster(read_table(spark, data_dir, "embeddings"))
