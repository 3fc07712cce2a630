"""Clusters of vectors around centroids, with a pivot table that saves distances.

Components are scaled to whole numbers, and distances, sums and means are exact, so
the same vectors always give the same clusters, however they are partitioned.

The vectors' distances to fixed pivots (the starting centroids) are computed once
and stored beside them. A centroid cannot be nearer to a vector than their
distances to a pivot differ. Each round therefore measures the centroid with the
lowest such bound first, and then only those whose bound does not exceed the
distance found.

A round sends one row per task, cluster and component. Repeated rows count each. Null vectors,
and those with null, non-finite or oversized components or another number of
components, take no part. With fewer vectors than clusters there are fewer
clusters; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelspark.llm.common import read_table, saved
from reelspark.llm.vectors import DIMENSIONS, matrix, numbers, pieces, usable_vectors

CLUSTERS, ROUNDS, SCALE = 16, 3, 64
# Larger components could give squared distances beyond 64 bits.
LARGEST = 2.0 ** 21
BLOCK = 4096
# Bounds are computed in floating point; distances this much nearer still count as possible.
SLACK = 1e-6


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((vectors - centre) ** 2).sum(axis=1)


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, the smaller number on a tie, and its squared distance.

    Also returns how many distances were computed.
    """
    between = np.sqrt([squared_distances(pivots, c) for c in centroids])
    known = np.sqrt(to_pivots)
    bounds = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(known[:, p, None] - between[:, p]), out=bounds)
    first = bounds.argmin(axis=1)
    cluster, distance = first.copy(), ((vectors - centroids[first]) ** 2).sum(axis=1)
    computed = len(vectors)
    for c, centre in enumerate(centroids):
        open_ = np.flatnonzero((first != c) & (bounds[:, c] <= np.sqrt(distance) * (1 + SLACK) + SLACK))
        measured = squared_distances(vectors[open_], centre)
        nearer = (measured < distance[open_]) | ((measured == distance[open_]) & (c < cluster[open_]))
        cluster[open_[nearer]], distance[open_[nearer]] = c, measured[nearer]
        computed += len(open_)
    return cluster, distance, computed


def _pivot_table(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Scaled vectors with their squared distances to the pivots."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, BLOCK):
            vectors = matrix(batch["vector"]).astype(np.int64)
            distances = np.stack([squared_distances(vectors, p) for p in pivots], axis=1)
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(offsets, distances.ravel())],
                names=["vec_id", "vector", "to_pivots"])

    return rows.mapInArrow(measured, "vec_id long, vector array<int>, to_pivots array<long>")


def _assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, BLOCK):
            cluster, distance, _ = nearest_centroids(
                matrix(batch["vector"]).astype(np.int64), matrix(batch["to_pivots"]), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _means(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after a round: each the mean of its vectors, rounded down."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in pieces(batches, BLOCK):
            vectors = matrix(batch["vector"]).astype(np.int64)
            cluster, _, _ = nearest_centroids(vectors, matrix(batch["to_pivots"]), centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                totals[c] += vectors[cluster == c].sum(axis=0)
        cluster, component = np.indices(centroids.shape).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "component": component.ravel(),
                                          "total": totals.ravel(), "n": counts[cluster.ravel()]})

    of_tasks = table.mapInArrow(sums, "cluster int, component int, total long, n long")
    summed = of_tasks.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in summed.filter("n > 0").collect():
        moved[row["cluster"], row["component"]] = row["total"] // row["n"]
    return moved


def centroid_clusters(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Clusters of the rows' embeddings after ``rounds`` rounds.

    The starting centroids are the vectors whose id and ``seed`` have the smallest
    hashes. Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), and centroid_sha256, the digest
    of the centroid's components joined by commas.
    """
    scaled = usable_vectors(rows, below=LARGEST).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))
    start = scaled.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector")
    pivots = np.array([r["vector"] for r in start.limit(clusters).collect()], np.int64).reshape(-1, DIMENSIONS)
    table = saved(_pivot_table(scaled, pivots), "pivots")
    centroids = pivots
    for _ in range(rounds if len(pivots) else 0):
        centroids = _means(table, centroids, pivots)
    assigned = saved(_assigned(table, centroids, pivots), "clusters")

    inertia = {r["cluster"]: r["inertia"]
               for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = rows.sparkSession.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
         for c, centre in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])


def embedding_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clusters of all embeddings of the folder."""
    return centroid_clusters(read_table(spark, table_dir, "embeddings"))
