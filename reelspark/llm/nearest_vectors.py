"""Nearest neighbours of vectors through balanced posting lists.

1. Centroids are fitted to a sample of at most ``SAMPLE`` rows. Large clusters become
   less attractive in each round, so that the lists have similar lengths.
2. Every vector is put into the list of its nearest centroid. One near a boundary is
   also put into the next lists, up to ``COPIES`` in all.
3. The nearest centroids are found on a graph that links each centroid to its
   neighbours. Each task holds the graph in memory.
4. A query reads the lists whose centroids are at most ``READ`` times as far away as
   the nearest one, and the exact distances to their vectors decide.

Copies of one vector cannot be told apart by distance, so a list of more than
``PART`` vectors is cut into parts, and so are its queries; each pair of parts is one
group. Rows without an id, null and zero vectors, and those with null or non-finite
components or another number of components, take no part. A repeated vec_id counts
once. Without other vectors a query has no row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelspark.llm.common import hashed_sample, read_table, saved
from reelspark.llm.vectors import DIMENSIONS, FirstEntries, is_zero, matrix, numbers, pieces, usable_vectors
from reelspark.operators.sequencing import top_per_group

NEIGHBOURS = 10
SAMPLE = 32_768
# Vectors per centroid, and the most centroids; beyond it the lists grow and have more parts.
LIST_ROWS, MOST_LISTS = 200, 4096
FIT_ROUNDS = 8
COPIES, COPY, READ = 3, 1.1, 1.12
# The search follows the links of centroids up to this many times as far as the nearest one found.
FOLLOW = 1.25
LINKS, FAR_LINKS = 12, 4
PART = 4096
BLOCK = 512


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices, by one matrix product."""
    return np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0)


def fitted_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of clusters of similar size."""
    different = np.unique(sample, axis=0)
    order = np.random.default_rng(3).permutation(len(different))
    centroids = different[order[:lists]].copy()
    penalty = np.zeros(len(centroids))
    for _ in range(FIT_ROUNDS):
        nearest, distance = np.empty(len(sample), np.int64), np.empty(len(sample))
        for at in range(0, len(sample), BLOCK):
            squares = _squares(sample[at:at + BLOCK], centroids)
            nearest[at:at + BLOCK] = (squares + penalty).argmin(axis=1)
            distance[at:at + BLOCK] = squares.min(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        # Each round in which a cluster has twice the usual size moves it farther away.
        penalty += 0.01 * distance.mean() * np.log2((sizes + 1) / (sizes.mean() + 1)).clip(-2, 2)
    return centroids


class CentroidGraph:
    """Centroids linked to their neighbours and to a few others."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.float32)
        self.squares = (self.centroids ** 2).sum(axis=1)
        n, random = len(centroids), np.random.default_rng(4)
        near = [np.argsort(_squares(centroids[at:at + BLOCK], centroids), axis=1, kind="stable")[:, :LINKS + 1]
                for at in range(0, n, BLOCK)]
        # The ring makes sure that every centroid can be reached.
        ring = (np.arange(n)[:, None] + 1) % n
        self.links = np.hstack((*[np.vstack(near)], ring, random.integers(0, n, (n, FAR_LINKS))))
        self.entries = np.unique(random.integers(0, n, 8))
        # The usual distance between neighbours; nearer ones are not told apart by ratio.
        self.spacing = float(np.sqrt(np.median(_squares(centroids[:BLOCK], centroids[self.links[:BLOCK, -1]])))) / 2

    def within(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids at most ``ratio`` times as far as the nearest; others are infinite.

        Starts from fixed entry points and follows the links of every centroid that
        is near enough, compared with the nearest one found so far.
        """
        n, squares = len(self.centroids), (vectors ** 2).sum(axis=1)
        found = np.full((len(vectors), n), np.inf, np.float32)
        followed = np.zeros((len(vectors), n), bool)
        row, node = (x.ravel() for x in np.meshgrid(np.arange(len(vectors)), self.entries, indexing="ij"))
        while len(row):
            products = np.einsum("ij,ij->i", vectors[row], self.centroids[node])
            found[row, node] = np.sqrt(np.maximum(squares[row] + self.squares[node] - 2 * products, 0))
            nearest = np.maximum(found.min(axis=1), self.spacing)[:, None]
            row, node = np.nonzero((found <= FOLLOW * nearest) & ~followed)
            followed[row, node] = True
            linked = np.zeros_like(followed)
            linked[np.repeat(row, self.links.shape[1]), self.links[node].ravel()] = True
            row, node = np.nonzero(linked & np.isinf(found))
        return np.where(found <= ratio * nearest, found, np.inf)


def _listed(rows: DataFrame, graph: CentroidGraph, ratio: float, most: int | None) -> DataFrame:
    """Each row once for every list near it, the ``most`` nearest if given."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, BLOCK):
            distances = graph.within(matrix(batch["embedding"]).astype(np.float32), ratio)
            near = np.isfinite(distances)
            if most and most < distances.shape[1]:
                near &= distances <= np.partition(distances, most - 1, axis=1)[:, most - 1, None]
            row, number = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), *batch.take(pa.array(row)).columns],
                                             names=["list", *batch.schema.names])

    kept = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(lists, f"list int, {kept}")


def exact_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, the same for equal vectors wherever they stand."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T.astype(np.float64), b.T.astype(np.float64)):
        total += (x[:, None] - y) ** 2
    return np.sqrt(total)


def _compared(queries: pa.Table, members: pa.Table) -> pa.Table:
    """The nearest members of one part of a list for one part of its queries."""
    ids, vectors = numbers(queries["vec_id"]), matrix(queries["embedding"])
    best = FirstEntries(len(ids), NEIGHBOURS, np.float64)
    for batch in pieces(iter(members.combine_chunks().to_batches()), BLOCK):
        others = numbers(batch["vec_id"])
        best.add(exact_distances(vectors, matrix(batch["embedding"])), others, ids[:, None] != others)
    return pa.table({"query_id": ids[best.ranking], "vec_id": best.id, "score": best.key})


def nearest_vectors(rows: DataFrame, is_query: Column) -> DataFrame:
    """The nearest other rows of those for which ``is_query`` holds.

    ``rows`` has vec_id and embedding. Returns query_id, rank, vec_id and score, the
    Euclidean distance of the original vectors; ties go to the smaller vec_id.
    """
    usable = saved(usable_vectors(rows).filter(~is_zero(F.col("embedding"))).dropDuplicates(["vec_id"]), "vectors")
    count = usable.count()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(hashed_sample(usable, "vec_id", "embedding", SAMPLE).select("embedding").toArrow()["embedding"])
    lists = min(max(1, count // LIST_ROWS), MOST_LISTS)
    graph = CentroidGraph(fitted_centroids(sample.astype(np.float64), lists))

    members = saved(_listed(usable, graph, COPY, COPIES), "lists")
    queries = saved(_listed(usable.filter(is_query), graph, READ, None), "queries")
    # How many parts the members and the queries of each list are cut into.
    sizes = members.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).join(
        queries.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("query_parts")), "list")
    sizes = F.broadcast(saved(sizes, "sizes"))
    own, every = F.pmod(F.xxhash64("vec_id"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1))
    members = members.join(sizes, "list").select("list", "vec_id", "embedding", own.cast("int").alias("part"),
                                                 every.alias("query_part"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("query_parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    queries = queries.join(sizes, "list").select("list", "vec_id", "embedding", every.alias("part"),
                                                 own.cast("int").alias("query_part"))

    key = ["list", "part", "query_part"]
    found = queries.groupBy(*key).cogroup(members.groupBy(*key)).applyInArrow(
        _compared, "query_id long, vec_id long, score double")
    # A vector can be found in several lists.
    return top_per_group(found.distinct(), ["query_id"], ["score", "vec_id"], NEIGHBOURS).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The nearest embeddings of those whose id is divisible by 100."""
    return nearest_vectors(read_table(spark, table_dir, "embeddings"), F.col("vec_id") % 100 == 0)
