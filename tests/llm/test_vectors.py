"""Vector operators against brute-force versions, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.llm import centroid_clusters, hard_negatives, nearest_vectors
from reelspark.llm.vectors import FirstEntries

SCHEMA = "vec_id long, embedding array<float>, label int, list int, score string"
DIMENSIONS = 64


@pytest.fixture(scope="module")
def made():
    """700 vectors around a few directions, a third of them copies of one."""
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, DIMENSIONS))
    vectors = centres[random.integers(0, 6, 700)] + 0.7 * random.normal(size=(700, DIMENSIONS))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return np.arange(700) * 5 - 500, vectors.astype(np.float32), random.integers(0, 4, 700)


@pytest.fixture(scope="module")
def rows(spark, made):
    ids, vectors, labels = made
    good = [(int(i), v.tolist(), int(n), 7, "clash") for i, v, n in zip(ids, vectors, labels)]
    some = vectors[1].tolist()
    odd = [(9001, None, 1, 0, None), (9002, [], 1, 0, None), (9003, some[:5], 1, 0, None), (None, some, 1, 0, None),
           (9100, [None, *some[1:]], 1, 0, None), (9200, [float("nan"), *some[1:]], 1, 0, None),
           (9300, [float("inf"), *some[1:]], 1, 0, None)]
    return spark.createDataFrame(good + odd, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_products_of_large_numbers():
    random = np.random.default_rng(2)
    for size, columns in ((3, 7), (2 ** 20, 64), (2 ** 24, 200)):
        a, b = (random.integers(-size, size, (9, columns)) for _ in range(2))
        expected = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
        assert hard_negatives.exact_products(a, b).tolist() == expected


def test_first_entries_break_ties_by_id():
    random = np.random.default_rng(3)
    keys, allowed, ids = random.integers(0, 4, (5, 90)), random.random((5, 90)) < 0.6, random.permutation(90)
    best = FirstEntries(5, 7, np.int64)
    for at in range(0, 90, 11):
        best.add(keys[:, at:at + 11], ids[at:at + 11], allowed[:, at:at + 11])
    expected = [(r, *e) for r in range(5) for e in sorted(
        (int(k), int(i)) for k, i, ok in zip(keys[r], ids, allowed[r]) if ok)[:7]]
    assert list(zip(best.ranking, best.key, best.id)) == expected


def test_hard_negatives(spark, rows, made, empty, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)  # several pages
    ids, vectors, labels = made
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    expected = set()
    for a in np.flatnonzero(ids % 500 == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fits[:10], 1)}
    # A row without a label takes no part; a repeated row counts once.
    changed = rows.union(rows.filter("vec_id = 0")).union(
        rows.filter("vec_id = 5").withColumns({"vec_id": F.lit(500000), "label": F.lit(None)}))
    found = hard_negatives.hard_negatives(changed, F.col("vec_id") % 500 == 0)
    assert {tuple(r) for r in found.collect()} == expected and expected
    assert found.count() == len(expected)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0


def clustered(ids: np.ndarray, vectors: np.ndarray, clusters: int, rounds: int) -> dict:
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = whole[start]
    for _ in range(rounds + 1):
        distances = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        nearest, used = distances.argmin(axis=1), centroids.copy()
        for c in np.unique(nearest):
            centroids[c] = whole[nearest == c].sum(axis=0) // (nearest == c).sum()
    own = distances.min(axis=1)
    of_cluster = np.bincount(nearest, own, clusters)
    return {int(i): (c, d, of_cluster[c], own.sum(), hashlib.sha256(",".join(map(str, used[c])).encode()).hexdigest())
            for i, c, d in zip(ids, nearest, own)}


def test_centroid_clusters(rows, made, empty):
    ids, vectors, _ = made
    found = {r[0]: tuple(r)[1:] for r in centroid_clusters.centroid_clusters(rows).collect()}
    assert found == clustered(ids, vectors, 16, 3)
    few = rows.filter("vec_id in (-500, 0, 5)")
    assert {r["distance"] for r in centroid_clusters.centroid_clusters(few).collect()} == {0}
    assert centroid_clusters.centroid_clusters(empty).count() == 0


def test_pivots_save_distances():
    """Around far centres most centroids are ruled out without measuring them."""
    random = np.random.default_rng(4)
    centres = random.integers(-1000, 1000, (16, DIMENSIONS))
    vectors = centres[random.integers(0, 16, 2000)] + random.integers(-20, 20, (2000, DIMENSIONS))
    to_pivots = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    cluster, distance, computed = centroid_clusters.nearest_centroids(vectors, to_pivots, centres, centres)
    assert (distance == to_pivots.min(axis=1)).all() and (cluster == to_pivots.argmin(axis=1)).all()
    assert computed < 2 * len(vectors)


def nearest(ids: np.ndarray, vectors: np.ndarray, query: int) -> list[tuple]:
    distances = np.sqrt(((vectors.astype(float) - vectors[ids == query].astype(float)) ** 2).sum(axis=1))
    return sorted((d, int(i)) for d, i in zip(distances, ids) if i != query)[:10]


def test_nearest_vectors(rows, made, empty, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_ROWS", 25)
    monkeypatch.setattr(nearest_vectors, "PART", 60)  # the copies' list has several parts
    ids, vectors, _ = made
    zero = rows.filter("vec_id = 0").withColumns({
        "vec_id": F.lit(9900), "embedding": F.transform("embedding", lambda x: F.lit(0.0).cast("float"))})
    found = nearest_vectors.nearest_vectors(rows.union(rows.filter("vec_id = 0")).union(zero), F.col("vec_id") % 100 == 0)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(by_query[r["query_id"]])
    assert set(by_query) == {i for i in ids.tolist() if i % 100 == 0}
    right = 0
    for query, entries in by_query.items():
        expected = nearest(ids, vectors, query)
        assert entries == sorted(entries) and len(entries) == 10
        right += len({i for _, i in expected} & {i for _, i in entries})
    assert right / len(by_query) / 10 >= 0.9
    assert nearest_vectors.nearest_vectors(rows.filter("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest_vectors.nearest_vectors(empty, F.lit(True)).count() == 0


def test_recall_on_the_table(spark, sf001):
    """At least 0.9 of the true neighbours are found, with short lists."""
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"])
    found = nearest_vectors.embedding_neighbours(spark, sf001).toPandas().groupby("query_id")["vec_id"].apply(set)
    hits = [len({i for _, i in nearest(ids, vectors, q)} & found[q]) for q in found.index]
    assert len(found) == (ids % 100 == 0).sum() and np.mean(hits) >= 9
