import hashlib

import numpy as np
import pytest

from tessera.llm import centroid_clusters
from tessera.llm.centroid_clusters import Centroids, cluster_vectors, exact, first_search, search_again


def plain_clusters(rows, clusters, rounds, scale, dimensions, seed):
    """Full search in Python integers."""
    usable = [(i, [int(np.floor(np.float64(x) * scale)) for x in v]) for i, v in rows
              if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    by_hash = sorted(usable, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in by_hash[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in usable]

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, n) in zip(usable, nearest) if n == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(usable, assign())), centroids


@pytest.mark.parametrize("clusters", [1, 2, 7, 500])
def test_clusters_equal_a_full_search(spark, clusters):
    r = np.random.default_rng(5)
    # Made-up vectors: clouds, repeated vectors, ties, unusable rows and one far outlier.
    rows = [(i, (r.normal(size=4) + 3 * (i % 5)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(400 + i, [float(i % 2), 0.0, 0.0, 0.0]) for i in range(20)] + [(900, [1e12, 0.0, 0.0, -1e12])]
    rows += [(500, None), (501, []), (502, [1.0] * 3), (503, [1.0, None, 1.0, 1.0]), (504, [float("nan")] * 4),
             (505, [float("inf")] * 4)]
    table = spark.createDataFrame([(*x, 3) for x in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found, centroids = cluster_vectors(table, clusters, 4, 64, 4, seed=9)
    expected, expected_centroids = plain_clusters(rows, clusters, 4, 64, 4, 9)
    largest = 2 ** 63 - 1
    assert sorted(map(tuple, found.collect())) == [(i, k, min(d, largest)) for i, k, d in expected]
    assert centroids == expected_centroids


def test_remembered_centroids_spare_distances():
    r = np.random.default_rng(1)
    home = r.integers(-2000, 2000, size=(40, 16))
    vectors = home[r.integers(0, 40, 5000)] + r.integers(-60, 60, size=(5000, 16))
    start = Centroids(home + r.integers(-40, 40, size=home.shape), np.zeros(40))
    memory = first_search(vectors, start.values)
    moved = start.updated({k: c.tolist() for k, c in enumerate(home)})
    computed = search_again(vectors, exact(moved.values, 4000), memory, moved)
    assert (memory["nearest"] == first_search(vectors, moved.values)["nearest"]).all()
    assert computed < 3 * len(vectors)


def test_searches_in_one_cloud_equal_a_full_search():
    r = np.random.default_rng(3)
    vectors = r.normal(0, 8, size=(4000, 64)).astype(np.int64)
    centroids, memory = Centroids(vectors[:16].copy(), np.zeros(16)), first_search(vectors, vectors[:16])
    for _ in range(3):
        centroids = centroids.updated({k: vectors[memory["nearest"] == k].mean(axis=0).astype(int).tolist() for k in range(16)})
        search_again(vectors, centroids.values, memory, centroids)
        full = first_search(vectors, centroids.values)
        assert (memory["nearest"] == full["nearest"]).all()


def test_tables_without_usable_vectors_and_ids(spark):
    schema = "vec_id long, embedding array<float>"
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None)], schema))
    assert found.collect() == [] and centroids == []
    table = spark.createDataFrame([(None, [1.0]), (None, [1.0]), (3, [5.0])], schema)
    found, centroids = cluster_vectors(table, 2, 1, 64, 1)
    assert sorted((r.distance, r.vec_id is None) for r in found.collect())[-1][0] == 0 and centroids == [[320], [64]]


def test_inertia_and_digest_of_the_query(spark, tiny):
    rows = centroid_clusters.embedding_clusters(spark, tiny).collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for cluster in {r.cluster for r in rows}:
        own = [r for r in rows if r.cluster == cluster]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}
        assert len({r.centroid_sha256 for r in own}) == 1
