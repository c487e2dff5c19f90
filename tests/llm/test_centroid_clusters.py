from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from meterline.llm import centroid_clusters as K

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string, whole int"


def brute(rows, clusters, rounds, dimensions):
    """k-means by its definition, in Python's integers."""
    ints = [
        (i, [int(np.floor(256 * float(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)
    ]
    ints.sort(key=lambda r: sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in ints[:clusters]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda: [min((squared(v, c), k) for k, c in enumerate(centroids)) for _, v in ints]
    for _ in range(rounds):
        members = {}
        for (_, v), (_, k) in zip(ints, place()):
            members.setdefault(k, []).append(v)
        for k, group in members.items():
            centroids[k] = [sum(c) // len(group) for c in zip(*group)]
    placed = place()
    of = lambda k: sum(d for d, c in placed if c == k)
    name = lambda k: sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return {i: (k, d, of(k), sum(d for d, _ in placed), name(k)) for (i, _), (d, k) in zip(ints, placed)}


def rows_of(rng, n, dimensions):
    """Made-up vectors around a few centres, with ties, repeats and unusable ones."""
    centres = rng.normal(size=(6, dimensions))
    found = [(k, (centres[k % 6] + rng.normal(scale=0.3, size=dimensions)).astype("f4").tolist()) for k in range(n)]
    found += [(n + k, found[k][1]) for k in range(min(n, 30))]
    bad = [None, [], [1.0] * (dimensions - 1), [None] + [0.5] * (dimensions - 1), [float("inf")] * dimensions]
    return found + [(2 * n + k, v) for k, v in enumerate(bad)] + [(3 * n, [float("nan")] * dimensions)]


@pytest.mark.parametrize("n,clusters,dimensions", [(400, 40, 64), (60, 5, 3), (8, 40, 64)])
def test_equals_plain_k_means(spark, n, clusters, dimensions):
    rows = rows_of(np.random.default_rng(n), n, dimensions)
    frame = spark.createDataFrame([(i, v, 1, "d", 2) for i, v in rows], SCHEMA).repartition(5)
    got = K.cluster_vectors(frame, clusters=clusters, dimensions=dimensions).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute(rows, clusters, 5, dimensions)


def test_bounds_spare_most_exact_distances():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 64))
    vectors = np.floor(256 * (np.repeat(centres, 50, axis=0) + rng.normal(scale=0.1, size=(2000, 64)))).astype(np.int32)
    centroids = np.floor(256 * centres).astype(np.int64)
    rotation = K.Rotation(vectors)
    label, distance, compared = K.nearest(vectors, rotation.turned(vectors).astype("f4"), centroids, rotation)
    exact = ((vectors[:, None].astype(np.int64) - centroids) ** 2).sum(axis=2)
    assert (label == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < 0.2 * exact.size


def test_large_components_stay_exact_or_are_left_out(spark):
    rows = [(1, [200_000.0, -200_000.0]), (2, [-200_000.0, 200_000.0]), (3, [3e38, 0.0]), (4, [0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r.distance for r in K.cluster_vectors(frame, clusters=1, rounds=0, dimensions=2).collect()}
    start = min((1, 2, 4), key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    at = {i: [int(256 * x) for x in v] for i, v in rows if i != 3}
    assert got == {i: sum((a - b) ** 2 for a, b in zip(v, at[start])) for i, v in at.items()}


def test_tables_without_vectors(spark):
    assert K.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert K.cluster_vectors(spark.createDataFrame([(1, None, 1, "", 1)], SCHEMA)).count() == 0
