"""Exact k-means over integer vectors, with most distances only bounded.

Each vector is stored once more in rotated form: its coordinates along the few
directions in which vectors differ most, and the length of what remains. The
distance of the leading coordinates, together with the difference of the
remaining lengths, can't exceed the true distance. So a centroid whose bound is
above the best distance found needs no exact comparison. All others get one in
integers, and every result is that of plain k-means.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.tables import read_table

CLUSTERS, ROUNDS, DIMENSIONS, SEED = 40, 5, 64, 2
#: Components are counted in steps of 1 / STEPS_PER_UNIT.
STEPS_PER_UNIT = 256
#: Integers from here on could overflow a 64-bit distance.
TOO_LARGE = 1 << 26
LEADING = 12
#: Vectors that the directions are taken from, about. Directions affect speed, never results.
ROTATION_VECTORS = 10_000
#: Vectors compared at once.
ROWS_TOGETHER = 4_096


def whole_components(vectors: pd.Series, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """(which vectors take part, their components as integers, one row each)."""
    fits = np.array([v is not None and len(v) == dimensions for v in vectors], dtype=bool)
    chosen = [np.asarray(v, dtype=np.float64) for v, ok in zip(vectors, fits) if ok]
    with np.errstate(over="ignore"):
        found = np.floor(np.array(chosen).reshape(-1, dimensions) * STEPS_PER_UNIT)
    good = (np.abs(found) < TOO_LARGE).all(axis=1)
    fits[fits] = good
    return fits, found[good].astype(np.int32)


class Rotation:
    """The directions in which a sample of vectors differs most, around its mean."""

    def __init__(self, sample: np.ndarray, leading: int = LEADING):
        self.mean = sample.mean(axis=0)
        _, directions = np.linalg.eigh(np.cov(sample.T.astype(np.float64), bias=True).reshape([sample.shape[1]] * 2))
        self.directions = directions[:, ::-1][:, :leading]

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        """Leading coordinates, then the length of the rest."""
        centred = vectors - self.mean
        leading = centred @ self.directions
        rest = (centred**2).sum(axis=1) - (leading**2).sum(axis=1)
        return np.column_stack([leading, np.sqrt(np.maximum(0, rest))])


def nearest(vectors: np.ndarray, turned: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid, its squared distance, and how many exact distances that took.

    Of equally near centroids the first counts.
    """
    target = rotation.turned(centroids)
    lengths, target_lengths = (turned**2).sum(axis=1), (target**2).sum(axis=1)
    bound = lengths[:, None] + target_lengths - 2 * turned @ target.T
    # Rotated coordinates are rounded, so bounds are lowered by more than that can amount to.
    bound -= 1 + 1e-5 * (lengths[:, None] + target_lengths)
    vectors = vectors.astype(np.int64)
    centroids = centroids.astype(np.int64)
    label = bound.argmin(axis=1)
    best = ((vectors - centroids[label]) ** 2).sum(axis=1)
    compared = len(vectors)
    for k, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, k] <= best) & (label != k))
        exact = ((vectors[left] - centroid) ** 2).sum(axis=1)
        compared += len(left)
        closer = (exact < best[left]) | ((exact == best[left]) & (k < label[left]))
        label[left[closer]], best[left[closer]] = k, exact[closer]
    return label, best, compared


def _matrix(values: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=kind).reshape(len(values), -1)


def _assigned(wholes: pd.Series, turned: pd.Series, centroids: np.ndarray, rotation: Rotation) -> Iterator[tuple]:
    """(vectors, labels, distances) of a few thousand vectors at a time."""
    for a in range(0, len(wholes), ROWS_TOGETHER):
        vectors = _matrix(wholes[a : a + ROWS_TOGETHER], "<i4")
        label, distance, _ = nearest(vectors, _matrix(turned[a : a + ROWS_TOGETHER], "<f4"), centroids, rotation)
        yield vectors, label, distance


def _moved(table: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Every centroid at the floored mean of the vectors nearest to it; one without vectors stays."""
    dimensions = centroids.shape[1]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centroids), dimensions + 1), dtype=np.int64)
        for batch in batches:
            for vectors, label, _ in _assigned(batch["whole"], batch["turned"], centroids, rotation):
                order = np.argsort(label, kind="stable")
                present, starts = np.unique(label[order], return_index=True)
                total[present, :-1] += np.add.reduceat(vectors[order].astype(np.int64), starts, axis=0)
                total[present, -1] += np.bincount(label)[present]
        used = np.flatnonzero(total[:, -1])
        yield pd.DataFrame({"cluster": used, "sums": list(total[used])})

    parts = table.select("whole", "turned").mapInPandas(sums, "cluster int, sums array<long>")
    # Decimals, because sums over all tasks may need more than 64 bits.
    add = [F.sum(F.col("sums")[k].cast("decimal(20, 0)")).alias(f"s{k}") for k in range(dimensions + 1)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(*add).collect():
        *total, count = [int(v) for v in row[1:]]
        moved[row["cluster"]] = [t // count for t in total]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster vectors of ``dimensions`` components around ``clusters`` centroids.

    Centroids start at the vectors whose id, written after the seed, has the
    smallest SHA-256. Returns vec_id, cluster, distance (squared, in integer
    steps), cluster_inertia, inertia and centroid_sha256 for each vector.

    Left out are vectors that are null, of another length, or hold a null, a
    non-finite number or one beyond about 262,000 either way, whose distances
    need more than 64 bits. Repeated ids are separate vectors. With fewer
    vectors than ``clusters`` there are as many clusters as vectors.
    """
    source = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("vector"))

    def whole(values: pd.Series) -> pd.Series:
        fits, found = whole_components(values, dimensions)
        out = pd.Series([None] * len(values), dtype=object)
        out[fits] = [row.tobytes() for row in found]
        return out

    total = source.count()
    some = source if total <= ROTATION_VECTORS else source.filter(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < ROTATION_VECTORS)
    integers = F.pandas_udf(whole, "binary")("vector")
    sample = [bytes(r["whole"]) for r in some.select(integers.alias("whole")).filter("whole is not null").collect()]
    rotation = Rotation(_matrix(pd.Series(sample), "<i4") if sample else np.zeros((1, dimensions)))

    turned = F.pandas_udf(
        lambda w: pd.Series([r.tobytes() for r in rotation.turned(_matrix(w, "<i4")).astype("<f4")], dtype=object) if len(w) else w,
        "binary",
    )
    # Written in between, so that each vector is converted once.
    table = stored(source.select("vec_id", integers.alias("whole")).filter("whole is not null").withColumn("turned", turned("whole")), "vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = table.select("whole", order.alias("order")).orderBy(F.col("order").asc_nulls_last(), "whole").limit(clusters).collect()
    if not first:
        centroids = np.zeros((1, dimensions), dtype=np.int64)
    else:
        centroids = _matrix(pd.Series([bytes(r["whole"]) for r in first]), "<i4").astype(np.int64)
        for _ in range(rounds):
            centroids = _moved(table, centroids, rotation)

    def place(wholes: pd.Series, coordinates: pd.Series) -> pd.DataFrame:
        found = [(label, distance) for _, label, distance in _assigned(wholes, coordinates, centroids, rotation)]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], []]
        return pd.DataFrame({"cluster": columns[0], "distance": columns[1]})

    placed = table.select("vec_id", F.pandas_udf(place, "cluster int, distance long")("whole", "turned").alias("at"))
    placed = stored(placed.select("vec_id", "at.cluster", "at.distance"), "placed-vectors")
    names = [(k, sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for k, c in enumerate(centroids)]
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each cluster.
    known = inertia.join(placed.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
    known = known.crossJoin(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    return placed.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the whole table ``embeddings``."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
