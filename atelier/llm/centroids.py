"""Clustering around centroids, with far centroids ruled out by simplex projection.

A few pivot vectors span a simplex. The distances of a vector to the pivots fix its
place over that simplex: coordinates within it and a height above it. Two vectors
are at least as far apart as their places with both heights on one side, and at most
as far as with the heights on opposite sides. In each round, only centroids whose
lower bound doesn't exceed the smallest upper bound are compared in whole numbers.

Bounds are tight for vectors close to the simplex, so the centroids are its pivots.
They move less and less: places are computed anew after 1, 3, 7, ... rounds and kept
in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.whole_vectors import as_long, for_distances, group_means, group_sums, lists_of, long_sum, rows_of, wide_rows
from atelier.operators.ranking import materialize

#: A pivot has to rise over the simplex of those before it by this share of its distance to the first.
MIN_HEIGHT = 0.2
#: Part of the squared sizes by which bounds are widened, above any rounding error of places kept as floats.
SLACK = 1e-5


class Simplex:
    """Pivots and, for each but the first, its coordinates in the simplex of those before it."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, self.base = pivots[:1].astype(float), np.zeros((0, 0))
        for pivot in pivots[1:].astype(float):
            place = self.places(pivot[None])[0]
            if place[-1] > MIN_HEIGHT * np.linalg.norm(place):
                self.base = np.block([[self.base, np.zeros((len(self.base), 1))], [place[None]]])
                self.pivots = np.vstack((self.pivots, pivot))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector in the simplex and, last, its height, from its distances to the pivots."""
        near, pivots = vectors.astype(float) - self.pivots[0], self.pivots - self.pivots[0]
        size, pivot_size = (near**2).sum(axis=1), (pivots**2).sum(axis=1)
        distance = size[:, None] + pivot_size - 2 * near @ pivots.T
        right = (size[:, None] + pivot_size[1:] - distance[:, 1:]) / 2
        inside = np.linalg.solve(self.base, right.T).T if len(self.base) else right
        height = np.sqrt(np.maximum(size - (inside**2).sum(axis=1), 0))
        return np.column_stack((inside, height))


def may_be_nearest(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector (row) and centroid (column), whether the bounds let the centroid be the nearest."""
    size = (places**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    across = size - 2 * places[:, :-1] @ centres[:, :-1].T
    heights = 2 * places[:, -1:] * centres[:, -1]
    slack = SLACK * size
    return across - heights - slack <= (across + heights + slack).min(axis=1, keepdims=True)


def nearest(vectors: np.ndarray, places: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the exact squared distance to it; ties go to the smaller number."""
    asked = may_be_nearest(places, simplex.places(centroids))
    vectors, centroids = for_distances(vectors, centroids)
    which, best = np.full(len(vectors), -1), np.zeros(len(vectors), dtype=object if vectors.dtype == object else np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(asked[:, number])
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = (which[rows] < 0) | (distance < best[rows])
        which[rows[closer]], best[rows[closer]] = number, distance[closer]
    return which, best


def cluster_vectors(vectors: DataFrame, width: int, clusters: int = 8, rounds: int = 10, seed: int = 3, max_pivots: int = 24) -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of moving centroids to the means of their vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); other columns are
    ignored, and so are rows whose vector is null or has another width. The
    first centroids are the rows whose ids hash lowest with the seed, in the
    order of their hashes. Means are rounded down; a centroid without vectors
    stays. Ties go to the centroid with the smaller number. Repeated rows count
    as often as they come, also as first centroids.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (checksum of the centroid's numbers). Sums that a long
    can't hold are given as the largest long.
    """
    vectors = vectors.where(F.size("vector") == width).select("vec_id", "vector")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(lot.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = pivots = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = simplex.places(rows_of(batch.column("vector"), width)).astype(np.float32)
            yield batch.append_column("place", lists_of(pa.array(places.ravel()), places.shape[1]))

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = rows_of(batch.column("vector"), width)
        places = rows_of(batch.column("place"), len(simplex.pivots)).astype(float)
        return own, *nearest(own, places, centroids, simplex)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            own, which, _ = assign(batch)
            found, sums, counts = group_sums(own, which)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts), wide_rows(sums)], ["cluster", "n", "sums"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, which, distance = assign(batch)
            columns = [batch.column("vec_id"), pa.array(which.astype(np.int32)), as_long(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    placed = vectors
    for number in range(rounds + 1):
        if number & (number + 1) == 0 and len(centroids):
            pivots = np.vstack((centroids, pivots))[:max_pivots]
            simplex = Simplex(pivots)
            placed = placed.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<long>, place array<float>")
            placed = materialize(placed)
        if number < rounds:
            partial = placed.mapInArrow(add_up, "cluster int, n long, sums array<decimal(38,0)>")
            centroids = centroids.copy()
            for (cluster,), mean in group_means(partial, ["cluster"]).items():
                centroids[cluster] = mean
    found = materialize(placed.mapInArrow(describe, "vec_id long, cluster int, distance long"))

    inertia = found.groupBy("cluster").agg(long_sum("distance").alias("cluster_inertia"))
    texts = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    texts = found.sparkSession.createDataFrame(texts, "cluster int, centroid string")
    per_cluster = inertia.join(texts, "cluster").select("cluster", "cluster_inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
    total = F.lit(found.agg(long_sum("distance")).first()[0]).cast("long").alias("inertia")
    # One row per cluster: small whatever the number of vectors.
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total, "centroid_sha256"
    )
