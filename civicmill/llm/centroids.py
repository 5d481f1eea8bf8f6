"""K-means clustering of embeddings in exact integer arithmetic, using bisector tests to find the nearest centroid.

A point x is closer to centroid b than to a if it lies on b's side of their bisector: 2 * dot(b - a, x) > |b|^2 - |a|^2.
With these normals and thresholds computed for all pairs, k - 1 sign tests find the nearest of k centroids, and only
the distance to that centroid is computed. There is no rounding error, so results do not depend on row order or
partitioning.

The pipeline is :func:`quantize`, :func:`fit_centroids`, then :func:`assign_clusters`.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.llm.rows import unwrap_row, wrap_row
from civicmill.sources.scratch import materialize

SCALE = 1024
# Per-task cache limit for normal vector components. Normals beyond the limit are recomputed for each batch.
MAX_CACHED_NORMAL_COMPONENTS = 1 << 24

_INT64_LIMIT = 1 << 63
_PARTIAL_SUMS_SCHEMA = pa.schema(
    {
        "cluster": pa.int32(),
        "axis": pa.int32(),
        "total": pa.decimal128(38),
        "points": pa.int64(),
    }
)
_NEAREST_CENTROID_TYPE = pa.struct({"cluster": pa.int32(), "distance": pa.int64()})


def quantize(
    vectors: DataFrame,
    dimensions: int,
    scale: int = SCALE,
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the valid rows with a ``point`` column that quantizes each component x to floor(``scale`` * x).

    A row is dropped if its vector is null, does not have ``dimensions`` components, or has a component that is null,
    non-finite, or overflows a 64-bit integer after scaling.
    """
    scaled = F.transform(vector_col, lambda component: component.cast("double") * scale)
    is_valid = (F.size(vector_col) == dimensions) & F.forall(
        scaled, lambda value: F.abs(value) < float(_INT64_LIMIT)
    )
    return vectors.filter(is_valid).withColumn(
        "point", F.transform(scaled, lambda value: F.floor(value))
    )


def fit_centroids(
    points: DataFrame,
    k: int,
    max_iterations: int,
    seed: int = 0,
    id_col: str = "vec_id",
) -> np.ndarray:
    """Run up to ``max_iterations`` of Lloyd's algorithm over all ``points`` and return the centroids, one per row.

    The initial centroids are the ``k`` points with the smallest SHA-256 of ``<seed>:<id>``; null ids sort last, and
    ties are broken by point. With fewer than ``k`` points there is one centroid per point, so empty input yields none.
    Each iteration moves a centroid to the floor of its cluster's mean; empty clusters keep their centroid.
    Duplicate rows are all counted.

    Each task computes partial sums, so an iteration shuffles only a few rows per task regardless of cluster skew.
    Only the ``k`` centroids are collected to the driver and sent to the tasks.
    """
    if k < 1:
        raise ValueError("there must be at least one centroid")
    materialized = materialize(points.select(F.col(id_col).alias("id"), "point"))
    sampling_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    initial_rows = (
        materialized.orderBy(sampling_key.asc_nulls_last(), "point").limit(k).collect()
    )
    centroids = np.array([row.point for row in initial_rows], np.int64)
    for _ in range(max_iterations if initial_rows else 0):
        centroids, previous = (
            _compute_cluster_means(materialized.select("point"), centroids),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    return centroids


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster``, the index of each point's nearest centroid, and the squared ``distance`` to that centroid.

    Ties go to the lowest index. A distance that overflows a 64-bit integer is null, but the cluster assignment
    is still exact. No shuffle is needed, and empty input yields empty output.
    """

    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bisectors = CentroidBisectors(centroids)
        for batch in batches:
            matrix = bisectors.points(batch)
            labels = bisectors.winners(matrix)
            distances = ((matrix - centroids[labels]) ** 2).sum(axis=1)
            overflow_mask = distances > _INT64_LIMIT - 1
            distances = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            yield pa.StructArray.from_arrays(
                [labels.astype(np.int32), distances], fields=_NEAREST_CENTROID_TYPE
            )

    rows = wrap_row(
        points,
        nearest=F.arrow_udf(find_nearest, "struct<cluster: int, distance: bigint>")(
            "point"
        ),
    )
    return unwrap_row(rows.select("row", "nearest.*"), *_NEAREST_CENTROID_TYPE.names)


def summarize_clusters(assigned: DataFrame) -> DataFrame:
    """Return ``n_points`` and ``cluster_inertia`` (sum of ``distance``, null on overflow) per non-empty ``cluster``."""
    inertia = F.when(F.every(F.isnotnull("distance")), F.try_sum("distance"))
    return assigned.groupBy("cluster").agg(
        F.count("*").alias("n_points"), inertia.alias("cluster_inertia")
    )


class CentroidBisectors:
    """Bisectors between each centroid and all preceding ones. The cache is bounded to avoid quadratic memory use."""

    def __init__(
        self,
        centroids: np.ndarray,
        max_cached_components: int = MAX_CACHED_NORMAL_COMPONENTS,
    ) -> None:
        self._centroids = centroids
        self._kept_components = max_cached_components
        self._kept_bisectors = functools.cache(self._bisectors)

    def points(self, column: pa.Array) -> np.ndarray:
        """Convert a column of points to an integer matrix, using arbitrary precision if a product could overflow."""
        dimensions = self._centroids.shape[1]
        matrix = column.flatten().to_numpy().reshape(-1, dimensions)
        max_abs = max(np.abs(matrix).max(initial=0), np.abs(self._centroids).max())
        return (
            matrix
            if max_abs < math.isqrt(_INT64_LIMIT // (4 * dimensions))
            else matrix.astype(object)
        )

    def winners(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Centroids are tested in order; ties go to the lowest index."""
        labels = np.zeros(len(matrix), np.int64)
        for candidate in range(1, len(self._centroids)):
            use_cache = (
                math.comb(candidate + 1, 2) * matrix.shape[1] <= self._kept_components
            )
            normals, thresholds = (
                self._kept_bisectors if use_cache else self._bisectors
            )(candidate, matrix.dtype)
            labels[np.vecdot(matrix, normals[labels]) > thresholds[labels]] = candidate
        return labels

    def _bisectors(
        self, candidate: int, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        centroids = self._centroids[: candidate + 1].astype(dtype, copy=False)
        squared_norms = np.vecdot(centroids, centroids)
        return (
            2 * (centroids[-1] - centroids[:-1]),
            squared_norms[-1] - squared_norms[:-1],
        )


def _compute_cluster_means(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bisectors = CentroidBisectors(centroids)
        totals = np.zeros(centroids.shape, object)
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            matrix = bisectors.points(batch["point"])
            labels = bisectors.winners(matrix)
            counts += np.bincount(labels, minlength=len(centroids))
            for cluster in np.unique(labels):
                totals[cluster] += matrix[labels == cluster].sum(axis=0).astype(object)
        clusters, axes = np.nonzero(np.broadcast_to(counts[:, None], centroids.shape))
        yield pa.record_batch(
            [clusters, axes, totals[clusters, axes].tolist(), counts[clusters]],
            _PARTIAL_SUMS_SCHEMA,
        )

    partial_sums = points.mapInArrow(
        compute_partial_sums,
        "cluster int, axis int, total decimal(38, 0), points bigint",
    )
    means = centroids.copy()
    for cluster, axis, total, count in (
        partial_sums.groupBy("cluster", "axis").sum("total", "points").collect()
    ):
        means[cluster, axis] = int(total) // count
    return means
