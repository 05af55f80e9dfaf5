"""Dense vector utilities for validation, sampling and spherical k-means clustering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

_PRODUCTS_PER_BATCH = 1 << 21
_KMEANS_ITERATIONS = 10


def is_valid_vector(vector_col: str) -> Column:
    """Return a predicate that is false for null, empty or zero vectors and those with null or non-finite elements."""
    all_finite = f"forall({vector_col}, x -> abs(x) < double('inf'))"
    return expr(f"coalesce({all_finite} AND exists({vector_col}, x -> x != 0), false)")


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `width` columns."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return (
        matrix / np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1)[:, None]
    )


def top_k_by_inner_product(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """For each query, return the indices of the top `k` candidates by descending inner product."""
    k = min(k, len(candidates))
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(candidates))
    indices = np.empty((len(queries), k), np.int32)
    for start in range(0, len(queries), batch_size):
        neg_scores = -queries[start : start + batch_size] @ candidates.T
        top_k = (
            np.argpartition(neg_scores, k - 1)[:, :k]
            if k > 1
            else neg_scores.argmin(axis=1, keepdims=True)
        )
        indices[start : start + batch_size] = np.take_along_axis(
            top_k, np.take_along_axis(neg_scores, top_k, 1).argsort(), 1
        )
    return indices


def spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to `num_clusters` unit centroids to unit `points`. The first points are the seeds, so shuffle the input."""
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = top_k_by_inner_product(points, centroids, 1)[:, 0]
        order = np.argsort(assignments, kind="stable")
        clusters = np.split(order, np.flatnonzero(np.diff(assignments[order])) + 1)
        centroids = l2_normalize(
            np.array([points[cluster].sum(axis=0) for cluster in clusters])
        )
    return centroids


def sample_matrix(
    vectors_df: DataFrame, total_rows: int, sample_size: int, width: int
) -> np.ndarray:
    """Collect up to `sample_size` of the `total_rows` rows (unique `key`, `embedding`) as a matrix, in hash order."""
    hash_bucket = pmod(xxhash64("key"), lit(max(1, total_rows)))
    sample_df = (
        vectors_df.filter(hash_bucket < 2 * sample_size + 100)
        .orderBy(hash_bucket, "key")
        .limit(sample_size)
    )
    return to_padded_matrix(sample_df.select("embedding").toArrow()["embedding"], width)
