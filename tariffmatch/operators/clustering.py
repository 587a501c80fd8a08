"""k-means on L2-normalized embeddings. Input DataFrames must have an ``id`` and a valid ``embedding``.

Initialization uses k-means|| (Bahmani et al., 2012): a few full passes oversample candidate centres, which are
weighted by cluster size and reduced to the requested number. Lloyd iterations then run on all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.operators.partial_sums import sum_over_rows
from tariffmatch.operators.search.matrices import (
    ordered_columns,
    to_arrow,
    unit_vectors,
)
from tariffmatch.runtime.sizing import BROADCAST_BYTES
from tariffmatch.schema import require_positive

INIT_PASSES = 3
# Rows sampled per requested cluster in each initialization pass.
OVERSAMPLING = 8
REDUCTION_RESTARTS = 8
REDUCTION_ITERATIONS = 10
INIT_TRIALS = 8
MAX_ITERATIONS = 100
# The clustering has converged when at most this fraction of rows would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
# Unit vectors within this squared distance are indistinguishable at the precision used to compare scores.
SAME_DIRECTION_TOLERANCE = 4e-9
MAX_MATRIX_ELEMENTS = 1 << 22


class Clustering(NamedTuple):
    members: DataFrame
    means: np.ndarray


def nearest_centres(
    points: np.ndarray, centres: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centres, nearest first."""
    half_sq_norms = (centres * centres).sum(axis=1) / 2
    chunks = np.array_split(
        points, math.ceil(len(points) * len(centres) / MAX_MATRIX_ELEMENTS)
    )
    return np.concatenate(
        [ordered_columns(chunk @ centres.T - half_sq_norms, count) for chunk in chunks]
    )


def nearest_centres_column(df: DataFrame, centres: np.ndarray, count: int) -> Column:
    """Return an expression that applies :func:`nearest_centres` to the ``embedding`` column of ``df``."""
    centres_bc = _broadcast_centres(df, centres)

    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_arrow(nearest_centres(unit_vectors(batch), centres_bc.value, count))
            for batch in batches
        )

    return F.arrow_udf(find_nearest, "array<bigint>")("embedding")


def max_centres(df: DataFrame, dimensions: int) -> int:
    """Return the number of centres that fit within the broadcast size limit."""
    return max(1, BROADCAST_BYTES.get(df.sparkSession) // (dimensions * 8))


def _broadcast_centres(df: DataFrame, centres: np.ndarray) -> Broadcast:
    if len(centres) > max_centres(df, centres.shape[1]):
        raise ValueError(f"{len(centres)} centres exceed {BROADCAST_BYTES.setting}")
    return df.sparkSession.sparkContext.broadcast(centres)


def _cluster_totals(
    points: np.ndarray, cluster_ids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return one row per cluster: the sum of its points, followed by their count."""
    order = np.argsort(cluster_ids, kind="stable")
    nonempty_ids, starts, sizes = np.unique(
        cluster_ids[order], return_index=True, return_counts=True
    )
    totals = np.zeros((num_clusters, points.shape[1] + 1))
    totals[nonempty_ids] = np.column_stack(
        [[group.sum(axis=0) for group in np.split(points[order], starts[1:])], sizes]
    )
    return totals


def _cluster_means(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the mean of each cluster. Empty clusters keep their previous centre."""
    sizes = totals[:, -1:]
    return np.where(sizes > 0, totals[:, :-1] / np.maximum(sizes, 1), centres)


def lloyd_pass(
    vectors: DataFrame, centres: np.ndarray, prev_centres: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Assign rows to ``centres``. Return the new means, sizes and number of rows reassigned since ``prev_centres``."""
    centres_bc = _broadcast_centres(vectors, centres)
    prev_bc = (
        None if prev_centres is None else _broadcast_centres(vectors, prev_centres)
    )

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = unit_vectors(batch["embedding"])
        cluster_ids = nearest_centres(points, centres_bc.value)[:, 0]
        num_reassigned = (
            len(points)
            if prev_bc is None
            else (cluster_ids != nearest_centres(points, prev_bc.value)[:, 0]).sum()
        )
        return np.append(
            _cluster_totals(points, cluster_ids, len(centres_bc.value)), num_reassigned
        )

    sums = sum_over_rows(
        vectors.select("embedding"), aggregate_batch, centres.size + len(centres) + 1
    )
    totals = sums[:-1].reshape(len(centres), -1)
    return _cluster_means(totals, centres), totals[:, -1], sums[-1]


def sample_by_distance(
    vectors: DataFrame, centres: np.ndarray | None, count: int, seed: int
) -> np.ndarray:
    """Sample up to ``count`` unit vectors, weighted by squared distance to the nearest of ``centres``.

    Sampling keys (Efraimidis and Spirakis, 2006) are hashed from row IDs, so the sample is independent of partitioning.
    """
    sampling_key = -F.log(
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 1) / 2**53
    )
    if centres is not None:
        vectors = _assign_clusters(vectors, centres, centres).filter(
            F.col("sq_distance") > SAME_DIRECTION_TOLERANCE
        )
        sampling_key = sampling_key / F.col("sq_distance")
    sample = (
        vectors.orderBy(sampling_key, "id").limit(count).select("embedding").toArrow()
    )
    return (
        unit_vectors(sample["embedding"].combine_chunks())
        if len(sample)
        else centres[:0]
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted greedy k-means++ (Arthur and Vassilvitskii, 2007) and Lloyd iterations. Return (cost, centres)."""
    rng = np.random.default_rng(seed)
    sq_norms = (points * points).sum(axis=1)

    def sq_distances_to(indices: np.ndarray) -> np.ndarray:
        return sq_norms[indices, None] + sq_norms - 2 * points[indices] @ points.T

    selected = rng.choice(len(points), 1, p=weights / weights.sum())
    (sq_distances,) = sq_distances_to(selected)
    while (
        len(selected) < num_clusters and sq_distances.max() > SAME_DIRECTION_TOLERANCE
    ):
        sampling_weights = np.where(
            sq_distances > SAME_DIRECTION_TOLERANCE, sq_distances * weights, 0
        )
        candidates = rng.choice(
            len(points), INIT_TRIALS, p=sampling_weights / sampling_weights.sum()
        )
        candidate_sq_distances = np.minimum(sq_distances, sq_distances_to(candidates))
        best = (candidate_sq_distances @ weights).argmin()
        selected = np.append(selected, candidates[best])
        sq_distances = candidate_sq_distances[best]
    centres = points[selected]
    weighted = np.column_stack([points * weights[:, None], weights])
    for _ in range(REDUCTION_ITERATIONS):
        cluster_ids = nearest_centres(points, centres)[:, 0]
        centres = _cluster_means(
            _cluster_totals(weighted, cluster_ids, len(centres))[:, :-1], centres
        )
    return ((points - centres[cluster_ids]) ** 2).sum(axis=1) @ weights, centres


def _init_centres(vectors: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    candidates = sample_by_distance(vectors, None, num_clusters, seed)
    for step in range(1, INIT_PASSES + 1):
        count = min(
            OVERSAMPLING * num_clusters,
            max_centres(vectors, candidates.shape[1]) - len(candidates),
        )
        candidates = np.vstack(
            [
                candidates,
                sample_by_distance(vectors, candidates, max(count, 0), seed + step),
            ]
        )
    means, sizes, _ = lloyd_pass(vectors, candidates)
    results = (
        _weighted_k_means(means[sizes > 0], sizes[sizes > 0], num_clusters, seed + n)
        for n in range(REDUCTION_RESTARTS)
    )
    return min(results, key=lambda result: result[0])[1]


def _assign_clusters(
    vectors: DataFrame, centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the ``cluster_id`` of each row's nearest centre and its ``sq_distance`` to that cluster's mean."""
    centres_bc = _broadcast_centres(vectors, centres)
    means_bc = _broadcast_centres(vectors, means)

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        points = unit_vectors(embeddings)
        cluster_ids = nearest_centres(points, centres_bc.value)[:, 0]
        sq_distances = ((points - means_bc.value[cluster_ids]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids.astype(np.int32), sq_distances], ["cluster_id", "sq_distance"]
        )

    assignment = F.arrow_udf(assign_batch, "cluster_id int, sq_distance double")(
        "embedding"
    )
    return vectors.withColumn("placed", assignment).select(*vectors.columns, "placed.*")


def fit_k_means(vectors: DataFrame, clusters: int, seed: int = 42) -> Clustering:
    """Fit non-empty clusters to materialized vectors. Returns fewer only if there are too few distinct directions."""
    require_positive(clusters=clusters)
    num_rows = vectors.count()
    if not num_rows:
        return Clustering(
            vectors.withColumns({"cluster_id": F.lit(0), "sq_distance": F.lit(0.0)}),
            np.zeros((0, 0)),
        )

    centres = _init_centres(vectors, clusters, seed)
    prev_centres = None
    for _ in range(MAX_ITERATIONS + clusters):
        means, sizes, num_reassigned = lloyd_pass(vectors, centres, prev_centres)
        if num_reassigned <= CONVERGENCE_THRESHOLD * num_rows:
            return Clustering(_assign_clusters(vectors, prev_centres, centres), centres)
        centres, prev_centres = means[sizes > 0], centres[sizes > 0]
        if len(centres) < clusters:
            # A cluster became empty, or initialization missed a rare direction: seed a new one from the farthest point.
            farthest = (
                _assign_clusters(vectors, prev_centres, centres)
                .orderBy(F.desc("sq_distance"), "id")
                .limit(1)
                .toArrow()
            )
            if farthest["sq_distance"][0].as_py() > SAME_DIRECTION_TOLERANCE:
                centres = np.vstack(
                    [centres, unit_vectors(farthest["embedding"].combine_chunks())]
                )
                prev_centres = None
    raise ValueError("the clustering did not settle")
