"""Approximate scoring using a few principal axes of the corpus, with exact rescoring of only the top candidates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tariffmatch.operators.search.matrices import (
    Matrix,
    iter_dense_chunks,
    ordered_columns,
    paired_products,
    times,
)

REFINEMENTS = 2


def _principal_axes(rows: Matrix, n_rows: int, n_cols: int, count: int) -> np.ndarray:
    """Return orthonormal columns approximately spanning the top ``count`` principal axes (Halko et al., 2011)."""

    def transpose_multiply(weights: np.ndarray) -> np.ndarray:
        product = np.zeros((n_cols, weights.shape[1]))
        for chunk_rows, columns, values in iter_dense_chunks(rows):
            product[columns] += values.T @ weights[chunk_rows]
        return product

    axes = transpose_multiply(np.random.default_rng(0).standard_normal((n_rows, count)))
    for _ in range(REFINEMENTS):
        axes = transpose_multiply(np.linalg.qr(times(rows, axes)).Q)
    return np.linalg.qr(axes).Q


class ApproximateScorer:
    """Scores queries against in-memory documents on every channel.

    Only the top ``rescored`` documents per query, ranked by the sum of their estimates, get exact scores.
    """

    def __init__(self, documents: Sequence[Matrix], axes: int, rescored: int) -> None:
        self._documents = documents
        self._rescored = rescored
        self._axes = [
            _principal_axes(matrix, *matrix.shape, axes) for matrix in documents
        ]
        self._sketches = [
            times(matrix, basis).T.copy()
            for matrix, basis in zip(documents, self._axes)
        ]

    def __call__(self, queries: Sequence[Matrix]) -> list[np.ndarray]:
        scores = [
            times(matrix, basis) @ sketch
            for matrix, basis, sketch in zip(queries, self._axes, self._sketches)
        ]
        top_indices = ordered_columns(sum(scores), self._rescored)
        for estimates, matrix, documents in zip(scores, queries, self._documents):
            np.put_along_axis(
                estimates,
                top_indices,
                paired_products(matrix, documents, top_indices),
                axis=1,
            )
        return scores
