"""NumPy matrix operations that run inside a single task, on a bounded batch of rows.

Spark has no matrix product, and the equivalent join produces one row per product: thousands per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tariffmatch.functions.numbers import SCORE_SCALE

# A term in more than this fraction of the rows is cheaper to multiply as a dense column than as a posting list.
DENSE_TERM_SHARE = 1 / 12
MAX_DENSE_CELLS = 1 << 23
MAX_PRODUCTS_AT_ONCE = 1 << 20
DENSE_PART_ROWS = 32
PAIRED_PART_ROWS = 8


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format. Row ``i`` has the terms and weights at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    @property
    def shape(self) -> tuple[int, int]:
        return self.height, int(self.terms.max(initial=0)) + 1

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(self.height), np.diff(self.offsets))


Matrix = SparseRows | np.ndarray


def slice_rows(matrix: Matrix, start: int, stop: int) -> Matrix:
    if isinstance(matrix, np.ndarray):
        return matrix[start:stop]
    offsets = matrix.offsets[start : stop + 1]
    entries = slice(offsets[0], offsets[-1])
    return SparseRows(
        offsets - offsets[0], matrix.terms[entries], matrix.weights[entries]
    )


def to_arrow(matrix: Matrix) -> pa.Array:
    """Convert dense rows to ``array<double>`` and sparse rows to a struct of ``terms`` and ``weights``."""
    if isinstance(matrix, np.ndarray):
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())
    offsets = matrix.offsets.astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (matrix.terms, matrix.weights)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "weights"])


def from_arrow(column: pa.Array) -> Matrix:
    """Convert a non-empty Arrow column in either :func:`to_arrow` format to a matrix."""
    if not pa.types.is_struct(column.type):
        return (
            column.flatten()
            .to_numpy()
            .astype(np.float64, copy=False)
            .reshape(len(column), -1)
        )
    terms, weights = column.flatten()
    offsets = terms.offsets.to_numpy()
    return SparseRows(
        offsets - offsets[0], terms.flatten().to_numpy(), weights.flatten().to_numpy()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms == 0, 1.0, norms)


def unit_vectors(column: pa.Array) -> np.ndarray:
    return normalize_rows(from_arrow(column))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``starts[i], ..., starts[i] + lengths[i] - 1`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous, non-empty slices that each cost about ``budget``."""
    chunk_ids = (np.cumsum(costs) - costs) // budget
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(costs)]
    return map(slice, boundaries, boundaries[1:])


def iter_dense_chunks(
    matrix: Matrix, rows: int = DENSE_PART_ROWS
) -> Iterator[tuple[slice, np.ndarray | slice, np.ndarray]]:
    """For each chunk of rows, yield its row slice, the columns it uses and its dense values in those columns."""
    if isinstance(matrix, np.ndarray):
        yield slice(None), slice(None), matrix
        return
    for start in range(0, matrix.height, rows):
        chunk = slice_rows(matrix, start, start + rows)
        columns, local_columns = np.unique(chunk.terms, return_inverse=True)
        values = np.zeros((chunk.height, len(columns)))
        values[chunk.row_numbers(), local_columns] = chunk.weights
        yield slice(start, start + rows), columns, values


def times(matrix: Matrix, dense: np.ndarray, rows: int = DENSE_PART_ROWS) -> np.ndarray:
    """Compute ``matrix @ dense``, processing a sparse matrix in chunks of ``rows`` rows."""
    return np.concatenate(
        [
            values @ dense[columns]
            for _, columns, values in iter_dense_chunks(matrix, rows)
        ]
    )


def paired_products(
    left: Matrix, right: Matrix, right_indices: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each row ``i`` of ``left`` with the rows ``right_indices[i]`` of ``right``."""
    if isinstance(left, np.ndarray):
        return np.column_stack(
            [np.vecdot(left, right[rows]) for rows in right_indices.T]
        )
    products = []
    width = max(left.shape[1], right.shape[1])
    for row_slice, columns, values in iter_dense_chunks(left, PAIRED_PART_ROWS):
        term_to_column = np.zeros(width, np.int64)
        term_to_column[columns] = np.arange(1, len(columns) + 1)
        values = np.pad(values, [(0, 0), (1, 0)])
        lengths = np.diff(right.offsets)[right_indices[row_slice]]
        entries = concatenated_ranges(
            right.offsets[right_indices[row_slice]].ravel(), lengths.ravel()
        )
        flat_indices = np.repeat(
            np.arange(0, values.size, values.shape[1]), lengths.sum(axis=1)
        )
        flat_indices += term_to_column.take(right.terms.take(entries))
        term_products = np.append(
            values.take(flat_indices) * right.weights.take(entries), 0
        )
        sums = np.add.reduceat(
            term_products, lengths.cumsum() - lengths.ravel()
        ).reshape(lengths.shape)
        products.append(np.where(lengths > 0, sums, 0))
    return np.concatenate(products)


class Postings:
    """Inverted index of a sparse matrix, for repeated multiplication with batches of other rows."""

    def __init__(self, matrix: SparseRows) -> None:
        term_order = np.argsort(matrix.terms)
        terms = matrix.terms[term_order]
        self.height = matrix.height
        self.rows = matrix.row_numbers()[term_order]
        self.weights = matrix.weights[term_order]
        self.starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.terms, self.lengths = terms[self.starts], np.diff(
            self.starts, append=len(terms)
        )

        frequent_terms = np.argsort(-self.lengths, kind="stable")[
            : MAX_DENSE_CELLS // self.height
        ]
        frequent_terms = frequent_terms[
            self.lengths[frequent_terms] > self.height * DENSE_TERM_SHARE
        ]
        self.dense_slot = np.full(len(self.terms), -1)
        self.dense_slot[frequent_terms] = np.arange(len(frequent_terms))
        self.dense = np.zeros((len(frequent_terms), self.height))
        entries = concatenated_ranges(
            self.starts[frequent_terms], self.lengths[frequent_terms]
        )
        self.dense[
            np.repeat(np.arange(len(frequent_terms)), self.lengths[frequent_terms]),
            self.rows[entries],
        ] = self.weights[entries]

    def dot(self, other: SparseRows) -> np.ndarray:
        """Compute the dot product of each row of ``other`` with each indexed row."""
        if not len(self.terms):
            return np.zeros((other.height, self.height))
        term_indices = np.minimum(
            np.searchsorted(self.terms, other.terms), len(self.terms) - 1
        )
        is_indexed = self.terms[term_indices] == other.terms
        rows = other.row_numbers()
        slots = self.dense_slot[term_indices]

        dense_entries = np.flatnonzero(is_indexed & (slots >= 0))
        columns = slots[dense_entries]
        index_dense = self.dense
        is_used = np.bincount(columns, minlength=len(index_dense)) > 0
        if is_used.sum() < len(index_dense) / 2:
            columns = np.cumsum(is_used)[columns] - 1
            index_dense = index_dense[is_used]
        other_dense = np.zeros((other.height, len(index_dense)))
        other_dense[rows[dense_entries], columns] = other.weights[dense_entries]
        scores = other_dense @ index_dense

        sparse_entries = np.flatnonzero(is_indexed & (slots < 0))
        for chunk in slice_by_budget(
            self.lengths[term_indices[sparse_entries]], MAX_PRODUCTS_AT_ONCE
        ):
            other_entries = sparse_entries[chunk]
            lengths = self.lengths[term_indices[other_entries]]
            posting_entries = concatenated_ranges(
                self.starts[term_indices[other_entries]], lengths
            )
            flat_indices = (
                np.repeat(rows[other_entries] * self.height, lengths)
                + self.rows[posting_entries]
            )
            products = (
                np.repeat(other.weights[other_entries], lengths)
                * self.weights[posting_entries]
            )
            scores += np.bincount(flat_indices, products, scores.size).reshape(
                scores.shape
            )
        return scores


def make_dot_product_fn(matrix: Matrix) -> Callable[[Matrix], np.ndarray]:
    """Return a function that computes the dot products of a batch of rows with every row of ``matrix``."""
    if isinstance(matrix, np.ndarray):
        return lambda other: other @ matrix.T
    return Postings(matrix).dot


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale and round scores to whole numbers, at the precision used for ranking."""
    return np.rint(scores * SCORE_SCALE)


def take_columns_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Select ``matrix[i, columns[i]]`` for each row ``i``."""
    return np.take_along_axis(matrix, columns, axis=1)


def ordered_columns(scores: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Argsort each row by descending quantized score, then column index, keeping the top ``depth`` if given."""
    quantized = quantize_scores(scores)
    width = scores.shape[1]
    depth = min(depth or width, width)
    column_bits = width.bit_length()
    if max(quantized.max(), -quantized.min()) >= 1 << (62 - column_bits):
        return np.argsort(-quantized, axis=1, kind="stable")[:, :depth]
    # Pack score and column index into one integer: sorting integers is several times faster than a stable argsort.
    packed = quantized.astype(np.int64)
    packed *= -(1 << column_bits)
    packed += np.arange(width)
    if depth < width:
        packed.partition(depth - 1, axis=1)
    return np.sort(packed[:, :depth], axis=1) & ((1 << column_bits) - 1)


def order_to_ranks(order: np.ndarray, width: int, beyond: int = 0) -> np.ndarray:
    """Convert :func:`ordered_columns` output to a 1-based rank per column. Omitted columns get rank ``beyond``."""
    ranks = np.full(len(order) * width, beyond)
    ranks[order + np.arange(0, len(ranks), width)[:, None]] = np.arange(
        1, order.shape[1] + 1
    )
    return ranks.reshape(-1, width)


def top_k_columns(values: np.ndarray, k: int, ties: np.ndarray) -> np.ndarray:
    """Return the indices of each row's ``k`` largest values, descending. Ties are broken by ascending ``ties``."""
    width = values.shape[1]
    k = min(k, width)
    threshold = np.partition(values, width - k, axis=1)[:, width - k, None]
    top_indices = np.argpartition(
        ties + (ties.max() + 1) * np.sign(threshold - values), k - 1, axis=1
    )[:, :k]
    return take_columns_per_row(
        top_indices,
        np.lexsort(
            (
                take_columns_per_row(ties, top_indices),
                -take_columns_per_row(values, top_indices),
            )
        ),
    )
