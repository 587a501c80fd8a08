"""Tests that compare the executor-side NumPy routines with simple reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tariffmatch.functions.analyzers import Analyzer
from tariffmatch.operators.search import matrices
from tariffmatch.operators.search.counting import count_terms
from tests import plain

thorough_settings = settings(max_examples=200, deadline=None, database=None)
VALUES = st.sampled_from([0.0, -0.0, 0.25, 0.25 + 1e-13, 0.250000002, -3.0, 7.5, 1e12])
SCORES = arrays(
    np.float64, array_shapes(min_dims=2, max_dims=2, max_side=12), elements=VALUES
)


def to_sparse_rows(dense):
    rows, terms = np.nonzero(dense)
    return matrices.SparseRows(
        np.searchsorted(rows, np.arange(len(dense) + 1)),
        terms << 33,
        dense[rows, terms],
    )


@thorough_settings
@given(SCORES, st.integers(1, 14))
def test_ranks_and_top_k_columns_match_reference_order(scores, k):
    orders = [plain.order(row) for row in scores]
    expected = np.argsort(orders, axis=1) + 1
    full_order = matrices.ordered_columns(scores)
    top_k = matrices.ordered_columns(scores, k)
    width = scores.shape[1]
    assert (matrices.order_to_ranks(full_order, width) == expected).all()
    assert (
        matrices.order_to_ranks(top_k, width, beyond=99)
        == np.where(expected <= k, expected, 99)
    ).all()
    assert top_k.tolist() == [order[:k] for order in orders]
    assert matrices.top_k_columns(np.ones_like(scores), k, ties=expected).tolist() == [
        order[:k] for order in orders
    ]


@pytest.mark.parametrize("density", [0, 0.01, 0.2, 1])
@pytest.mark.parametrize("height", [1, 40])
def test_sparse_dot_product_matches_dense(monkeypatch, density, height):
    monkeypatch.setattr(matrices, "MAX_PRODUCTS_AT_ONCE", 50)
    monkeypatch.setattr(matrices, "MAX_DENSE_CELLS", 2000)
    rng = np.random.default_rng(1)
    right, left = (
        rng.normal(size=(n, 80)) * (rng.random((n, 80)) < density)
        for n in (100, height)
    )
    dot_product = matrices.make_dot_product_fn(
        matrices.from_arrow(matrices.to_arrow(to_sparse_rows(right))[3:])
    )
    np.testing.assert_allclose(
        dot_product(to_sparse_rows(left)), left @ right[3:].T, atol=1e-12
    )


@thorough_settings
@given(
    st.lists(st.text("aя📦 ", max_size=12), min_size=1, max_size=6),
    st.integers(1, 6),
    st.integers(0, 3),
)
def test_ngram_counts(texts, min_n, extra_n):
    analyzer = Analyzer("char_wb", min_n, min_n + extra_n)
    counts, terms = count_terms(
        pa.array([["x"]] + [text.split() for text in texts])[1:], analyzer
    )
    actual = zip(
        counts.row_numbers().tolist(),
        terms.take(counts.terms).to_pylist(),
        counts.weights.tolist(),
    )
    assert sorted(actual) == sorted(
        (n, *e)
        for n, text in enumerate(texts)
        for e in plain.terms(text, analyzer).items()
    )


@thorough_settings
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_all_items_and_respect_budget(costs, budget):
    chunks = [
        costs[chunk_slice]
        for chunk_slice in matrices.slice_by_budget(np.array(costs, int), budget)
    ]
    assert sum(chunks, []) == costs
    assert all(chunk and sum(chunk[:-1]) < budget for chunk in chunks)
