"""Test forest-based nearest-neighbour search against brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest

from tariffmatch.llm.forest import Forest
from tariffmatch.llm.neighbours import ForestIndex
from tests.llm.corpora import table
from tests.support import rows


def vectors(spark, records):
    records = [(*record, "clash", "clash") for record in records]
    conflicting_columns = {"vector": pa.string(), "leaves": pa.string()}
    return table(
        spark,
        records,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        **conflicting_columns
    )


def test_walk_yields_each_leaf_once_starting_with_query_leaves():
    points = np.random.default_rng(0).normal(size=(500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = Forest.grow(points, 1.0, trees=3, depth=4, seed=0)
    leaf_order = list(forest.walk(points[7]))
    assert (
        sorted(leaf_order) == list(range(48))
        and leaf_order[:3] == forest.leaves(points)[7].tolist()
    )
    assert np.ptp(np.bincount(forest.leaves(points).ravel())) <= 2


def test_recall_with_varying_norms_duplicate_vectors_and_small_tiles(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    points[::3] = 3 * points[0]
    df = vectors(spark, enumerate(points.tolist()))
    index = ForestIndex.build(df, neighbours=10, trees=6, leaf_rows=16)
    queries = df.filter("vec_id % 20 = 0")
    neighbours_df = index.search(queries, trial_queries=60, tile_bytes=8000)
    _, ranks, ids, scores = (
        np.array(rows(neighbours_df)).reshape(150, 10, 4).transpose(2, 0, 1)
    )

    products = np.array(
        [(points.astype(float) * query).sum(axis=1) for query in points[::20]]
    )
    products[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    expected_ids = np.argsort(-products, axis=1, kind="stable")[:, :10]
    recall = np.mean([np.isin(*id_lists) for id_lists in zip(expected_ids, ids)])
    assert (
        recall >= 0.9
        and (ranks == np.arange(1, 11)).all()
        and (np.diff(scores) <= 0).all()
    )
    np.testing.assert_allclose(
        scores, np.take_along_axis(products, ids.astype(int), axis=1), rtol=1e-12
    )
    assert (ids[::3] == expected_ids[::3]).all()
    assert index.measure_recall(queries, neighbours_df) == pytest.approx(recall)


def test_search_skips_invalid_rows_and_returns_all_neighbours_in_small_index(spark):
    valid = [(0, [1, 0]), (1, [2, 1]), (1, [2, 1]), (2, [2, -1]), (3, [-1, 0])]
    invalid = [
        *enumerate([None, [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1], []], 4),
        (None, [9, 9]),
    ]
    df = vectors(spark, valid + invalid)
    neighbours_df = ForestIndex.build(df).search(df.filter("vec_id = 0 or vec_id > 3"))
    assert rows(neighbours_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_empty_index_returns_no_results(spark):
    assert (
        rows(ForestIndex.build(vectors(spark, [])).search(vectors(spark, [(0, [1])])))
        == []
    )
