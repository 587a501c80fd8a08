"""Tests for trained models and approximate search, validated against brute-force results or holdout labels."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import GroupedData

from tariffmatch import ModelEncoder
from tariffmatch.operators import clustering, fusion, neighbours
from tariffmatch.operators.learning import fit_logistic
from tariffmatch.operators.neighbours import approximate_neighbours
from tariffmatch.plans import learning, ranking
from tariffmatch.runtime.sizing import BLOCK_BYTES
from tariffmatch.runtime.workspace import store
from tariffmatch.sources.tables import read_table
from tests import plain
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    copy_tables,
    physical_plan,
    rows,
)


def gradient(features, labels, coefficients):
    probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
    return (probabilities - labels) @ features + coefficients


def vectors(spark, points):
    embeddings = pa.array(np.asarray(points).tolist(), pa.list_(pa.float32()))
    return store(
        spark.createDataFrame(
            pa.table({"id": np.arange(len(points)), "embedding": embeddings})
        ).coalesce(2)
    )


def copy_without_holdout(data_dir, target_dir):
    return copy_tables(
        data_dir,
        target_dir,
        label_sheet=lambda labels: labels.filter(pc.field("split") != "holdout"),
    )


def test_fusion_model_minimizes_loss(spark, awkward_dir, tmp_path):
    max_scores = {}
    for row in plain.read(awkward_dir, "pair_scores"):
        if (
            row["score"] is not None
            and math.isfinite(row["score"])
            and row["regulation_id"] is not None
        ):
            scores = max_scores.setdefault(
                (row["declaration_id"], row["regulation_id"]), {}
            )
            scores[row["scorer"]] = max(
                scores.get(row["scorer"], -math.inf), row["score"]
            )
    expected_ids = {
        label["declaration_id"]: label["expected_regulation_id"]
        for label in plain.load_dev_labels(awkward_dir)
    }
    examples = np.array(
        [
            (
                1,
                scores["lexical"],
                scores["semantic"],
                regulation_id == expected_ids[declaration_id],
            )
            for (declaration_id, regulation_id), scores in max_scores.items()
            if expected_ids.get(declaration_id) is not None
            and {"lexical", "semantic"} <= set(scores)
        ]
    )
    learning.train_fusion_model(spark, awkward_dir, str(tmp_path))
    model = rows(read_table(spark, str(tmp_path), "fusion_model"))
    assert [row[0] for row in model] == ["intercept", "lexical", "semantic"]
    assert {row[2:] for row in model} == {(len(examples), examples[:, 3].sum())}
    assert (
        np.abs(
            gradient(
                examples[:, :3], examples[:, 3], np.array([row[1] for row in model])
            )
        ).max()
        < 1e-7
    )

    method = fusion.LogOddsFusion(**{row[0]: row[1] for row in model})
    fused = rows(
        fusion.fuse(read_table(spark, awkward_dir, "pair_scores"), method).kept
    )
    features = [
        (
            1,
            max_scores[row[0], row[2]]["lexical"],
            max_scores[row[0], row[2]]["semantic"],
        )
        for row in fused
    ]
    np.testing.assert_allclose(
        [row[3] for row in fused], np.array(features) @ [row[1] for row in model]
    )


def test_fit_logistic_converges_with_unscaled_features(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 3)) * [1, 1e4, 1e-3]
    labels = features[:, 0] + features[:, 1] / 1e3 + rng.normal(size=300) > 0
    examples_df = store(
        spark.createDataFrame(
            pa.table({"features": features.tolist(), "label": labels})
        ).coalesce(2)
    )
    assert (
        np.abs(
            gradient(features, labels, fit_logistic(examples_df, np.zeros(3)))
            / [1, 1e4, 1]
        ).max()
        < 1e-6
    )


def test_reranker_outperforms_hybrid_ranker_on_holdout(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    out_dir = str(tmp_path)
    holdout = plain.load_holdout_labels(data_dir)
    runs = {
        "hybrid": ranking.rank_hybrid(spark, data_dir),
        "reranker": learning.train_reranker(spark, data_dir, out_dir),
    }
    mrr = {
        run: plain.reciprocal_ranks(runs[run].collect(), holdout).mean() for run in runs
    }
    assert mrr["reranker"] >= mrr["hybrid"] + 0.01
    assert dict(
        rows(read_table(spark, out_dir, "holdout_quality"), "run_name", "mrr_at_10")
    ) == pytest.approx(mrr)
    assert (
        dict(rows(read_table(spark, str(tmp_path), "reranker_model")))["contradicted"]
        < 0
    )


def test_finetuning_outperforms_dense_and_is_on_par_with_hybrid_on_holdout(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    dense_mrr, hybrid_mrr, finetuned_mrr = (
        plain.reciprocal_ranks(
            job(spark, data_dir).collect(), plain.load_holdout_labels(data_dir)
        ).mean()
        for job in (
            ranking.rank_dense,
            ranking.rank_hybrid,
            learning.finetune_pair_model,
        )
    )
    assert finetuned_mrr >= dense_mrr + 0.03 and finetuned_mrr >= hybrid_mrr - 0.01


def test_finetuning_does_not_require_encoder_broadcast(spark, awkward_dir, settings):
    expected = rows(learning.finetune_pair_model(spark, awkward_dir).drop("score"))
    settings(LARGE_SCALE_CONF)
    assert (
        rows(learning.finetune_pair_model(spark, awkward_dir).drop("score")) == expected
    )


def test_finetuning_calls_encoder_with_full_batches(spark, awkward_dir):
    call_count = spark.sparkContext.accumulator(0)
    text_count = spark.sparkContext.accumulator(0)

    def encode(texts):
        call_count.add(1)
        text_count.add(len(texts))
        return np.array([[len(text), 20] for text in texts])

    learning.finetune_pair_model(
        spark, awkward_dir, encoder=ModelEncoder(lambda: encode, 2, batch_size=8)
    )
    assert 7 < text_count.value / call_count.value <= 8


@pytest.mark.parametrize(
    "job",
    [
        learning.train_reranker,
        learning.finetune_pair_model,
        learning.predict_code_group,
    ],
)
def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path, job):
    assert rows(job(spark, awkward_dir)) == rows(
        job(spark, copy_without_holdout(awkward_dir, tmp_path))
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.5), ("sf0.1", 0.75)])
def test_group_predictions_meet_minimum_holdout_accuracy(
    spark, data_root, tmp_path, scale, least
):
    data_dir = str(data_root / scale)
    predicted = {
        row[0]: row[1:]
        for row in learning.predict_code_group(spark, data_dir, str(tmp_path)).collect()
    }
    codes = {
        row["regulation_id"]: row["code"] or ""
        for row in plain.read(data_dir, "regulations")
    }
    groups = {
        regulation_id: code[:2]
        for regulation_id, code in codes.items()
        if len(code) == 10 and code.isdigit()
    }
    assert set(predicted) == {
        row["declaration_id"] for row in plain.read(data_dir, "declarations")
    }
    assert {group for group, _ in predicted.values()} <= set(groups.values())
    assert all(0 <= confidence <= 1 for _, confidence in predicted.values())

    pairs = [
        (label["declaration_id"], label["expected_regulation_id"])
        for label in plain.load_holdout_labels(data_dir)
    ]
    accuracy = np.mean(
        [
            predicted[d][0] == groups[r]
            for d, r in pairs
            if d in predicted and r in groups
        ]
    )
    assert accuracy >= least
    assert read_table(
        spark, str(tmp_path), "holdout_accuracy"
    ).first().accuracy == pytest.approx(accuracy)


def test_clustering_converges_with_inertia_close_to_reference_k_means(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    members = learning.cluster_declarations(spark, data_dir, str(tmp_path)).collect()
    unit_vectors = plain.load_unit_vectors(data_dir)
    assert sorted(row.declaration_id for row in members) == sorted(unit_vectors)
    points = np.array([unit_vectors[row[0]] for row in members])
    cluster_ids = np.array([row.cluster_id for row in members])

    def compute_centroids(assignments):
        return np.array(
            [points[assignments == cluster_id].mean(axis=0) for cluster_id in range(16)]
        )

    def compute_sq_distances(centroids):
        return 1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)

    distances = compute_sq_distances(compute_centroids(cluster_ids))
    np.testing.assert_allclose(
        [row.sq_distance for row in members],
        distances[np.arange(len(points)), cluster_ids],
    )
    stored_centroids = [
        centroid
        for _, centroid in rows(read_table(spark, str(tmp_path), "cluster_means"))
    ]
    np.testing.assert_allclose(stored_centroids, compute_centroids(cluster_ids))
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98

    reference_centroids = points[
        np.random.default_rng(0).choice(len(points), 16, replace=False)
    ]
    for _ in range(60):
        reference_centroids = compute_centroids(
            compute_sq_distances(reference_centroids).argmin(axis=1)
        )
    assert (
        sum(row.sq_distance for row in members)
        <= 1.05 * compute_sq_distances(reference_centroids).min(axis=1).sum()
    )


@pytest.mark.parametrize("wanted", [3, 16])
def test_outlier_directions_get_their_own_clusters(spark, wanted):
    members_df, _ = clustering.fit_k_means(
        vectors(spark, [[1, 0, 0], [2, 0, 0]] * 100 + [[0, 1, 0], [0, 0, 1]]), wanted
    )
    sizes = rows(members_df.groupBy("cluster_id").count())
    assert [cluster_id for cluster_id, _ in sizes] == [0, 1, 2] and sorted(
        size for _, size in sizes
    ) == [1, 1, 200]


def test_centroid_seeding_selects_single_outlier(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal([1, 0, 0], 1e-4, (20_000, 3)), [[0, 0, 1]]]
    )
    assert clustering.sample_by_distance(
        vectors(spark, points), np.eye(3)[:1], count=1, seed=0
    ).tolist() == [[0, 0, 1]]


@pytest.mark.parametrize(
    ("tables", "most_compared"), [("awkward", 1), ("sf0.01", 0.5), ("sf0.1", 0.3)]
)
def test_similar_labelled_approx_has_high_recall(
    spark, data_root, awkward_dir, monkeypatch, tables, most_compared
):
    comparison_count = spark.sparkContext.accumulator(0)
    list_nearest = neighbours.list_nearest

    def list_nearest_spy(tile, top_k):
        comparison_count.add(tile.scores[0].size)
        return list_nearest(tile, top_k)

    monkeypatch.setattr(neighbours, "list_nearest", list_nearest_spy)
    data_dir = awkward_dir if tables == "awkward" else str(data_root / tables)
    actual = rows(learning.similar_labelled_approx(spark, data_dir))
    unit_vectors = plain.load_unit_vectors(data_dir)
    labelled_ids = {
        label["declaration_id"] for label in plain.read(data_dir, "label_sheet")
    } & set(unit_vectors)
    query_ids = sorted(set(unit_vectors) - labelled_ids)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert {row[2] for row in actual} <= labelled_ids and len(
        {(row[0], row[2]) for row in actual}
    ) == len(actual)

    scores = np.array([row[3] for row in actual])
    np.testing.assert_allclose(
        scores,
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in actual],
        atol=1e-8,
    )
    cosines = (
        np.array([unit_vectors[id_] for id_ in query_ids])
        @ np.array([unit_vectors[id_] for id_ in labelled_ids]).T
    )
    assert (np.diff(scores.reshape(-1, 10)) <= 0).all()
    assert (scores.reshape(-1, 10) >= np.sort(cosines)[:, [-10]] - 1e-8).mean() >= 0.9
    assert 0 < comparison_count.value <= most_compared * cosines.size


def test_duplicate_vectors_are_split_into_blocks_and_ties_break_by_lowest_id(
    spark, settings
):
    settings({BLOCK_BYTES.setting: 2000})
    points = np.vstack(
        [np.ones((300, 4)), np.random.default_rng(0).normal(size=(300, 4))]
    )
    result_df = approximate_neighbours(
        vectors(spark, points), vectors(spark, points), top_k=3, dimensions=4
    )
    assert "CoGroup" in physical_plan(result_df)
    assert rows(result_df.filter("query_id < 300"), "query_id", "rank", "doc_id") == [
        (query_id, doc_id + 1, doc_id) for query_id in range(300) for doc_id in range(3)
    ]


def test_query_is_shuffled_once_per_block_not_per_cell(spark, monkeypatch):
    shuffled_counts, cogroup = [], GroupedData.cogroup

    def cogroup_spy(queries, candidates):
        shuffled_counts.append(
            sum(count for (count,) in rows(queries.count(), "count"))
        )
        return cogroup(queries, candidates)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    queries, candidates = np.random.default_rng(0).normal(size=(2, 300, 4))
    assert (
        approximate_neighbours(
            vectors(spark, queries), vectors(spark, candidates), dimensions=4
        ).count()
        == 3000
    )
    assert max(shuffled_counts) == 300


def test_query_batching_does_not_change_neighbours(spark, settings, monkeypatch):
    input_dfs = [
        vectors(spark, points)
        for points in np.random.default_rng(0).normal(size=(2, 300, 16))
    ]
    expected = approximate_neighbours(*input_dfs, dimensions=16).toArrow()
    settings({BLOCK_BYTES.setting: 100 * 16 * 8})
    monkeypatch.setattr(neighbours, "MIN_TASK_QUERIES", 120)
    assert_same_rows(
        approximate_neighbours(*input_dfs, dimensions=16).toArrow(), expected
    )


def test_high_effort_finds_exact_neighbours_of_random_vectors(spark):
    queries, candidates = (
        np.random.default_rng(0).normal(size=(2, 400, 200)).astype(np.float32)
    )
    result_df = approximate_neighbours(
        vectors(spark, queries), vectors(spark, candidates), 1, effort=7, dimensions=200
    )
    nearest = (queries @ candidates.T / np.linalg.norm(candidates, axis=1)).argmax(
        axis=1
    )
    assert rows(result_df, "query_id", "doc_id") == list(enumerate(nearest))


@pytest.mark.parametrize("count", [400, 4000])
def test_default_effort_has_high_recall_on_random_vectors(
    spark, record_property, count
):
    queries, candidates = np.split(
        np.random.default_rng(0).normal(size=(200 + count, 200)).astype(np.float32),
        [200],
    )
    result_df = approximate_neighbours(
        vectors(spark, queries), vectors(spark, candidates), dimensions=200
    )
    nearest = np.argsort(queries @ candidates.T / np.linalg.norm(candidates, axis=1))[
        :, -10:
    ]
    pairs = set(rows(result_df, "query_id", "doc_id"))
    recall = (
        sum(doc_id in nearest[query_id] for query_id, doc_id in pairs) / nearest.size
    )
    record_property("recall", recall)
    assert len(pairs) == nearest.size and recall >= 0.9


def test_returns_all_candidates_when_fewer_than_top_k(spark):
    result_df = approximate_neighbours(
        vectors(spark, [[1, 0.1]]),
        vectors(spark, [[0, 1], [1, 0], [-1, 0]]),
        dimensions=2,
    )
    assert rows(result_df, "rank", "doc_id") == [(1, 1), (2, 0), (3, 2)]
