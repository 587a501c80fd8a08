"""Tests for pair model training and scoring, using synthetic texts with known embeddings."""

import numpy as np
import pytest

from tariffmatch import ModelEncoder
from tariffmatch.operators import finetuning, learning
from tariffmatch.operators.reports import literal_rows
from tariffmatch.runtime.sizing import ARROW_BATCH_SETTING, BROADCAST_BYTES
from tariffmatch.runtime.workspace import materialize, store
from tests.support import physical_plan, rows


@pytest.fixture
def pairs(spark):
    embeddings = {
        "query: pipe": [3, 4],
        "passage: tube": [1, 0],
        "passage: hose": [0, 1],
    }
    encoder = ModelEncoder(
        lambda: lambda texts: np.array([embeddings[text] for text in texts]), 2
    )
    declarations = literal_rows(
        spark,
        [("d", "pipe", "")],
        "declaration_id string,g31_1 string,desc_extention string",
    )
    regulations = literal_rows(
        spark,
        [("a", "tube"), ("b", "hose")],
        "regulation_id string, description string",
    )
    shortlist_schema = "declaration_id string, rank int, regulation_id string, score double, lexical_score double"
    shortlist = literal_rows(
        spark, [("d", 1, "a", 0.9, 0.5), ("d", 2, "b", 0.8, 0.25)], shortlist_schema
    )
    return finetuning.embed_pairs(shortlist, declarations, regulations, encoder)


def test_pair_scoring_is_vectorized(pairs):
    reranked_df = finetuning.rerank_tuned(
        pairs, finetuning.TunedWeights(-1.0, 2.0, [1.0, 5.0])
    )
    assert "lambdafunction" not in physical_plan(reranked_df)
    assert rows(reranked_df) == [
        ("d", 1, "b", pytest.approx(4.5 - np.log(2)), 2),
        ("d", 2, "a", pytest.approx(1.6), 1),
    ]


def test_training_features_are_vectorized_and_include_cosine_and_elementwise_products(
    spark, pairs, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        learning, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    labels_df = literal_rows(
        spark, [("d", "b")], "declaration_id string, expected_regulation_id string"
    )
    first_weight, second_weight = finetuning.tune_weights(
        pairs, labels_df, dimensions=2
    ).axes
    (examples_df,) = captured_dfs
    assert first_weight < second_weight and "lambdafunction" not in physical_plan(
        examples_df
    )
    assert rows(examples_df) == [
        (pytest.approx([1, 0, 0.5, 0.6, 0.6, 0]), False),
        (pytest.approx([1, np.log(2), 0.25, 0.8, 0, 0.8]), True),
    ]


@pytest.fixture
def shortlisted(spark):
    """Build 60 declarations, each with 1 to 6 candidates from 9 regulations. Some regulations share a description."""

    def encode(texts):
        return np.array(
            [
                np.random.default_rng(list(text.encode())).normal(size=8)
                for text in texts
            ]
        )

    declarations = spark.range(60).selectExpr(
        "string(id) declaration_id", "string(id) g31_1", "'' desc_extention"
    )
    regulations = spark.range(9).selectExpr(
        "string(id) regulation_id", "string(id % 7) description"
    )
    ranks = (
        spark.range(360)
        .selectExpr("id div 6 as list", "int(id % 6 + 1) as rank")
        .filter("rank <= list % 6 + 1")
    )
    key_exprs = (
        "string(list) declaration_id",
        "rank",
        "string((list + 2 * rank) % 9) regulation_id",
    )
    shortlist = ranks.selectExpr(
        *key_exprs, "1d / rank score", "list * rank % 5 / 5d lexical_score"
    ).repartition(3)
    return store(shortlist), declarations, regulations, ModelEncoder(lambda: encode, 8)


@pytest.fixture
def labels(spark):
    """Return labels for 40 declarations, 5 of which are labelled twice."""
    return spark.range(45).selectExpr(
        "string(id % 40) declaration_id", "string((id + 4) % 9) expected_regulation_id"
    )


def test_embeddings_are_not_duplicated_per_pair(shortlisted, labels, monkeypatch):
    training_row_counts = []

    def spy_fit_logistic(examples, *args, **kwargs):
        training_row_counts.append(examples.count())
        return learning.fit_logistic(examples, *args, **kwargs)

    monkeypatch.setattr(finetuning, "fit_logistic", spy_fit_logistic)
    pairs = finetuning.embed_pairs(*shortlisted)
    reranked_df = finetuning.rerank_tuned(
        pairs, finetuning.tune_weights(pairs, labels, dimensions=8)
    )
    assert training_row_counts == [40, 40]
    assert (
        "regulation_vector" not in physical_plan(reranked_df)
        and reranked_df.count() == 210
    )


def test_indexed_and_joined_pairs_produce_same_weights_and_rankings(
    shortlisted, labels, settings, monkeypatch
):
    monkeypatch.setattr(finetuning, "PRODUCTS_AT_ONCE", 32)
    indexed = finetuning.embed_pairs(*shortlisted)
    settings({BROADCAST_BYTES.setting: 1, ARROW_BATCH_SETTING: 1000})
    joined = finetuning.embed_pairs(*shortlisted)
    assert (
        isinstance(indexed, finetuning.IndexedPairs)
        and "regulation_vector" in joined.columns
    )

    tuned = finetuning.tune_weights(indexed, labels, dimensions=8, rivals=4)
    assert tuned == finetuning.tune_weights(joined, labels, dimensions=8, rivals=4)
    for weights in (
        tuned,
        finetuning.TunedWeights(0.0, 0.0, [1.0] * 8),
        finetuning.TunedWeights(0.0, 1e20, [0.0] * 8),
    ):
        assert rows(finetuning.rerank_tuned(indexed, weights, 3)) == rows(
            finetuning.rerank_tuned(joined, weights, 3)
        )


def test_empty_labels_yield_zero_weights_for_indexed_and_joined_pairs(
    shortlisted, pairs, labels
):
    for embedded_pairs, dimensions in (finetuning.embed_pairs(*shortlisted), 8), (
        pairs,
        2,
    ):
        assert finetuning.tune_weights(embedded_pairs, labels.limit(0), dimensions) == (
            0,
            0,
            [0] * dimensions,
        )
