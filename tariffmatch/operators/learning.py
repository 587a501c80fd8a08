"""Supervised fusion and reranking models that predict the correct candidate for each declaration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.numbers import quantize_score, is_finite
from tariffmatch.operators.fusion import SIDES, LogOddsFusion
from tariffmatch.operators.partial_sums import sum_over_rows
from tariffmatch.operators.reports import literal_rows
from tariffmatch.operators.reranking import rerank_pairs
from tariffmatch.operators.search.matrices import from_arrow
from tariffmatch.runtime.skew import WindowOps, join_skewed, apply_per_group
from tariffmatch.runtime.workspace import materialize
from tariffmatch.schema import RANKING_COLUMNS, TOP_K

MAX_PASSES = 200
# Newton's method stops once the predicted loss reduction is below this; the final step reduces the error further.
LOSS_TOLERANCE = 1e-8
# Round coefficients for reproducibility: their low-order bits depend on task completion order.
COEFFICIENT_DECIMALS = 6
PAIR = ["declaration_id", "regulation_id"]
FUSION_FEATURES = ("intercept", *SIDES)

# A feature matrix and its label vector.
Examples = tuple[np.ndarray, np.ndarray]


def _batch_to_examples(batch: pa.RecordBatch) -> Iterator[Examples]:
    yield from_arrow(batch["features"]), batch["label"].to_numpy(zero_copy_only=False)


def fit_logistic(
    examples: DataFrame,
    prior: np.ndarray,
    penalty: float | np.ndarray = 1.0,
    read: Callable[[pa.RecordBatch], Iterable[Examples]] = _batch_to_examples,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its coefficients.

    The objective is the summed log loss plus half the ``penalty`` times the squared distance from ``prior``.
    ``examples`` has a ``features`` array and a boolean ``label``, and should be materialized. Newton's method
    needs about ten passes over the data regardless of feature scale, whereas gradient descent needs hundreds.
    For examples in another format, pass a ``read`` function that converts a batch to features and labels.
    """
    n_features = len(prior)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def compute_loss_terms(features: np.ndarray, label: np.ndarray) -> np.ndarray:
            margin = features @ weights
            probability = np.exp(-np.logaddexp(0, -margin))
            loss = np.logaddexp(0, np.where(label, -margin, margin)).sum()
            # Multiplying a matrix by its own transpose costs half as much as a general matrix product.
            scaled = features * np.sqrt(probability * (1 - probability))[:, None]
            return np.concatenate(
                [[loss], (probability - label) @ features, (scaled.T @ scaled).ravel()]
            )

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(compute_loss_terms(*chunk) for chunk in read(batch))

        sums = sum_over_rows(
            examples, sum_batch, 1 + n_features + n_features * n_features
        )
        l2_gradient = penalty * (weights - prior)
        hessian = (
            sums[1 + n_features :].reshape(n_features, n_features)
            + np.eye(n_features) * penalty
        )
        return (
            sums[0] + l2_gradient @ (weights - prior) / 2,
            sums[1 : 1 + n_features] + l2_gradient,
            hessian,
        )

    best_weights = prior
    best_loss = np.inf
    step = np.zeros(n_features)
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = evaluate_objective(best_weights + step)
        if not loss <= best_loss * (1 + 1e-12):
            step = step / 2
            continue
        best_weights = best_weights + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if -gradient @ step < LOSS_TOLERANCE:
            return best_weights + step
    raise ValueError(
        "the logistic model did not converge; look for extreme feature values"
    )


def select_answered_labels(labels: DataFrame) -> DataFrame:
    """Return the labels that have an expected regulation."""
    return labels.select("declaration_id", "expected_regulation_id").dropna()


def labelled_examples(labelled_pairs: DataFrame, features: Column) -> DataFrame:
    """Build training examples for :func:`fit_logistic` from pairs joined to their ``expected_regulation_id``."""
    is_expected = F.col("regulation_id") == F.col("expected_regulation_id")
    columns = features.cast("array<double>").alias("features"), is_expected.alias(
        "label"
    )
    return materialize(labelled_pairs.select(*columns))


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_finite("score") & F.col("scorer").isin(*SIDES)).dropna(
        subset=PAIR
    )


def _pairs_with_both_scores(scores: DataFrame, *carried: str) -> DataFrame:
    """Pivot to one row per pair with each scorer's maximum score, dropping pairs that lack either score."""
    max_scores = (
        F.max(F.when(F.col("scorer") == side, F.col("score"))).alias(f"{side}_score")
        for side in SIDES
    )
    return scores.groupBy(*PAIR, *carried).agg(*max_scores).dropna()


def train_fusion_model(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model of a pair's match probability from its two raw scores, and return one row per ``feature``.

    Only pairs with a finite score from both scorers are used. Duplicate scores are reduced to their maximum.
    """
    labelled_scores = join_skewed(
        _filter_valid_scores(scores), select_answered_labels(labels), ["declaration_id"]
    )
    features = F.array(F.lit(1.0), "lexical_score", "semantic_score")
    examples = labelled_examples(
        _pairs_with_both_scores(labelled_scores, "expected_regulation_id"), features
    )
    counts = examples.agg(F.count("*"), F.count_if("label")).first()
    coefficients = fit_logistic(examples, np.zeros(1 + len(SIDES))).tolist()
    rows = [
        (feature, coefficient, *counts)
        for feature, coefficient in zip(FUSION_FEATURES, coefficients)
    ]
    schema = "feature string, coefficient double, n_examples bigint, n_positive bigint"
    return literal_rows(scores.sparkSession, rows, schema)


def apply_fusion_model(scores: DataFrame, model: LogOddsFusion) -> DataFrame:
    """Compute the ``probability`` and per-declaration ``rank`` of each pair with a finite score from both scorers."""

    def rank_pairs(rows: DataFrame, window_ops: WindowOps) -> DataFrame:
        pairs = _pairs_with_both_scores(rows).select(
            *PAIR, (1 / (1 + F.exp(-model.score()))).alias("probability")
        )
        return window_ops.number(
            pairs, "rank", [F.desc("probability"), F.asc("regulation_id")]
        )

    return apply_per_group(
        _filter_valid_scores(scores), ["declaration_id"], rank_pairs
    ).withColumn("rank", F.col("rank").cast("int"))


def reranker_features() -> dict[str, Column]:
    numeric_columns = ("lexical_score", "semantic_score", "coverage")
    flag_columns = (
        "contradicted",
        "within_limits",
        "denied",
        "excluded",
        "denied_alike",
    )
    return {
        "intercept": F.lit(1.0),
        **{name: F.col(name).cast("double") for name in numeric_columns + flag_columns},
        **{
            f"log_{rank}": F.log(rank)
            for rank in ("first_rank", "lexical_rank", "semantic_rank")
        },
    }


def train_reranker(shortlist: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Fit one coefficient per feature, using each labelled declaration's other candidates as negative examples.

    ``shortlist`` is a fused shortlist with its detail columns and the flags from
    :func:`~tariffmatch.operators.reranking.add_text_comparison_flags`.
    """
    features = reranker_features()
    examples = labelled_examples(
        shortlist.join(select_answered_labels(labels), "declaration_id"),
        F.array(*features.values()),
    )
    return dict(
        zip(
            features,
            fit_logistic(examples, np.zeros(len(features)))
            .round(COEFFICIENT_DECIMALS)
            .tolist(),
        )
    )


def apply_reranker(
    shortlist: DataFrame, coefficients: Mapping[str, float], top_k: int = TOP_K
) -> DataFrame:
    """Rank the shortlist by the log-odds of a model from :func:`train_reranker`."""
    log_odds = sum(
        coefficients[name] * feature for name, feature in reranker_features().items()
    )
    scored = shortlist.withColumn("score", quantize_score(log_odds))
    return rerank_pairs(scored, F.desc("score"), top_k).select(*RANKING_COLUMNS)
