"""Toxicity scoring with two Kneser-Ney word bigram models, trained on toxic and non-toxic texts respectively.

The discounted mass of both models is pooled in one shared table of backoff counts. An n-gram that is rare in both
classes therefore gets nearly the same probability from both, instead of favouring the class it happened to occur in.
Both n-gram orders use continuation counts, so a passage duplicated across many documents counts only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.arrays import (
    GOLDEN_RATIO,
    HashIndex,
    list_array_to_matrix,
    matrix_to_list_array,
    list_sums,
    mix64,
    sigmoid,
)
from tariffmatch.llm.training import (
    binary_labels,
    importance_weights,
    sample_labelled_documents,
    estimate_positive_prior,
)
from tariffmatch.llm.words import TokenizedTexts, slice_batches, select_texts
from tariffmatch.runtime.session import broadcast_with_classes
from tariffmatch.runtime.sizing import MIB, repartition_if_small
from tariffmatch.runtime.workspace import scratch_folder, store

FOLDS = 4
# Each word contributes its log-likelihood ratio, plus a hinge feature for the excess over each of these margins.
# This lets a few abusive words outweigh the slight bias that a topic or language adds to all the others.
MARGINS = (1.0, 2.0, 2.5, 3.0, 4.0)
SCORE_SCHEMA = "doc_id bigint, score double, predicted int, toxic_log_likelihood double, ordinary_log_likelihood double"


def _bigram_hashes(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    return mix64(previous * GOLDEN_RATIO + current)


class KneserNeyPair:
    """Interpolated Kneser-Ney models for class 0 and class 1. The last column of each table is for unseen n-grams."""

    def __init__(
        self, unigrams: tuple, contexts: tuple, bigrams: tuple, discount: float
    ) -> None:
        """Build the models from count tables, each holding word hashes followed by one row of counts per class.

        ``unigrams`` holds each word's number of distinct predecessors, and ``contexts`` the total count of the
        bigrams that start with each word. Bigrams and contexts with counts of at most ``discount`` may be omitted.
        """
        (words, continuations), (context_words, totals), (previous, current, counts) = (
            unigrams,
            contexts,
            bigrams,
        )
        self._words = HashIndex(words)
        self._contexts = HashIndex(context_words)
        self._pairs = HashIndex(_bigram_hashes(previous, current))

        continuations = np.pad(continuations, [(0, 0), (0, 1)])
        discounted_mass = np.minimum(continuations, discount)
        pooled_counts = discounted_mass.sum(axis=0) + 0.5
        word_probs = (continuations - discounted_mass) / np.maximum(
            continuations.sum(axis=1, keepdims=True), 1
        )
        self._unigram = (
            word_probs
            + (1 - word_probs.sum(axis=1, keepdims=True))
            * pooled_counts
            / pooled_counts.sum()
        )

        context_idx = self._contexts.find(previous)
        bigram_probs = (
            np.maximum(counts - discount, 0) / np.maximum(totals, 1)[:, context_idx]
        )
        self._backoff = 1.0 - np.array(
            [
                np.bincount(context_idx, row, len(context_words) + 1)
                for row in bigram_probs
            ]
        )
        self._direct = np.pad(bigram_probs, [(0, 0), (0, 1)])

    def log_probabilities(
        self, previous: np.ndarray, current: np.ndarray
    ) -> np.ndarray:
        """Return the per-class log-probability of each word given its predecessor. Both inputs are word hashes."""
        bigram_probs = self._direct.take(
            self._pairs.find(_bigram_hashes(previous, current)), axis=1
        )
        backoff = self._backoff.take(self._contexts.find(previous), axis=1)
        return np.log(
            bigram_probs
            + backoff * self._unigram.take(self._words.find(current), axis=1)
        )

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's two log-likelihoods, and its log-ratio and hinge features, all normalized by length."""
        words = TokenizedTexts.folded(texts)
        hashes = words.hashes()
        non_toxic, toxic = self.log_probabilities(words.shifted(hashes, 0), hashes)
        log_ratio = toxic - non_toxic
        per_word = [
            non_toxic,
            toxic,
            log_ratio,
            *(np.maximum(log_ratio - margin, 0) for margin in MARGINS),
        ]
        means = np.column_stack(
            [
                list_sums(values, words.bounds) / np.maximum(words.counts, 1)
                for values in per_word
            ]
        )
        return means[:, :2], means[:, 2:]


def _count_bigrams(sample: DataFrame) -> DataFrame:
    """Count distinct preceding words per bigram and class, with each fold held out and then on the full sample."""

    def extract_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts.folded(batch["text"])
            word = words.hashes().view(np.int64)
            previous = words.shifted(word, 0)
            metadata = {
                name: batch[name].take(words.texts) for name in ("label", "fold")
            }
            yield pa.record_batch(
                {
                    "before": words.shifted(previous, 0),
                    "previous": previous,
                    "word": word,
                    **metadata,
                }
            )

    trigrams = sample.mapInArrow(
        extract_trigrams,
        "before bigint, previous bigint, word bigint, label int, fold int",
    )
    only_fold = (
        F.when(F.min("fold") == F.max("fold"), F.min("fold"))
        .otherwise(-1)
        .alias("only_fold")
    )
    distinct_trigrams = trigrams.groupBy("previous", "word", "before", "label").agg(
        only_fold
    )
    counts = (
        F.count_if((F.col("label") == label) & (F.col("only_fold") != fold))
        .cast("int")
        .alias(_count_column_name(fold, label))
        for fold in range(FOLDS + 1)
        for label in (0, 1)
    )
    return distinct_trigrams.groupBy("previous", "word").agg(*counts)


def _count_column_name(fold: int, label: int) -> str:
    return f"class_{label}_without_{fold}"


def _fit_models(sample: DataFrame, discount: float) -> list[KneserNeyPair]:
    """Fit one model pair per held-out fold, followed by one pair on the full sample.

    Most bigram counts are discounted to zero, so they are collected to the driver only as per-word aggregates.
    """
    with scratch_folder(sample.sparkSession) as scratch_dir:
        bigrams = store(_count_bigrams(sample), scratch_dir)
        count_cols = bigrams.columns[2:]
        above_discount = F.greatest(*count_cols) > discount
        summaries = [
            bigrams.groupBy("word").agg(
                *(
                    F.count_if(F.col(name) > 0).cast("int").alias(name)
                    for name in count_cols
                )
            ),
            bigrams.groupBy("previous")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .filter(above_discount),
            bigrams.filter(above_discount),
        ]
        words, contexts, pairs = (summary.toArrow() for summary in summaries)

    def get_hashes(table: pa.Table, column: str) -> np.ndarray:
        return table[column].to_numpy().view(np.uint64)

    def fit_without_fold(fold: int) -> KneserNeyPair:
        def get_counts(table: pa.Table, *keys: str) -> tuple[np.ndarray, ...]:
            class_counts = np.array(
                [table[_count_column_name(fold, label)].to_numpy() for label in (0, 1)]
            )
            return *(get_hashes(table, key) for key in keys), class_counts

        tables = (
            get_counts(words, "word"),
            get_counts(contexts, "previous"),
            get_counts(pairs, "previous", "word"),
        )
        return KneserNeyPair(*tables, discount)

    return [fit_without_fold(fold) for fold in range(FOLDS + 1)]


def _out_of_fold_evidence(
    sample: DataFrame, models: list[KneserNeyPair]
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for the sample, scoring each text with the models fitted without its fold."""
    models_bc = broadcast_with_classes(sample.sparkSession, models)

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for fold, model in enumerate(models_bc.value):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                evidence = matrix_to_list_array(model.compare(held_out["text"])[1])
                yield pa.record_batch(
                    {
                        "doc_id": held_out["doc_id"],
                        "label": held_out["label"],
                        "evidence": evidence,
                    }
                )

    table = (
        sample.mapInArrow(featurize, "doc_id bigint, label int, evidence array<double>")
        .toArrow()
        .sort_by("doc_id")
    )
    models_bc.destroy()
    return (
        list_array_to_matrix(table["evidence"], 1 + len(MARGINS)),
        table["label"].to_numpy(),
    )


def _calibration_features(evidence: np.ndarray) -> np.ndarray:
    """Apply a signed square root, so that extremely abusive texts do not flatten the fit, and add an intercept."""
    return np.column_stack(
        [np.sign(evidence) * np.sqrt(np.abs(evidence)), np.ones(len(evidence))]
    )


def _calibrate(
    evidence: np.ndarray, labels: np.ndarray, prior: float, ridge: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression on the evidence by Newton's method and return its coefficients."""
    features = _calibration_features(evidence)
    if len(np.unique(labels)) < 2:
        return np.append(np.zeros(evidence.shape[1]), np.log(prior / (1 - prior)))
    weights = importance_weights(labels, prior)
    penalty = np.diag(ridge * features.var(axis=0) + 1e-6)
    coefs = np.zeros(features.shape[1])
    for _ in range(30):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + penalty @ coefs
        coefs -= np.linalg.solve(
            (features.T * (weights * probs * (1 - probs))) @ features + penalty,
            gradient,
        )
    return coefs


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the calibration coefficients that map their log-ratio features to a probability."""

    models: KneserNeyPair
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        discount: float = 3.0,
        max_rows: int = 4000,
        max_bytes: int = 8 * MIB,
    ) -> ToxicityModel:
        """Train on at most ``max_rows`` untruncated texts and ``max_bytes`` per class.

        Up to ``discount`` is subtracted from each count and moved to the backoff distribution. Labels other than 0
        and 1 are ignored. If either class has no examples, every text is scored with the toxic class prior.
        """
        if discount <= 0:
            raise ValueError("discount must be positive")
        labels = binary_labels(labels, label_column)
        sample = sample_labelled_documents(documents, labels, max_rows, max_bytes)
        sample = sample.withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(FOLDS)))
        *fold_models, models = _fit_models(sample, discount)
        return cls(
            models,
            _calibrate(
                *_out_of_fold_evidence(sample, fold_models),
                estimate_positive_prior(labels),
            ),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of every row in one pass without a shuffle.

        Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and the per-word
        log-likelihoods ``toxic_log_likelihood`` and ``ordinary_log_likelihood``. A text that is null or has no words
        gets 0 for both and a score of 0. Rows with null ids and duplicate rows are scored like any other row, extra
        columns are ignored, and empty input produces empty output.
        """
        model_bc = broadcast_with_classes(
            documents.sparkSession, (self.models, self.curve)
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            models, coefs = model_bc.value
            for batch in slice_batches(batches):
                log_likelihoods, evidence = models.compare(batch["text"])
                scores = sigmoid(
                    (_calibration_features(evidence) * coefs).sum(axis=1)
                ) * log_likelihoods.any(axis=1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": scores,
                        "predicted": (scores >= 0.5).astype(np.int32),
                        "toxic_log_likelihood": log_likelihoods[:, 1],
                        "ordinary_log_likelihood": log_likelihoods[:, 0],
                    }
                )

        return repartition_if_small(select_texts(documents)).mapInArrow(
            score_batches, SCORE_SCHEMA
        )
