"""A quality classifier: random-indexing word vectors, pooled per document and fed to a small calibrated network.

Each term has a sparse random signature. Its vector is that signature plus the normalized sum of its neighbours'
signatures across the corpus (Kanerva et al., 2000), so terms that occur in similar contexts get similar vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.arrays import (
    HashIndex,
    list_array_to_matrix,
    matrix_to_list_array,
    mix64,
    run_boundaries,
)
from tariffmatch.llm.network import MLPClassifier
from tariffmatch.llm.training import (
    binary_labels,
    sample_labelled_documents,
    estimate_positive_prior,
)
from tariffmatch.llm.vocabulary import frequent_words
from tariffmatch.llm.words import TokenizedTexts, slice_batches, select_texts
from tariffmatch.runtime.session import broadcast_with_classes
from tariffmatch.runtime.sizing import MIB, repartition_if_small

SUFFIX_BITS = 11
SIGNS = (1, -1, 1, -1)


class TermVocabulary:
    """Maps frequent words, with case and punctuation, to unique term ids. Other words are hashed by suffix."""

    def __init__(self, frequent_hashes: np.ndarray) -> None:
        self._index = HashIndex(frequent_hashes)
        self._frequent = len(frequent_hashes)
        self.size = len(frequent_hashes) + (1 << SUFFIX_BITS)

    def of(self, words: TokenizedTexts) -> np.ndarray:
        term_ids = self._index.find(words.hashes()).astype(np.int64)
        oov_indices = np.flatnonzero(term_ids < 0)
        data = np.frombuffer(words.data, np.uint8)
        last_pos = words.ends[oov_indices] - 1
        suffixes = (
            data[np.maximum(last_pos - 1, words.starts[oov_indices])].astype(np.uint64)
            << 8
            | data[last_pos]
        )
        term_ids[oov_indices] = self._frequent + (mix64(suffixes) >> (64 - SUFFIX_BITS))
        return term_ids


def _sum_contexts(
    texts: DataFrame,
    vocabulary: TermVocabulary,
    signature_indices: np.ndarray,
    dimensions: int,
) -> np.ndarray:
    """For each term, sum the signatures of its left and right neighbours over all occurrences."""
    lookup_bc = broadcast_with_classes(
        texts.sparkSession, (vocabulary, signature_indices)
    )

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, signature_indices = lookup_bc.value
        sums = np.zeros((vocabulary.size, dimensions), np.int64)
        for batch in slice_batches(batches):
            words = TokenizedTexts.split(batch["text"])
            term_ids = vocabulary.of(words)
            previous_ids = words.shifted(term_ids, -1)
            pairs = term_ids[previous_ids >= 0], previous_ids[previous_ids >= 0]
            for centre, neighbour in (pairs, pairs[::-1]):
                row_offsets = centre * dimensions
                for sign, indices in zip(SIGNS, signature_indices):
                    np.add.at(sums.ravel(), row_offsets + indices.take(neighbour), sign)
        nonzero_terms = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"term": nonzero_terms, "sums": matrix_to_list_array(sums[nonzero_terms])}
        )

    partial_sums = texts.select("text").mapInArrow(
        sum_partition, "term bigint, sums array<bigint>"
    )
    sums = F.array(*(F.sum(F.col("sums")[dim]) for dim in range(dimensions)))
    totals = partial_sums.groupBy("term").agg(sums.alias("sums")).toArrow()
    contexts = np.zeros((vocabulary.size, dimensions))
    contexts[totals["term"].to_numpy()] = list_array_to_matrix(
        totals["sums"], dimensions
    )
    return contexts


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings, where ``table[:, term]`` is the unit-length vector of a term."""

    terms: TermVocabulary
    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return len(self.table) + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: the mean word vector, its L2 norm, the type-token ratio and ln(1 + word count)."""
        words = TokenizedTexts.split(texts)
        keys = np.sort(words.texts << 32 | self.terms.of(words))
        bounds = run_boundaries(keys)
        keys = keys[bounds[:-1]]
        term_freqs = np.diff(bounds).astype(np.float32)
        term_ids = keys & 0xFFFFFFFF
        text_bounds = run_boundaries(keys >> 32)
        counts = words.counts[words.counts > 0]
        means = (
            np.array(
                [
                    np.add.reduceat(row.take(term_ids) * term_freqs, text_bounds[:-1])
                    for row in self.table
                ]
            )
            / counts
        )
        pooled = np.zeros((len(texts), self.pooled_width))
        text_stats = [
            np.linalg.norm(means, axis=0),
            np.diff(text_bounds) / counts,
            np.log1p(counts),
        ]
        pooled[words.counts > 0] = np.vstack([means, *text_stats]).T
        return pooled


def fit_word_vectors(
    documents: DataFrame,
    dimensions: int = 48,
    min_frequency: float = 2e-5,
    seed: int = 0,
) -> WordVectors:
    """Fit word vectors on the full corpus. At most ``1 / min_frequency`` words get their own term id."""
    if dimensions < len(SIGNS):
        raise ValueError(f"dimensions must be at least {len(SIGNS)}")
    texts = repartition_if_small(select_texts(documents))
    vocabulary = TermVocabulary(
        frequent_words(texts, TokenizedTexts.split, min_frequency)
    )
    signature_indices = (
        np.random.default_rng(seed)
        .random((dimensions, vocabulary.size))
        .argsort(axis=0)[: len(SIGNS)]
        .copy()
    )
    signatures = np.zeros((vocabulary.size, dimensions))
    np.put_along_axis(signatures, signature_indices.T, SIGNS, axis=1)
    vectors = _l2_normalize(
        _l2_normalize(signatures)
        + _l2_normalize(_sum_contexts(texts, vocabulary, signature_indices, dimensions))
    )
    return WordVectors(vocabulary, np.ascontiguousarray(vectors.T, np.float32))


@dataclass(frozen=True)
class QualityModel:
    """A document quality model: word vectors and a classifier over their pooled features."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        vectors: WordVectors | None = None,
        hidden_size: int = 32,
        max_rows: int = 5000,
        max_bytes: int = 32 * MIB,
        seed: int = 0,
    ) -> QualityModel:
        """Fit word vectors on all documents, unless provided, and train the classifier on a labelled sample.

        The sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` per class. Labels other than 0 and 1
        are ignored. If either class is missing, the classifier always predicts the positive rate of the labels.
        """
        vectors = vectors or fit_word_vectors(documents, seed=seed)
        vectors_bc = broadcast_with_classes(documents.sparkSession, vectors)

        def extract_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                features = matrix_to_list_array(vectors_bc.value.pool(batch["text"]))
                yield pa.record_batch(
                    {
                        "luck": batch["luck"],
                        "label": batch["label"],
                        "features": features,
                    }
                )

        labels = binary_labels(labels, label_column)
        sample = sample_labelled_documents(
            documents, labels, max_rows, max_bytes
        ).withColumn("luck", F.xxhash64("label", "text"))
        rows = (
            sample.mapInArrow(
                extract_features, "luck bigint, label int, features array<double>"
            )
            .toArrow()
            .sort_by("luck")
        )
        features = list_array_to_matrix(rows["features"], vectors.pooled_width)
        return cls(
            vectors,
            MLPClassifier.fit(
                features,
                rows["label"].to_numpy(),
                estimate_positive_prior(labels),
                hidden_size,
                seed,
            ),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for every row, without a shuffle.

        Texts are pooled without truncation; null texts and texts with no words score 0. Null ids and duplicate rows
        are scored like any other row, extra columns are ignored, and empty input yields empty output.
        """
        model_bc = broadcast_with_classes(
            documents.sparkSession, (self.vectors, self.network)
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vectors, network = model_bc.value
            for batch in slice_batches(batches):
                features = vectors.pool(batch["text"])
                scores = network.probabilities(features).round(12) * features.any(
                    axis=1
                )
                predicted = (scores >= 0.5).astype(np.int32)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "predicted": predicted}
                )

        return repartition_if_small(select_texts(documents)).mapInArrow(
            score_batches, "doc_id bigint, score double, predicted int"
        )
