"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language so that different scripts and registers are not averaged together. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is unusually low.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    list_sums,
    owners,
    run_boundaries,
)
from tariffmatch.llm.training import sample_labelled_documents
from tariffmatch.llm.words import joined, slice_batches, sanitized_text, select_texts
from tariffmatch.operators.partial_sums import sum_over_rows
from tariffmatch.runtime.session import broadcast_with_classes
from tariffmatch.runtime.sizing import MIB, repartition_if_small

UNDETERMINED = "und"
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
SHORTEST_GRAM, LONGEST_GRAM = 2, 3
# The 32-bit golden-ratio multiplier.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LENGTH_BUCKETS = 32
KMEANS_ITERATIONS = 12
MAX_LANGUAGES = 256
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout. Text ``t`` has the features and weights in ``bounds[t]:bounds[t + 1]``."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray

    def dot(self, dense_rows: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                list_sums(row.take(self.features) * self.weights, self.bounds)
                for row in dense_rows
            ]
        )


def _count_char_ngrams(texts: pa.Array) -> SparseVectors:
    """Count hashed, lowercased character n-grams per text, treating each run of non-letters as one separator."""
    data, _ = joined(texts, b" ")
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_map = np.zeros(alphabet[-1] + 1, np.uint32)
    lowercase_map[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, alphabet)
    ]
    chars = np.concatenate([lowercase_map[:1], lowercase_map.take(code_points)])
    is_letter = chars > 0
    sizes = pc.utf8_length(texts).fill_null(0).to_numpy() + 1
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, sizes
    )

    # An n-gram is confined to one word and its surrounding separators, so it never crosses into the next text.
    keys = []
    hashes = (chars + 1) * HASH_MULTIPLIER
    within_word = is_letter[:-1] | is_letter[1:]
    for order in range(2, LONGEST_GRAM + 1):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + chars[order - 1 :]) * HASH_MULTIPLIER
        if order > 2:
            within_word = within_word[:-1] & is_letter[order - 2 : -1]
        if order >= SHORTEST_GRAM:
            keys.append(
                (row_prefixes[: len(hashes)] | hashes >> (32 - FEATURE_BITS))[
                    within_word
                ]
            )
    keys = np.sort(np.concatenate(keys))
    bounds = run_boundaries(keys)
    keys = keys[bounds[:-1]]
    return SparseVectors(
        features=(keys & (FEATURES - 1)).astype(np.int64),
        weights=np.diff(bounds).astype(np.float32),
        bounds=np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        ),
        letters=np.add.reduceat(
            is_letter[1:], np.cumsum(sizes) - sizes, dtype=np.int32
        ),
    )


def _vectorize(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    ngrams = _count_char_ngrams(texts)
    weights = np.sqrt(ngrams.weights) * idf.take(ngrams.features)
    norms = np.sqrt(list_sums(weights * weights, ngrams.bounds))
    return ngrams._replace(weights=weights / np.repeat(norms, np.diff(ngrams.bounds)))


def _fit_idf(texts: DataFrame) -> np.ndarray:
    def count_document_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        partial_counts = (
            np.bincount(_count_char_ngrams(chunk["text"]).features, minlength=FEATURES)
            for chunk in slice_batches([batch])
        )
        return np.append(sum(partial_counts, np.zeros(FEATURES)), len(batch))

    counts = sum_over_rows(
        texts.select("text"), count_document_frequencies, FEATURES + 1
    )
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)


def _spherical_k_means(vectors: SparseVectors, n_clusters: int) -> np.ndarray:
    """Fit centroids, initializing from the first rows. Rows must be in random order. Empty clusters are dropped."""
    row_ids = owners(np.diff(vectors.bounds))
    assignments = np.minimum(np.arange(len(vectors.letters)), n_clusters - 1)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.bincount(
            assignments[row_ids] * FEATURES + vectors.features,
            vectors.weights,
            n_clusters * FEATURES,
        )
        sums = sums.reshape(n_clusters, FEATURES)[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments, previous_assignments = (
            vectors.dot(centroids).argmax(axis=1),
            assignments,
        )
        if np.array_equal(assignments, previous_assignments):
            break
    return centroids


def _fit_centroids(sample: DataFrame, idf: np.ndarray, n_clusters: int) -> pa.Table:
    def cluster_language(rows: pa.Table) -> pa.Table:
        chunk_vectors = [
            _vectorize(chunk["text"], idf)
            for chunk in slice_batches(rows.sort_by("luck").to_batches())
        ]
        features, weights, _, letter_counts = map(np.concatenate, zip(*chunk_vectors))
        bounds = np.cumsum(
            np.concatenate(
                [[0], *(np.diff(vectors.bounds) for vectors in chunk_vectors)]
            )
        )
        centroids = _spherical_k_means(
            SparseVectors(features, weights, bounds, letter_counts), n_clusters
        )
        return pa.table(
            {
                "label": pa.repeat(rows["label"][0], len(centroids)),
                "centroid": matrix_to_list_array(centroids),
            }
        )

    def drop_texts_without_letters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            chunk.filter(_count_char_ngrams(chunk["text"]).letters > 0)
            for chunk in slice_batches(batches)
        )

    valid_df = sample.mapInArrow(drop_texts_without_letters, sample.schema).withColumn(
        "luck", F.xxhash64("doc_id", "text")
    )
    centroids = valid_df.groupBy("label").applyInArrow(
        cluster_language, "label string, centroid array<float>"
    )
    return centroids.toArrow().sort_by("label")


@dataclasses.dataclass(frozen=True)
class NearestCentroid:
    """A nearest-centroid classifier in which centroid ``i`` belongs to ``languages[owner[i]]``.

    ``floors`` holds the cosine similarity rejection threshold for each language and length bucket.
    """

    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language index, cosine similarity and length bucket (0 if it has no letters)."""
        vectors = _vectorize(texts, self.idf)
        length_bucket = np.frexp(vectors.letters)[1]
        undetermined = len(self.languages) - 1
        if not len(self.centroids):
            return (
                np.full(len(texts), undetermined),
                np.zeros(len(texts)),
                length_bucket,
            )
        similarities = vectors.dot(self.centroids).astype(float)
        language = np.where(
            length_bucket > 0, self.owner[similarities.argmax(axis=1)], undetermined
        )
        return language, np.minimum(similarities.max(axis=1), 1), length_bucket

    def judge(self, texts: pa.Array) -> pa.StructArray:
        language, similarity, length_bucket = self.nearest(texts)
        is_low_similarity = (similarity <= self.floors[language, length_bucket]) & bool(
            len(self.centroids)
        )
        fields = [
            pa.array(self.languages).take(language),
            similarity,
            is_low_similarity | (length_bucket == 0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])


def _fit_rejection_thresholds(
    texts: DataFrame, classifier: NearestCentroid, tolerance: float
) -> np.ndarray:
    broadcast_classifier = broadcast_with_classes(texts.sparkSession, classifier)
    n_bins = classifier.floors.size

    def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((3, n_bins))
        for chunk in slice_batches([batch]):
            language, similarity, length_bucket = broadcast_classifier.value.nearest(
                chunk["text"]
            )
            sums += [
                np.bincount(
                    language * LENGTH_BUCKETS + length_bucket, similarity**n, n_bins
                )
                for n in range(3)
            ]
        return sums.ravel()

    count, total, sum_squares = sum_over_rows(
        texts.select("text"), sum_moments, 3 * n_bins
    ).reshape(3, *classifier.floors.shape)
    mean = total / np.maximum(count, 1)
    stddev = np.sqrt(np.maximum(sum_squares / np.maximum(count, 1) - mean**2, 0))
    thresholds = np.maximum(np.minimum(tolerance * mean, mean - 3 * stddev), 0)
    # Forward-fill: an empty length bucket uses the threshold of the nearest shorter bucket that has examples.
    fill_indices = np.maximum.accumulate(
        np.where(count > 0, np.arange(LENGTH_BUCKETS), 0), axis=1
    )
    return np.take_along_axis(thresholds, fill_indices, axis=1)


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Fits a nearest-centroid language classifier and applies it to DataFrames."""

    classifier: NearestCentroid

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        label_column: str = "lang",
        centroids: int = 4,
        tolerance: float = 0.5,
        max_rows: int = 1000,
        max_bytes: int = 4 * MIB,
    ) -> LanguageModel:
        """Train on the rows whose ``label_column`` is not null. Supports up to 256 languages.

        Each language gets up to ``centroids`` centroids, fitted on a sample of its untruncated texts capped at
        ``max_rows`` and ``max_bytes``. IDF weights and rejection thresholds use all labelled rows. Short texts are
        less similar to every centroid than long ones, so thresholds are set per language and log2 length bucket.
        Each is the lower of ``tolerance`` times the mean cosine similarity and that mean minus three standard
        deviations.
        """
        if centroids < 1 or not 0 <= tolerance <= 1:
            raise ValueError(
                "centroids must be positive, and tolerance between 0 and 1"
            )
        labelled = select_texts(
            documents, F.col(label_column).cast("string").alias("label")
        ).dropna(subset="label")
        if labelled.select("label").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} holds more than {MAX_LANGUAGES} languages"
            )
        idf = _fit_idf(repartition_if_small(labelled))
        centroid_table = _fit_centroids(
            sample_labelled_documents(labelled, labelled, max_rows, max_bytes),
            idf,
            centroids,
        )
        languages, centroid_labels = np.unique(
            centroid_table["label"].to_numpy(), return_inverse=True
        )
        zero_thresholds = np.zeros((len(languages) + 1, LENGTH_BUCKETS))
        vectors = list_array_to_matrix(centroid_table["centroid"], FEATURES)
        classifier = NearestCentroid(
            idf,
            vectors,
            centroid_labels,
            [*map(str, languages), UNDETERMINED],
            zero_thresholds,
        )
        return cls(
            dataclasses.replace(
                classifier,
                floors=_fit_rejection_thresholds(
                    repartition_if_small(labelled), classifier, tolerance
                ),
            )
        )

    def _answer(self, documents: DataFrame) -> Column:
        broadcast_classifier = broadcast_with_classes(
            documents.sparkSession, self.classifier
        )

        @F.arrow_udf(PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = slice_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [broadcast_classifier.value.judge(chunk["text"]) for chunk in chunks]
            )

        return predict_language(sanitized_text(documents))

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` per row, without a shuffle.

        Texts that are null or have no letters are labelled ``und``, score 0 and are rejected. All other texts get
        the nearest language even when rejected; ties go to the language that sorts first. If the model has no
        centroids, these texts are labelled ``und`` but not rejected. Null ids and duplicate rows are scored like
        any other row, long texts are not truncated, extra columns are ignored, and empty input gives empty output.
        """
        predictions = repartition_if_small(
            documents.select("doc_id", "text")
        ).withColumn("answer", self._answer(documents))
        return predictions.select("doc_id", "answer.*")

    def accepted(self, documents: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`predict` rejects, preserving all columns."""
        return documents.filter(~self._answer(documents)["rejected"])
