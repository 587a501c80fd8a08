"""Shared training utilities for the classifiers: fold assignment, label preparation and bounded sampling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmatch.llm.words import select_texts
from tariffmatch.runtime.workspace import store


def assign_fold(n_folds: int) -> Column:
    """Return each document's fold: the CRC-32 of its id as a decimal string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for rows with a non-null id and a label of 0 or 1."""
    typed_df = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(column).cast("int").alias("label"),
    )
    return typed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated texts, at most ``max_rows`` and ``max_bytes`` per label, as ``doc_id, text, label``.

    Sampling uses a hash of the id, so it is independent of partitioning. The small labels table is counted first to
    derive a hash threshold that prefilters candidates, so little more than the sample is ever shuffled. Texts are
    deduplicated within each label.
    """
    if max_rows < 1 or max_bytes < 1:
        raise ValueError("the bounds of the sample must be positive")
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    with_counts = labels.select("doc_id", "label").join(
        F.broadcast(labels.groupBy("label").count()), "label"
    )
    expected_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    candidates = (
        with_counts.filter(expected_rank < 1.2 * max_rows + 100)
        .drop("count")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(*sort_keys))
    sampled_labels = (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= max_rows)
        .drop("place")
    )
    texts = (
        select_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .fillna({"text": ""})
    )
    text_bytes = F.octet_length("text")
    texts = (
        texts.filter(text_bytes <= max_bytes)
        .groupBy("label", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy(*sort_keys)
    )
    sample = texts.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    n_partitions = documents.sparkSession.sparkContext.defaultParallelism
    return store(sample.select("doc_id", "text", "label").repartition(n_partitions))


def estimate_positive_prior(labels: DataFrame) -> float:
    """Return the fraction of positive labels, smoothed so that it is never 0 or 1 and is below 0.5 for empty input."""
    n_positive, n_rows = labels.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    return (n_positive + 0.4) / (n_rows + 1)


def importance_weights(sampled_labels: np.ndarray, prior: float) -> np.ndarray:
    """Return sample weights that make the weighted positive rate equal ``prior``. Both labels must be present."""
    class_frequencies = np.bincount(sampled_labels) / len(sampled_labels)
    return (np.array([1 - prior, prior]) / class_frequencies)[sampled_labels]
