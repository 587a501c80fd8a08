"""Brute-force Python reference implementations used to verify the Spark code."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq


def terms(text, analyzer):
    text = (text or "").lower()
    if analyzer.kind == "word":
        words = re.findall(r"\w\w+", text)
        return Counter(
            " ".join(words[i : i + n])
            for n in analyzer.sizes
            for i in range(len(words) - n + 1)
        )
    if analyzer.kind == "char":
        segments, term_counts = [re.sub(r"\s\s+", " ", text.strip())], Counter()
    else:
        segments = [f" {word} " for word in text.split()]
        term_counts = Counter(
            segment for segment in segments if len(segment) < analyzer.min_n
        )
    for segment, n in itertools.product(segments, analyzer.sizes):
        term_counts.update(segment[i : i + n] for i in range(len(segment) - n + 1))
    return term_counts


def tfidf_cosines(queries, documents, analyzer):
    doc_terms = [terms(text, analyzer) for text in documents]
    doc_freq = Counter(term for counts in doc_terms for term in counts)

    def vectorize(counts):
        weights = np.array(
            [
                counts[t] * (math.log((1 + len(documents)) / (1 + n)) + 1)
                for t, n in doc_freq.items()
            ]
        )
        return weights / (np.linalg.norm(weights) or 1)

    return (
        np.array([vectorize(terms(q, analyzer)) for q in queries])
        @ np.array(list(map(vectorize, doc_terms))).T
    )


def order(scores):
    """Return document indices sorted by descending score, breaking ties by index."""
    return sorted(
        range(len(scores)), key=lambda index: (-round(float(scores[index]), 9), index)
    )


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_unit_vectors(data_dir):
    """Return the valid declaration embeddings, L2-normalized and keyed by declaration ID."""
    records = read(data_dir, "declaration_vectors")
    vectors = {
        row["declaration_id"]: np.array(row["embedding"] or [], float)
        for row in records
    }
    return {
        k: v / np.linalg.norm(v)
        for k, v in vectors.items()
        if len(v) == 384 and np.isfinite(v).all() and v.any()
    }


def reciprocal_ranks(ranking_rows, labels):
    best_rr = {}
    for row in ranking_rows:
        if (
            row["rank"] is not None
            and 1 <= row["rank"] <= 10
            and row["regulation_id"] is not None
        ):
            pair = row["declaration_id"], row["regulation_id"]
            best_rr[pair] = max(best_rr.get(pair, 0), 1 / row["rank"])
    return np.array(
        [
            best_rr.get((label["declaration_id"], label["expected_regulation_id"]), 0.0)
            for label in labels
        ]
    )


def load_dev_labels(data_dir):
    return [
        row
        for row in read(data_dir, "label_sheet")
        if row["split"] == "dev" and row["confidence"] != "low"
    ]


def load_holdout_labels(data_dir):
    return [
        label for label in read(data_dir, "label_sheet") if label["split"] == "holdout"
    ]
