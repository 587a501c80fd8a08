"""Term counts, vocabularies and term weights. A texts DataFrame has the columns ``id`` and ``text``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmatch.functions.analyzers import WORDS, Analyzer
from tariffmatch.functions.binding import evaluate_once
from tariffmatch.functions.text import join_fields
from tariffmatch.operators.search.counting import count_terms
from tariffmatch.operators.search.vectors import (
    SPARSE_ENTRY_BYTES,
    split_batches_by_bytes,
)
from tariffmatch.runtime.sizing import (
    fits_broadcast,
    repartition_by_size,
    is_auto_broadcast,
    limit_arrow_batches,
    repartition_if_small,
)
from tariffmatch.runtime.skew import join_lookup, join_skewed
from tariffmatch.schema import require_columns


class Weighting(NamedTuple):
    """A scheme for converting term counts to weights.

    ``formula(count, idf, length)`` uses only arithmetic, so it works on both Spark columns and NumPy arrays.
    ``length`` is the document length in words, including repeats. It is intended only for word terms of corpus texts.
    """

    formula: Callable[[Any, Any, Any], Any]
    unit_length: bool = False


TFIDF = Weighting(lambda count, idf, length: count * idf, unit_length=True)
RAW_COUNT = Weighting(lambda count, idf, length: count * 1.0)


def build_texts(df: DataFrame, id_column: str, fields: Iterable[str]) -> DataFrame:
    """Build a texts DataFrame by concatenating ``fields``. Raises an error if a column is missing."""
    fields = list(fields)
    require_columns(df, [id_column, *fields])
    return df.select(F.col(id_column).alias("id"), join_fields(fields).alias("text"))


def explode_word_terms(texts: DataFrame, analyzer: Analyzer = WORDS) -> DataFrame:
    """Return one row of ``id`` and ``term`` per term occurrence, using a ``word`` analyzer."""
    return texts.select("id", F.explode(analyzer.tokens(F.col("text"))).alias("term"))


def _tokenize_texts(
    df: DataFrame, sources: Sequence[tuple[Analyzer, Column]], *passthrough: str
) -> DataFrame:
    limit_arrow_batches(df.sparkSession)
    tokens = (
        analyzer.tokens(text).alias(f"tokens_{index}")
        for index, (analyzer, text) in enumerate(sources)
    )
    row_bytes = (
        sum(analyzer.max_terms(text) for analyzer, text in sources) * SPARSE_ENTRY_BYTES
    )
    return repartition_if_small(df).select(
        *tokens, *passthrough, row_bytes.alias("row_bytes")
    )


def term_counts(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Count the terms in each text without shuffling them. Returns ``id``, ``term`` and ``term_count``.

    Character n-grams are counted per Arrow batch, because exploding and grouping them takes about five times as long.
    """
    if not analyzer.cuts_characters:
        occurrences = explode_word_terms(repartition_if_small(texts, "id"), analyzer)
        return occurrences.groupBy("id", "term").agg(F.count("*").alias("term_count"))

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            counts, terms = count_terms(batch.column(0), analyzer)
            text_ids = batch["id"].take(counts.row_numbers())
            term_freqs = counts.weights.astype(np.int64)
            yield pa.record_batch(
                {
                    "id": text_ids,
                    "term": terms.take(counts.terms),
                    "term_count": term_freqs,
                }
            )

    schema = f"id {texts.schema['id'].dataType.simpleString()}, term string, term_count bigint"
    return _tokenize_texts(texts, [(analyzer, F.col("text"))], "id").mapInArrow(
        count_partition_terms, schema
    )


def _sum_partial_frequencies(partial_counts: DataFrame, *keys: str) -> DataFrame:
    return partial_counts.groupBy(*keys).agg(
        F.sum("texts").alias("doc_freq"), F.sum("times").alias("occurrences")
    )


def multi_source_term_frequencies(
    df: DataFrame, sources: Sequence[tuple[Analyzer, Column]]
) -> DataFrame:
    """Compute :func:`term_frequencies` for several (analyzer, text) pairs in one scan, indexed by ``source``."""
    analyzers = [analyzer for analyzer, _ in sources]

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            for index, analyzer in enumerate(analyzers):
                counts, terms = count_terms(batch.column(index), analyzer)
                source = np.full(len(terms), index)
                term_freqs = np.bincount(counts.terms, counts.weights).astype(np.int64)
                yield pa.record_batch(
                    [source, terms, np.bincount(counts.terms), term_freqs], column_names
                )

    column_names = ["source", "term", "texts", "times"]
    partial_counts = _tokenize_texts(df, sources).mapInArrow(
        count_partition_terms, "source bigint, term string, texts bigint, times bigint"
    )
    return _sum_partial_frequencies(partial_counts, "source", "term")


def term_frequencies(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute the document frequency (``doc_freq``) and total count (``occurrences``) of each ``term``.

    Both are pre-aggregated within each task, so only partial vocabularies are shuffled.
    """
    if analyzer.cuts_characters:
        return multi_source_term_frequencies(texts, [(analyzer, F.col("text"))]).drop(
            "source"
        )
    # Explode each text's distinct terms followed by all its terms in one pass; the position distinguishes the two.
    is_distinct = (F.col("position") < F.col("distinct_terms")).cast("int")
    partial_counts = (
        repartition_if_small(texts)
        .select(evaluate_once(analyzer.tokens(F.col("text"))).alias("all"))
        .withColumn("distinct", F.array_distinct("all"))
        .withColumn("distinct_terms", F.size("distinct"))
        .select(
            "distinct_terms",
            F.posexplode(F.concat("distinct", "all")).alias("position", "term"),
        )
        .select("term", is_distinct.alias("texts"), (1 - is_distinct).alias("times"))
    )
    return _sum_partial_frequencies(partial_counts, "term")


def smoothed_idf(corpus_size: int) -> Column:
    """Return ln((1 + N) / (1 + ``doc_freq``)) + 1, where N is the corpus size including empty texts."""
    return (F.log((1.0 + corpus_size) / (1 + F.col("doc_freq"))) + 1).alias("idf")


def fit_idf(
    corpus: DataFrame, analyzer: Analyzer, corpus_size: int | None = None
) -> DataFrame:
    """Build the corpus vocabulary: ``term``, ``doc_freq`` and :func:`smoothed_idf`.

    Pass ``corpus_size``, if known, to avoid counting the corpus.
    """
    num_docs = corpus.count() if corpus_size is None else corpus_size
    return term_frequencies(corpus, analyzer).select(
        "term", "doc_freq", smoothed_idf(num_docs)
    )


def term_weights(
    texts: DataFrame,
    analyzer: Analyzer,
    vocabulary: DataFrame,
    weighting: Weighting = TFIDF,
) -> DataFrame:
    """Compute each text's term weights: ``id``, ``term``, ``weight`` and any extra ``vocabulary`` columns.

    Out-of-vocabulary terms are dropped before the weights are normalized.
    """
    text_window = Window.partitionBy("id")
    counts = term_counts(texts, analyzer)
    use_broadcast = is_auto_broadcast(vocabulary) or fits_broadcast(vocabulary)
    joined = (
        counts.join(F.broadcast(vocabulary), "term")
        if use_broadcast
        else join_skewed(counts, vocabulary, ["term"])
    )
    if weighting.unit_length and (analyzer.cuts_characters or not use_broadcast):
        joined = repartition_by_size(joined, "id")
    weight = weighting.formula(
        F.col("term_count"), F.col("idf"), F.sum("term_count").over(text_window)
    )
    weighted = joined.withColumn("weight", weight)
    if weighting.unit_length:
        l2_norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(text_window))
        weighted = weighted.withColumn("weight", F.col("weight") / l2_norm)
    extra_columns = [
        name for name in vocabulary.columns if name not in ("term", "doc_freq", "idf")
    ]
    return weighted.select("id", "term", "weight", *extra_columns)


def shared_terms(
    matches: DataFrame, query_weights: DataFrame, document_weights: DataFrame
) -> DataFrame:
    """Return each shared term's score contribution per (``declaration_id``, ``regulation_id``) in ``matches``."""
    queries = query_weights.select(
        F.col("id").alias("declaration_id"),
        "term",
        F.col("weight").alias("query_weight"),
    )
    documents = document_weights.select(
        F.col("id").alias("regulation_id"),
        "term",
        F.col("weight").alias("document_weight"),
    )
    matched = queries.join(
        matches.select("declaration_id", "regulation_id"), "declaration_id"
    )
    return join_lookup(matched, documents, ["regulation_id", "term"]).select(
        "declaration_id",
        "term",
        "regulation_id",
        "query_weight",
        "document_weight",
        (F.col("query_weight") * F.col("document_weight")).alias("contribution"),
    )


def vocabulary_gaps(
    queries: DataFrame, documents: DataFrame, context: DataFrame
) -> DataFrame:
    """Return query words missing from all documents, with their frequencies and whether they occur in ``context``."""
    doc_terms, context_terms = (
        explode_word_terms(repartition_if_small(texts)).select("term").distinct()
        for texts in (documents, context)
    )
    return (
        term_frequencies(queries, WORDS)
        .join(doc_terms, "term", "left_anti")
        .join(context_terms.withColumn("in_context", F.lit(True)), "term", "left")
        .select(
            F.col("term").alias("word"),
            F.col("doc_freq").alias("n_declarations"),
            F.col("occurrences").alias("n_occurrences"),
            F.col("in_context").isNotNull().alias("in_context"),
        )
    )
