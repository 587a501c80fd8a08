"""Sparse text vectors over a fitted vocabulary, built with the cheapest strategy for the vocabulary's size.

1. If the vocabulary fits in a broadcast, terms are looked up inside the scoring task.
2. A sharded corpus only needs the query terms, which often fit in a broadcast when the full vocabulary does not.
   BM25 then needs no shuffle; cosine similarity also needs the document norms, which cost one join.
3. Otherwise, the terms of both sides are joined to the vocabulary and the vectors are persisted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.analyzers import Analyzer
from tariffmatch.functions.text import join_fields
from tariffmatch.operators.search.counting import count_terms
from tariffmatch.operators.search.matrices import SparseRows
from tariffmatch.operators.search.rankers import FittedScorer
from tariffmatch.operators.search.vectors import (
    SPARSE_ENTRY_BYTES,
    SPARSE_VECTOR,
    Channel,
    Vectorizer,
)
from tariffmatch.operators.terms import (
    Weighting,
    term_frequencies,
    term_weights,
    build_texts,
)
from tariffmatch.runtime.sizing import fits_broadcast
from tariffmatch.runtime.workspace import materialize, store
from tariffmatch.schema import require_columns


@dataclass(frozen=True, eq=False)
class TermVectors(FittedScorer):
    """A fitted scorer that represents texts as sparse vectors of term weights.

    ``vocabulary`` has ``term`` and ``idf`` columns, plus a stable ``term_number`` if vectors are reused across
    sessions. It must be a persisted table unless ``is_small`` guarantees that it can be broadcast.
    ``norms`` holds precomputed document norms, which account for terms filtered out of the vocabulary.
    """

    corpus: DataFrame
    fields: Sequence[str]
    analyzer: Analyzer
    vocabulary: DataFrame
    of_queries: Weighting
    of_documents: Weighting
    is_small: bool = False
    norms: DataFrame | None = None

    def may_fit_broadcast(self) -> bool:
        return self._shared is not None

    def corpus_channel(self) -> Channel:
        return self._corpus_channel

    def query_channel(self, queries: DataFrame, fields: Sequence[str]) -> Channel:
        return self._channel(queries, fields, self.of_queries)

    def for_shards(self, queries: DataFrame, fields: Sequence[str]) -> FittedScorer:
        needs_norms = self.of_documents.unit_length
        if needs_norms and self.may_fit_broadcast():
            return self
        pruned = self.narrowed(queries, fields)
        if not pruned.may_fit_broadcast():
            return self
        return replace(pruned, norms=self._document_norms) if needs_norms else pruned

    def narrowed(self, queries: DataFrame, fields: Sequence[str]) -> TermVectors:
        """Return a copy with the vocabulary filtered to the terms in ``queries``."""
        query_terms = term_frequencies(
            build_texts(queries, "id", fields), self.analyzer
        )
        return replace(
            self,
            vocabulary=materialize(
                self.vocabulary.join(query_terms, "term", "left_semi")
            ),
        )

    @cached_property
    def _shared(self) -> Broadcast | None:
        if not (self.is_small or fits_broadcast(self.vocabulary)):
            return None
        return self.corpus.sparkSession.sparkContext.broadcast(
            self.vocabulary.toArrow().sort_by("term")
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        if "term_number" in self.vocabulary.columns:
            return self.vocabulary
        return store(
            self.vocabulary.withColumn("term_number", F.monotonically_increasing_id())
        )

    @cached_property
    def _document_norms(self) -> DataFrame:
        unnormalized = self.of_documents._replace(unit_length=False)
        weights = term_weights(
            build_texts(self.corpus, "id", self.fields),
            self.analyzer,
            self.vocabulary,
            unnormalized,
        )
        return store(
            weights.groupBy("id").agg(
                F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")
            )
        )

    @cached_property
    def _corpus_channel(self) -> Channel:
        return self._channel(self.corpus, self.fields, self.of_documents, self.norms)

    def _channel(
        self,
        df: DataFrame,
        fields: Sequence[str],
        weighting: Weighting,
        norms: DataFrame | None = None,
    ) -> Channel:
        require_columns(df, fields)
        if self._shared is not None:
            text = join_fields(fields)
            factory = partial(_make_vectorizer, self._shared, self.analyzer, weighting)
            source = F.struct(
                self.analyzer.tokens(text).alias("tokens"),
                *([] if norms is None else [norms["norm"]]),
            )
            return Channel(
                source,
                factory,
                SPARSE_VECTOR,
                self.analyzer.max_terms(text) * SPARSE_ENTRY_BYTES,
                norms,
            )

        entries = F.sort_array(F.collect_list(F.struct("term_number", "weight")))
        vector = F.struct(
            entries["term_number"].alias("terms"), entries["weight"].alias("weights")
        )
        weights = term_weights(
            build_texts(df, "id", fields), self.analyzer, self._numbered, weighting
        )
        empty_vector = F.struct(F.array(), F.array()).cast(SPARSE_VECTOR)
        return Channel.of_table(
            weights.groupBy("id").agg(vector.alias("vector")),
            SPARSE_VECTOR,
            empty_vector,
        )


def _make_vectorizer(
    vocabulary: Broadcast, analyzer: Analyzer, weighting: Weighting
) -> Vectorizer:
    terms = vocabulary.value["term"].combine_chunks().cast(pa.string())
    idf = vocabulary.value["idf"].to_numpy()
    term_ids = (
        vocabulary.value["term_number"].to_numpy()
        if "term_number" in vocabulary.value.column_names
        else None
    )

    def vectorize(source: pa.Array) -> SparseRows:
        tokens, *precomputed_norms = source.flatten()
        counts, _ = count_terms(tokens, analyzer, terms)
        row_idx = counts.row_numbers()
        weights = weighting.formula(
            counts.weights,
            idf[counts.terms],
            pc.list_value_length(tokens).to_numpy()[row_idx],
        )
        if weighting.unit_length:
            norms = (
                precomputed_norms[0].to_numpy(zero_copy_only=False)
                if precomputed_norms
                else np.sqrt(np.bincount(row_idx, weights**2))
            )
            weights = weights / norms[row_idx]
        return counts._replace(
            terms=counts.terms if term_ids is None else term_ids[counts.terms],
            weights=weights,
        )

    return vectorize
