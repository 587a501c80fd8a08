"""Relevance scorers: TF-IDF cosine similarity, BM25 and embedding cosine similarity."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.analyzers import WORDS, Analyzer
from tariffmatch.functions.text import join_fields, search_text
from tariffmatch.operators.embedding import PASSAGE_PREFIX, QUERY_PREFIX, Encoder
from tariffmatch.operators.search.corpus import Corpus, TermSource
from tariffmatch.operators.search.matrices import unit_vectors
from tariffmatch.operators.search.rankers import FittedScorer, Scorer
from tariffmatch.operators.search.term_vectors import TermVectors
from tariffmatch.operators.search.vectors import (
    DENSE_VECTOR,
    SPARSE_ENTRY_BYTES,
    Channel,
    VectorTable,
)
from tariffmatch.operators.terms import RAW_COUNT, TFIDF, Weighting, smoothed_idf
from tariffmatch.schema import require_columns

DOCUMENT_FIELDS = ("description",)


class _TermScorer(Scorer):
    """Base class for scorers over the terms that ``analyzer`` extracts from a document's concatenated ``fields``."""

    analyzer: Analyzer = WORDS
    fields: tuple[str, ...]

    @property
    def term_sources(self) -> list[TermSource]:
        return [TermSource(self.analyzer, self.fields)]

    def vector_bytes(self, documents: DataFrame) -> Column:
        require_columns(documents, self.fields)
        return self.analyzer.max_terms(join_fields(self.fields)) * SPARSE_ENTRY_BYTES


@dataclass(frozen=True)
class TfIdf(_TermScorer):
    """TF-IDF cosine similarity over the corpus vocabulary. A document's text is its concatenated ``fields``."""

    analyzer: Analyzer = WORDS
    fields: tuple[str, ...] = DOCUMENT_FIELDS

    def fit(self, corpus: Corpus) -> FittedScorer:
        frequencies, is_small = corpus.frequencies[self.analyzer, self.fields]
        vocabulary = frequencies.select("term", smoothed_idf(corpus.size))
        return TermVectors(
            corpus.documents,
            self.fields,
            self.analyzer,
            vocabulary,
            TFIDF,
            TFIDF,
            is_small,
        )


@dataclass(frozen=True)
class Bm25(_TermScorer):
    """Okapi BM25 over word tokens.

    A word in more than half of the documents would get a negative IDF; it gets ``common_word_share`` times the
    mean IDF of the vocabulary instead.
    """

    k1: float = 1.5
    b: float = 0.75
    fields: tuple[str, ...] = DOCUMENT_FIELDS
    common_word_share: float = 0.25

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 1:
            raise ValueError("k1 must not be negative, and b must be between 0 and 1")

    def fit(self, corpus: Corpus) -> FittedScorer:
        frequencies, is_small = corpus.frequencies[WORDS, self.fields]
        raw_idf = F.log(
            (corpus.size + 0.5 - F.col("doc_freq")) / (F.col("doc_freq") + 0.5)
        )
        mean_idf, total_tokens = frequencies.agg(
            F.avg(raw_idf), F.sum("occurrences")
        ).first()
        idf = F.when(raw_idf >= 0, raw_idf).otherwise(
            self.common_word_share * (mean_idf or 0.0)
        )

        k1 = self.k1
        b = self.b
        mean_length = (total_tokens or 1) / corpus.size
        bm25_weighting = Weighting(
            lambda count, idf, length: idf
            * count
            * (k1 + 1)
            / (count + k1 * (1 - b + b * length / mean_length))
        )
        vocabulary = frequencies.select("term", idf.alias("idf"))
        return TermVectors(
            corpus.documents,
            self.fields,
            WORDS,
            vocabulary,
            RAW_COUNT,
            bm25_weighting,
            is_small,
        )


@dataclass(frozen=True)
class Dense(Scorer):
    """Cosine similarity of the ``encoder`` embeddings of the prefixed query and document texts."""

    encoder: Encoder
    fields: tuple[str, ...] = DOCUMENT_FIELDS
    query_prefix: str = QUERY_PREFIX
    passage_prefix: str = PASSAGE_PREFIX

    def __post_init__(self) -> None:
        if self.encoder is None:
            raise ValueError("semantic ranking needs an encoder")

    def fit(self, corpus: Corpus) -> FittedScorer:
        def build_channel(prefix: str, df: DataFrame, fields: Sequence[str]) -> Channel:
            require_columns(df, fields)
            return self.encoder.channel(
                df, F.concat(F.lit(prefix), search_text(fields))
            )

        corpus_channel = build_channel(
            self.passage_prefix, corpus.documents, self.fields
        )
        return _FittedEncoderScorer(
            corpus_channel, partial(build_channel, self.query_prefix), corpus.documents
        )

    def vector_bytes(self, documents: DataFrame) -> Column:
        require_columns(documents, self.fields)
        return F.lit(self.encoder.dimensions * 8)


@dataclass(frozen=True)
class StoredVectors(Scorer):
    """Cosine similarity of precomputed query and document vectors in ``column``.

    The vectors must be finite and have the same dimension.
    """

    column: str = "embedding"

    def fit(self, corpus: Corpus) -> FittedScorer:
        def build_channel(df: DataFrame, fields: Sequence[str] = ()) -> Channel:
            require_columns(df, [self.column])
            return Channel.of_column(F.col(self.column), DENSE_VECTOR, unit_vectors)

        return PrecomputedVectorScorer(build_channel(corpus.documents), build_channel)

    def vector_bytes(self, documents: DataFrame) -> Column:
        require_columns(documents, [self.column])
        return F.size(self.column) * 8


@dataclass(frozen=True, eq=False)
class PrecomputedVectorScorer(FittedScorer):
    """A scorer that needs no corpus statistics. Wraps a corpus channel and a query channel factory."""

    of_corpus: Channel
    of_queries: Callable[[DataFrame, Sequence[str]], Channel]

    def corpus_channel(self) -> Channel:
        return self.of_corpus

    def query_channel(self, queries: DataFrame, fields: Sequence[str]) -> Channel:
        return self.of_queries(queries, fields)


@dataclass(frozen=True, eq=False)
class _FittedEncoderScorer(PrecomputedVectorScorer):
    """Encodes a sharded corpus once into a table, because model inference costs far more than a join."""

    corpus: DataFrame

    def for_shards(self, queries: DataFrame, fields: Sequence[str]) -> FittedScorer:
        return self._stored if self.of_corpus.joined is None else self

    @cached_property
    def _stored(self) -> FittedScorer:
        vectors = VectorTable(self.corpus, {"vector": self.of_corpus}).to_frame()
        return PrecomputedVectorScorer(
            Channel.of_table(vectors, DENSE_VECTOR, default=F.lit(None)),
            self.of_queries,
        )
