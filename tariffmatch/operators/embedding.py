"""Encoders that embed texts as unit vectors on the executors."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.analyzers import WORDS
from tariffmatch.functions.numbers import is_finite_vector
from tariffmatch.operators.search.counting import count_terms
from tariffmatch.operators.search.matrices import times, normalize_rows, unit_vectors
from tariffmatch.operators.search.vectors import (
    DENSE_VECTOR,
    Channel,
    Vectorizer,
    VectorTable,
)
from tariffmatch.operators.terms import term_counts
from tariffmatch.runtime.sizing import fits_broadcast
from tariffmatch.runtime.skew import join_skewed
from tariffmatch.schema import require_columns, require_positive

DIMENSIONS = 384
BATCH_SIZE = 32
# Retrieval encoders are trained to distinguish queries from passages by these prefixes.
QUERY_PREFIX = "query: "
PASSAGE_PREFIX = "passage: "

Encode = Callable[[list[str]], np.ndarray]


class Encoder(ABC):
    dimensions: int

    @abstractmethod
    def channel(self, df: DataFrame, text: Column) -> Channel:
        """Return a channel of unit-length embeddings of ``text`` for ``df``, which is keyed by ``id``."""

    @abstractmethod
    def configured(
        self, batch_size: int | None = None, device: str | None = None
    ) -> Encoder:
        """Return an encoder with the given batch size and device; None keeps the current setting."""


@dataclass(frozen=True)
class ModelEncoder(Encoder):
    """Runs a user-supplied model. ``load()`` is called once per task and returns ``encode(texts) -> matrix``.

    If ``device`` is set, it is forwarded as ``load(device=device)``.
    """

    load: Callable[[], Encode]
    dimensions: int = DIMENSIONS
    batch_size: int = BATCH_SIZE
    device: str | None = None

    def __post_init__(self) -> None:
        require_positive(dimensions=self.dimensions, batch_size=self.batch_size)

    def configured(
        self, batch_size: int | None = None, device: str | None = None
    ) -> Encoder:
        batch_size = self.batch_size if batch_size is None else batch_size
        return replace(self, batch_size=batch_size, device=device or self.device)

    def channel(self, df: DataFrame, text: Column) -> Channel:
        load_model = (
            functools.partial(self.load, device=self.device)
            if self.device
            else self.load
        )
        vectorizer_factory = functools.partial(
            _create_model_vectorizer, load_model, self.dimensions, self.batch_size
        )
        return Channel(
            text, vectorizer_factory, DENSE_VECTOR, F.lit(self.dimensions * 8)
        )


def _create_model_vectorizer(
    load_model: Callable[[], Encode], dimensions: int, batch_size: int
) -> Vectorizer:
    encode = load_model()

    def embed_batch(column: pa.Array) -> np.ndarray:
        dict_encoded = column.dictionary_encode()
        unique_texts = dict_encoded.dictionary.to_pylist()
        batches = [
            encode(unique_texts[i : i + batch_size])
            for i in range(0, len(unique_texts), batch_size)
        ]
        vectors = np.concatenate(batches, dtype=np.float64)
        if (
            vectors.shape != (len(unique_texts), dimensions)
            or not np.isfinite(vectors).all()
        ):
            raise ValueError(
                f"the encoder must return {dimensions} finite numbers for each text"
            )
        return normalize_rows(vectors)[dict_encoded.indices.to_numpy()]

    return embed_batch


class WordVectorEncoder(Encoder):
    """Embeds a text by summing the ``weights`` of its words, including repeats, from a table keyed by ``word``.

    Words that are out of vocabulary or lack a complete, finite vector are skipped. The table is broadcast if it
    fits within the broadcast limit; otherwise it is joined to the texts' term counts.
    """

    def __init__(
        self,
        word_vectors: DataFrame,
        dimensions: int = DIMENSIONS,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        require_columns(word_vectors, ["word", "weights"])
        require_positive(dimensions=dimensions, batch_size=batch_size)
        self.table = word_vectors.select("word", "weights")
        self.words = self.table.filter(is_finite_vector(F.col("weights"), dimensions))
        self.dimensions = dimensions
        self.batch_size = batch_size

    def configured(
        self, batch_size: int | None = None, device: str | None = None
    ) -> Encoder:
        if device not in (None, "cpu"):
            raise ValueError(f"word vectors are added up on the cpu, not on {device!r}")
        return (
            self
            if batch_size is None
            else WordVectorEncoder(self.table, self.dimensions, batch_size)
        )

    @functools.cached_property
    def _shared(self) -> Broadcast | None:
        if not fits_broadcast(self.table):
            return None
        return self.words.sparkSession.sparkContext.broadcast(
            self.words.toArrow().sort_by("word")
        )

    def channel(self, df: DataFrame, text: Column) -> Channel:
        if self._shared is not None:
            vectorizer_factory = functools.partial(
                _create_word_vectorizer, self._shared, self.dimensions, self.batch_size
            )
            return Channel(
                WORDS.tokens(text),
                vectorizer_factory,
                DENSE_VECTOR,
                F.lit(self.dimensions * 8),
            )
        counts = term_counts(
            df.select("id", text.alias("text")), WORDS
        ).withColumnRenamed("term", "word")
        sums = (
            join_skewed(counts, self.words, ["word"])
            .select("id", "term_count", F.posexplode("weights").alias("axis", "weight"))
            .groupBy("id", "axis")
            .agg(
                F.sum(F.col("term_count") * F.col("weight").cast("double")).alias(
                    "total"
                )
            )
            .groupBy("id")
            .agg(
                F.sort_array(F.collect_list(F.struct("axis", "total")))["total"].alias(
                    "vector"
                )
            )
        )
        return Channel.of_table(
            sums,
            DENSE_VECTOR,
            F.array_repeat(F.lit(0.0), self.dimensions),
            unit_vectors,
        )


def _create_word_vectorizer(
    table: Broadcast, dimensions: int, batch_size: int
) -> Vectorizer:
    """Create a vectorizer that embeds token lists with one matrix product of term counts and weights per batch."""
    words = table.value["word"].combine_chunks().cast(pa.string())
    weights = (
        table.value["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    return lambda tokens: normalize_rows(
        times(count_terms(tokens, WORDS, words)[0], weights, batch_size)
    )


def embed(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode a DataFrame of ``id`` and ``text``, returning ``id`` and ``embedding`` (an array of floats)."""
    table = VectorTable(texts, {"embedding": encoder.channel(texts, F.col("text"))})
    return table.to_frame().select("id", F.col("embedding").cast("array<float>"))
