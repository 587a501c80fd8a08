"""Ranker configuration, as supplied on the command line or in an experiments file."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from tariffmatch.functions.analyzers import Analyzer
from tariffmatch.operators.embedding import Encoder
from tariffmatch.operators.fusion import RRF_CONSTANT
from tariffmatch.operators.search.rankers import Ranker, RankFusion
from tariffmatch.operators.search.scorers import DOCUMENT_FIELDS, Bm25, Dense, TfIdf
from tariffmatch.schema import require_positive

METHODS = ("hybrid", "tfidf", "bm25", "dense")


@dataclass(frozen=True)
class RankerSettings:
    """Ranker settings, with production defaults. ``document_columns`` applies to lexical scoring only."""

    method: str = "hybrid"
    analyzer: str = "char_wb"
    ngram_range: Sequence[int] = (3, 5)
    document_columns: Sequence[str] = DOCUMENT_FIELDS
    k1: float = 1.5
    b: float = 0.75
    constant: int = RRF_CONSTANT

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(f"method must be one of {METHODS}, not {self.method!r}")
        if len(self.ngram_range) != 2:
            raise ValueError("ngram_range must be the least and the greatest size")
        require_positive(constant=self.constant)

    @classmethod
    def of(cls, config: RankerSettings | Mapping | str) -> RankerSettings:
        """Build settings from a mapping or JSON string of field overrides, or return an existing instance unchanged."""
        if isinstance(config, cls):
            return config
        values = json.loads(config) if isinstance(config, str) else config
        if unknown_keys := sorted(set(values) - {field.name for field in fields(cls)}):
            raise ValueError(f"unknown settings: {unknown_keys}")
        return cls(**values)

    @property
    def needs_encoder(self) -> bool:
        return self.method in ("hybrid", "dense")

    def ranker(self, encoder: Encoder | None = None) -> Ranker:
        columns = tuple(self.document_columns)
        tfidf = TfIdf(Analyzer(self.analyzer, *self.ngram_range), columns)
        bm25 = Bm25(self.k1, self.b, columns)
        if self.needs_encoder:
            return (
                RankFusion(tfidf, Dense(encoder), self.constant)
                if self.method == "hybrid"
                else Dense(encoder)
            )
        return tfidf if self.method == "tfidf" else bm25
