"""Corpus statistics, computed once and shared by all scorers of an index."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.analyzers import Analyzer
from tariffmatch.functions.text import join_fields
from tariffmatch.operators.terms import multi_source_term_frequencies
from tariffmatch.runtime.sizing import measure
from tariffmatch.runtime.workspace import store


class TermSource(NamedTuple):
    analyzer: Analyzer
    fields: tuple[str, ...]


class TermFrequencies(NamedTuple):
    """A table of ``term``, ``doc_freq`` and ``occurrences``, and whether it is known to be small enough to broadcast."""

    table: DataFrame
    is_small: bool


class Corpus:
    """Documents keyed by the ``id`` column."""

    def __init__(self, documents: DataFrame) -> None:
        self.documents = documents
        self.frequencies: dict[TermSource, TermFrequencies] = {}

    @cached_property
    def size(self) -> int:
        return self.documents.count()

    def measure(self, row_bytes: Column) -> int:
        """Return the sum of ``row_bytes``, caching the document count from the same pass."""
        self.size, total_bytes = measure(self.documents, row_bytes)
        return total_bytes

    def count_terms(self, sources: Iterable[TermSource], is_small: bool) -> None:
        """Compute term frequencies for ``sources``: materialized in a single scan, or lazily if known to be small."""
        new_sources = [
            source
            for source in dict.fromkeys(sources)
            if source not in self.frequencies
        ]
        texts = [(analyzer, join_fields(fields)) for analyzer, fields in new_sources]
        if is_small or not new_sources:
            tables = [
                multi_source_term_frequencies(self.documents, [text]) for text in texts
            ]
        else:
            stored = store(multi_source_term_frequencies(self.documents, texts))
            tables = [
                stored.filter(F.col("source") == index)
                for index in range(len(new_sources))
            ]
        self.frequencies |= {
            source: TermFrequencies(table.drop("source"), is_small)
            for source, table in zip(new_sources, tables)
        }
