"""Text analyzers that tokenize text into terms for lexical rankers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffmatch.functions.binding import let
from tariffmatch.functions.text import SPACE, or_empty, whitespace_tokens, strip, words

ANALYZER_TYPES = ("word", "char_wb", "char")


@dataclass(frozen=True)
class Analyzer:
    """Defines terms as n-grams of the lowercased text, of size ``min_n`` to ``max_n``.

    ``word``
        Word n-grams, joined by single spaces.
    ``char_wb``
        Character (code point) n-grams within each whitespace-delimited token, padded with a space on
        each side. A padded token shorter than ``min_n`` yields a single term.
    ``char``
        Character n-grams of the trimmed text, with each run of two or more whitespace characters collapsed to a space.
    """

    kind: str = "word"
    min_n: int = 1
    max_n: int = 1

    def __post_init__(self) -> None:
        if self.kind not in ANALYZER_TYPES:
            raise ValueError(
                f"analyzer kind must be one of {ANALYZER_TYPES}, not {self.kind!r}"
            )
        if not 1 <= self.min_n <= self.max_n:
            raise ValueError("n-gram sizes must satisfy 1 <= min_n <= max_n")

    @property
    def sizes(self) -> range:
        return range(self.min_n, self.max_n + 1)

    @property
    def cuts_characters(self) -> bool:
        """Whether the output of :meth:`tokens` still needs to be split into character n-grams."""
        return self.kind != "word"

    @property
    def pads_tokens(self) -> bool:
        return self.kind == "char_wb"

    def tokens(self, text: Column) -> Column:
        """Return an array of word n-grams or, for character analyzers, the strings to extract n-grams from."""
        text = or_empty(text)
        if self.kind == "char_wb":
            return whitespace_tokens(text)
        if self.kind == "char":
            return F.array(
                F.regexp_replace(F.lower(strip(text)), f"{SPACE}{{2,}}", " ")
            )
        if self.max_n == 1:
            return words(text)
        return word_ngrams(words(text), self.sizes)

    def max_terms(self, text: Column) -> Column:
        """Return an upper bound on the term count, based only on the text length."""
        length = F.length(or_empty(text)).cast("long")
        max_per_size = {
            "word": F.ceil(length / 3),
            "char_wb": length * (1 if self.min_n > 2 else 3),
            "char": length,
        }
        return max_per_size[self.kind] * len(self.sizes)


def word_ngrams(word_array: Column, sizes: Iterable[int]) -> Column:
    """Return an array of all word n-grams of the given sizes, each joined by single spaces."""
    return let(
        word_array,
        lambda tokens: F.concat(*(_ngrams_of_size(tokens, size) for size in sizes)),
    )


def _ngrams_of_size(tokens: Column, size: int) -> Column:
    if size == 1:
        return tokens
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - size + 1, F.lit(0)))
    return F.transform(
        starts,
        lambda _, i: F.concat_ws(
            " ", *(F.get(tokens, i + offset) for offset in range(size))
        ),
    )


WORDS = Analyzer("word", 1, 1)
WORDS_AND_PAIRS = Analyzer("word", 1, 2)
CHARACTERS_IN_WORDS = Analyzer("char_wb", 3, 5)
CHARACTERS = Analyzer("char", 3, 5)
