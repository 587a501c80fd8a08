"""Tests for text expressions and term counts against pure Python reference implementations."""

import sys
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tariffmatch.functions import text
from tariffmatch.functions.analyzers import CHARACTERS_IN_WORDS, Analyzer
from tariffmatch.operators import terms
from tests import plain
from tests.support import physical_plan, rows

ALPHABET = "абЁЖaZ_1³-.📦 \t\n\x1f\xa0\N{THIN SPACE}\N{COMBINING ACUTE ACCENT}"
TEXTS = st.lists(st.none() | st.text(ALPHABET, max_size=40), min_size=30, max_size=60)
ANALYZERS = [
    Analyzer(kind, *ngram_range)
    for kind in ("word", "char_wb", "char")
    for ngram_range in ((1, 3), (4, 6))
]


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id int, text string")


def evaluate_expression(spark, expression, *values):
    return [
        value
        for _, value in sorted(
            texts(spark, values).select("id", expression(F.col("text"))).collect()
        )
    ]


def test_is_blank_matches_python_whitespace_definition(spark):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    non_spaces = ["\u200b", "\ufeff", "\u180e", "\x00"]
    assert evaluate_expression(spark, text.is_blank, *spaces, *non_spaces) == [
        True
    ] * len(spaces) + [False] * len(non_spaces)


@settings(max_examples=4, deadline=None, database=None)
@given(TEXTS)
def test_text_cleaning_matches_python(spark, values):
    def clean_text(column):
        filled = text.or_empty(column)
        return F.struct(
            text.strip(filled),
            text.normalize_text(column),
            text.whitespace_token_count(filled),
        )

    filled = [value or "" for value in values]
    expected = [
        (v.strip(), " ".join(v.lower().replace("ё", "е").split()), len(v.split()))
        for v in filled
    ]
    assert evaluate_expression(spark, clean_text, *values) == expected


@pytest.mark.parametrize("analyzer", ANALYZERS, ids=str)
@settings(max_examples=2, deadline=None, database=None)
@given(values=TEXTS)
def test_term_counts_and_frequencies_match_python(spark, analyzer, values):
    values = [*values, "Труба и фланец труба стальная из стали см³ a_b"]
    expected = [plain.terms(value, analyzer) for value in values]
    df = texts(spark, values)
    assert rows(terms.term_counts(df, analyzer)) == sorted(
        (doc_id, *entry)
        for doc_id, counts in enumerate(expected)
        for entry in counts.items()
    )
    assert rows(terms.term_frequencies(df, analyzer)) == sorted(
        (term, sum(term in counts for counts in expected), total)
        for term, total in sum(expected, Counter()).items()
    )
    bounds = evaluate_expression(spark, analyzer.max_terms, *values)
    assert all(bound >= counts.total() for bound, counts in zip(bounds, expected))


def test_term_counts_handles_long_text_without_truncation_or_shuffle(spark):
    counts = terms.term_counts(
        texts(spark, ["я" * 800_000 + " конец"]), CHARACTERS_IN_WORDS
    )
    assert "hashpartitioning" not in physical_plan(counts)
    counts_by_term = dict(rows(counts, "term", "term_count"))
    assert (counts_by_term["яяяяя"], counts_by_term["нец "]) == (799_996, 1)


def test_search_text_preserves_separators_around_null_field(spark):
    df = spark.createDataFrame([("a", None, "b\n")], "x string, y string, z string")
    assert df.select(text.search_text(["x", "y", "z"])).first()[0] == "a  b"
    with pytest.raises(ValueError, match="missing columns.*'w'"):
        terms.build_texts(df, "x", ["y", "w"])


@pytest.mark.parametrize(
    "arguments", [("syllable", 1, 1), ("word", 0, 1), ("char", 3, 2)]
)
def test_invalid_analyzer_arguments_are_rejected(arguments):
    with pytest.raises(ValueError):
        Analyzer(*arguments)
