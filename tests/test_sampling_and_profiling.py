"""Tests for sampling and profiling behaviour not covered by the reference SQL."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tariffmatch.functions.numbers import percentage
from tariffmatch.operators import profiling, sampling
from tariffmatch.operators.reports import literal_rows
from tariffmatch.plans import audit
from tariffmatch.sources.tables import read_table
from tests import plain
from tests.support import rows


def texts(spark, *values):
    return literal_rows(spark, [[value] for value in values], "text string")


def test_sampling_is_uniform_across_seeds(spark):
    candidates_df = spark.range(4000).select(
        "id", F.explode(F.lit(list("abcde"))).alias("declaration_id")
    )
    sampled_df = candidates_df.groupBy("id").agg(
        F.min(F.struct(*sampling.random_sort_keys(F.col("id"))))["declaration_id"]
    )
    sample_counts = Counter(
        declaration_id for _, declaration_id in sampled_df.collect()
    )
    assert len(sample_counts) == 5 and all(
        700 < count < 900 for count in sample_counts.values()
    )


def test_sampling_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    declarations_df = read_table(spark, awkward_dir, "declarations")
    samplers = [
        lambda df: sampling.seeded_sample(df, 7),
        sampling.challenge_sample,
        lambda df: sampling.stratified_sample(df, ["g34"], Fraction(1, 3)),
    ]
    for sample in samplers:
        assert rows(sample(declarations_df)) == rows(
            sample(declarations_df.repartition(5).sortWithinPartitions("nd"))
        )


def test_sampling_raises_with_too_few_candidates(spark, awkward_dir):
    declarations_df = read_table(spark, awkward_dir, "declarations")
    with pytest.raises(ValueError, match="cannot draw 90 declarations from 89"):
        sampling.seeded_sample(declarations_df, 90, excluded=["007"])
    with pytest.raises(ValueError, match="'again'"):
        sampling.challenge_sample(
            declarations_df, patterns={"only": "café", "again": "café"}
        )


def test_length_quantiles_interpolate_and_round_down(spark):
    report_df = profiling.text_length_stats(
        texts(spark, "a", "📦📦", "a b ", " " * 10), ["text"]
    )
    assert rows(report_df) == [("text", 1, 3, 8, 9, 10, 1, 2)]


def test_histogram_puts_constant_length_in_middle_bin(spark):
    report_df = profiling.length_histogram(texts(spark, "ab", "cd"), ["text"], bins=2)
    assert rows(report_df) == [("text", 1, 1.5, 2.0, 0), ("text", 2, 2.0, 2.5, 2)]


def test_duplicate_audit_counts_nulls_as_duplicates(spark):
    assert rows(
        profiling.duplicate_audit(texts(spark, "Ёж", "еж", None, None), ["text"])
    ) == [("text", 1, 2)]


def test_percentage_rounds_half_to_even(spark):
    percentages = [
        percentage(F.lit(count), F.lit(total))
        for count, total in [(1, 800), (3, 800), (1, 3), (0, 0)]
    ]
    assert tuple(spark.range(1).select(*percentages).first()) == (
        0.12,
        0.38,
        33.33,
        None,
    )


def test_profile_approx_is_within_tolerance_of_exact_profile(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    declarations = plain.read(data_dir, "declarations")
    report = audit.profile_approx(spark, data_dir).collect()
    assert len(report) == 10
    for column, n_rows, n_nulls, n_distinct, *quantiles in report:
        values = [row[column] for row in declarations]
        lengths = np.array([len(value or "") for value in values])
        assert (n_rows, n_nulls) == (len(values), values.count(None))
        assert n_distinct == pytest.approx(len(set(values) - {None}), rel=0.03)
        for prob, length in zip((0.5, 0.9, 0.95), quantiles):
            assert (
                length in lengths
                and (lengths < length).mean() - 0.01
                <= prob
                <= (lengths <= length).mean() + 0.01
            )
