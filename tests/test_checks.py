"""Tests for strict validation: which inputs fail a job, and with which error message."""

import math

import pytest
from pyspark.sql import functions as F

from tariffmatch.operators import input_checks, ranking_checks
from tariffmatch.operators.reports import literal_rows
from tariffmatch.sources.csv_files import RANKING_SCHEMA
from tests.support import physical_plan, rows

OTHER_DECLARATION_ROWS = [("b", 1, "y", 2.0), ("b", 2, "z", 2.0)]
FIRST_ROW = ("a", 1, "x", 5.0)


def validate_ranking(spark, ranking, top_k=2, declarations="ab", regulations="xyz"):
    ranking_checks.require_valid_ranking(
        (
            literal_rows(spark, ranking, RANKING_SCHEMA)
            if isinstance(ranking, list)
            else ranking
        ),
        literal_rows(
            spark,
            [[declaration_id] for declaration_id in declarations],
            "declaration_id string",
        ),
        literal_rows(
            spark,
            [[regulation_id] for regulation_id in regulations],
            "regulation_id string",
        ),
        top_k,
    )


def test_accepts_valid_ranking_with_tied_scores(spark):
    validate_ranking(spark, [FIRST_ROW, ("a", 2, "y", -1.0), *OTHER_DECLARATION_ROWS])


@pytest.mark.parametrize(
    ("further_rows", "message"),
    [
        ([("a", 2, None, 1.0)], r"missing values: \['a'\]"),
        ([("a", 2, "y", math.nan)], "missing values"),
        ([("a", 2, "y", math.inf)], "finite values"),
        ([("a", 2, "y", -math.inf)], "finite values"),
        (
            [("a", 2, "y", 1.0), ("c", 1, "y", 1.0), ("c", 2, "z", 1.0)],
            r"declaration_id mismatch.*\['c'\]",
        ),
        ([("a", 2, "w", 1.0)], r"unknown regulations: \['w'\]"),
        ([("a", 2, "x", 1.0)], "must be unique"),
        ([], "exactly 2 predictions"),
        ([("a", 2, "y", 1.0), ("a", 2, "z", 1.0)], "exactly 2 predictions"),
        ([("a", 3, "y", 1.0)], "ranks must be exactly 1 to 2"),
        ([("a", 1, "y", 1.0)], "ranks must be exactly 1 to 2"),
        ([("a", 2, "y", 5.5)], "rank increases"),
        ([("a", 7, "w", 9.0)], "unknown regulations"),
    ],
)
def test_error_reports_first_violated_rule(spark, further_rows, message):
    with pytest.raises(ValueError, match=message):
        validate_ranking(spark, [FIRST_ROW, *further_rows, *OTHER_DECLARATION_ROWS])


def test_error_lists_at_most_five_missing_declarations(spark):
    with pytest.raises(
        ValueError, match=r"declaration_id mismatch.*\['a', 'c', 'd', 'e', 'f'\]$"
    ):
        validate_ranking(spark, OTHER_DECLARATION_ROWS, declarations="abcdefgh")


def test_validates_rankings_longer_than_max_slots(spark):
    regulation_ids = [f"r{n}" for n in range(ranking_checks.MAX_SLOTS + 1)]
    ranking = [
        ("a", n + 1, regulation_id, -float(n))
        for n, regulation_id in enumerate(regulation_ids)
    ]
    validate_ranking(spark, ranking, len(regulation_ids), "a", regulation_ids)
    with pytest.raises(ValueError, match="rank increases"):
        validate_ranking(
            spark,
            [*ranking[:-1], (*ranking[-1][:3], 1.0)],
            len(regulation_ids),
            "a",
            regulation_ids,
        )


def test_rejects_invalid_schema_or_top_k(spark):
    ranking_df = literal_rows(spark, OTHER_DECLARATION_ROWS, RANKING_SCHEMA)
    cases = {
        "columns": ranking_df.select(*reversed(ranking_df.columns)),
        "integer dtype": ranking_df.withColumn("rank", F.col("rank") * 1.0),
        "numeric dtype": ranking_df.withColumn("score", F.col("score").cast("string")),
    }
    for message, invalid_df in cases.items():
        with pytest.raises(ValueError, match=message):
            validate_ranking(spark, invalid_df)
    with pytest.raises(ValueError, match="top_k must be positive"):
        validate_ranking(spark, ranking_df, top_k=0)


def test_ranking_prevalidation_uses_one_shuffle(spark, awkward_dir):
    rankings, regulations = (
        spark.read.parquet(f"{awkward_dir}/{n}.parquet")
        for n in ("run_rankings", "regulations")
    )
    result = ranking_checks._prevalidate_lists(
        rankings, regulations, 10, wanted=rankings.select(*ranking_checks.LIST)
    )
    assert physical_plan(result).count("hashpartitioning") == 1


@pytest.mark.parametrize(
    ("ids", "required", "message"),
    [
        (["a"], ["id", "text"], "missing columns.*'text'"),
        ([None], ["id"], "id must.*1 null"),
        (["a", "a"], ["id"], "1 repeated"),
    ],
)
def test_rejects_missing_columns_and_null_or_duplicate_ids(
    spark, ids, required, message
):
    with pytest.raises(ValueError, match=message):
        input_checks.require_table(
            literal_rows(spark, [[value] for value in ids], "id string"), required
        )


def test_accepts_empty_string_id(spark):
    input_checks.require_table(literal_rows(spark, [[""], ["a"]], "id string"), ["id"])


def test_rejects_duplicate_codes_and_wrong_row_count(spark):
    codes_df = literal_rows(spark, [["0000000001"]], "code string")
    input_checks.require_codes(codes_df)
    with pytest.raises(ValueError, match=r"row_count \(1\), code_repeated \(1\)"):
        input_checks.require_codes(codes_df.union(codes_df), expected_rows=3)


def test_labels_must_match_sampled_split(spark):
    schema = "declaration_id string, split string, expected_regulation_id string, confidence string, rationale string"
    labels_df = literal_rows(
        spark,
        [("a", "dev", "x", "high", "why"), ("b", "dev", "x", "low", "why")],
        schema,
    )
    sample_df = literal_rows(
        spark, [("a", "dev"), ("b", "holdout")], "declaration_id string, split string"
    )
    tables = (
        labels_df,
        labels_df.select("declaration_id"),
        literal_rows(spark, [["x"]], "regulation_id string"),
    )
    input_checks.require_labels(*tables)
    assert rows(input_checks.check_labels(*tables, sample_df)) == [
        ("b", "not_drawn"),
        ("b", "not_labelled"),
    ]
    with pytest.raises(ValueError, match="b: not_drawn"):
        input_checks.require_labels(*tables, sample_df)
