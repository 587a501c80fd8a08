"""Data quality reports for the input tables, labels and stored runs.

With ``strict``, a rule violation raises ``ValueError`` instead of being reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.operators import input_checks, ranking_checks
from tariffmatch.operators.evaluation import run_names
from tariffmatch.operators.reports import union_sections
from tariffmatch.plans.inputs import read_csv_or_parquet
from tariffmatch.schema import (
    REQUIRED_DECLARATION_COLUMNS,
    REQUIRED_REGULATION_COLUMNS,
    TOP_K,
)
from tariffmatch.sources.feed import (
    find_missing_required_columns,
    is_object,
    parse_lines,
)
from tariffmatch.sources.tables import read_table, read_tables

EXPECTED_REGULATIONS = 900


def check_table(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check the declarations, regulations and feed for required columns and unique IDs."""
    declarations, regulations, feed = read_tables(
        spark, data_dir, "declarations", "regulations", "declaration_feed"
    )
    parsed = parse_lines(feed)
    records = parsed.filter(is_object()).drop(*find_missing_required_columns(parsed))
    datasets = {
        "declarations": (declarations, REQUIRED_DECLARATION_COLUMNS),
        "regulations": (regulations, REQUIRED_REGULATION_COLUMNS),
        "declaration_feed": (records, REQUIRED_DECLARATION_COLUMNS),
    }
    if strict:
        for dataset in datasets.values():
            input_checks.require_table(*dataset)
    return union_sections(
        "dataset",
        {
            name: input_checks.check_table(*dataset)
            for name, dataset in datasets.items()
        },
    )


def check_codes(
    spark: SparkSession,
    data_dir: str,
    expected_rows: int = EXPECTED_REGULATIONS,
    strict: bool = False,
) -> DataFrame:
    """Check that the regulations table has the expected row count and unique ten-digit codes."""
    regulations = read_table(spark, data_dir, "regulations")
    if strict:
        input_checks.require_codes(regulations, expected_rows)
    return input_checks.check_codes(regulations, expected_rows)


def check_ranking(
    spark: SparkSession, data_dir: str, top_k: int = TOP_K, strict: bool = False
) -> DataFrame:
    """Count ranking violations per stored run and rule, and flag each run's first failing rule."""
    rankings, *tables = read_tables(
        spark, data_dir, "run_rankings", "declarations", "regulations"
    )
    if strict:
        ranking_checks.require_valid_runs(rankings, *tables, run_names(rankings), top_k)
    return ranking_checks.check_rankings(rankings, *tables, top_k)


def check_labels(
    spark: SparkSession, data_dir: str, strict: bool = False, draw: str | None = None
) -> DataFrame:
    """Report manual labels that violate a labelling rule or differ from ``draw``, a stored sample of IDs and splits."""
    tables = read_tables(spark, data_dir, "label_sheet", "declarations", "regulations")
    label_sample = read_csv_or_parquet(spark, draw) if draw else None
    if strict:
        input_checks.require_labels(*tables, label_sample)
    return input_checks.check_labels(*tables, label_sample)


def compare_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unknown declaration IDs in the labels, vectors, scores and each run."""
    declarations, rankings = read_tables(
        spark, data_dir, "declarations", "run_rankings"
    )
    tables = ["label_sheet", "declaration_vectors", "pair_scores"]
    ids_by_table = union_sections(
        "source_name",
        {
            name: read_table(spark, data_dir, name)[["declaration_id"]]
            for name in tables
        },
    )
    ids_by_run = rankings.select(
        F.concat(F.lit("run:"), "run_name").alias("source_name"), "declaration_id"
    )
    source_names = tables + [f"run:{run}" for run in run_names(rankings)]
    return input_checks.compare_id_sets(
        declarations, ids_by_table.unionByName(ids_by_run), source_names
    )
