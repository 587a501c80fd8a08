"""Evaluate ``run_rankings``, the stored output of external matchers, against the manual labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.operators import comparison, evaluation
from tariffmatch.operators.evaluation import CUTOFFS, run_names, run_table
from tariffmatch.operators.selection import keep_ids
from tariffmatch.plans.inputs import read_label_slice
from tariffmatch.sources.tables import read_table, read_tables


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_rankings")


def expected_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each label's expected regulation in each run. Misses are omitted."""
    rankings, labels = read_tables(spark, data_dir, "run_rankings", "label_sheet")
    return evaluation.label_hits(rankings, labels).select(
        "run_name", "declaration_id", "expected_rank"
    )


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dev label's outcome per run, ordered by rank with misses last."""
    rankings = _read_runs(spark, data_dir)
    label_columns = [
        "declaration_id",
        "selection_type",
        "expected_regulation_id",
        "confidence",
    ]
    return (
        evaluation.label_outcomes(
            rankings, read_label_slice(spark, data_dir, "dev"), run_names(rankings)
        )
        .select("run_name", *label_columns, "expected_rank", "expected_score")
        .orderBy("run_name", F.asc_nulls_last("expected_rank"), "declaration_id")
    )


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = CUTOFFS,
    strict: bool = False,
) -> DataFrame:
    """Compute Hit@k and MRR per run over all labels of known declarations.

    A run missing any of these declarations gets null metrics, or raises an error if ``strict`` is set.
    """
    rankings, labels, declarations = read_tables(
        spark, data_dir, "run_rankings", "label_sheet", "declarations"
    )
    matched_labels = keep_ids(labels, declarations)
    if strict:
        evaluation.require_complete_runs(rankings, matched_labels, run_names(rankings))
    return evaluation.complete_run_metrics(rankings, matched_labels, cutoffs)


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics on the dev, high-confidence dev and holdout slices."""
    rankings, labels = read_tables(spark, data_dir, "run_rankings", "label_sheet")
    return evaluation.slice_metrics(rankings, labels, run_table(rankings))


def challenge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics per hard-case tag to show where it underperforms."""
    return evaluation.hard_case_metrics(
        *read_tables(spark, data_dir, "run_rankings", "label_sheet", "declarations")
    )


def metric_intervals(
    spark: SparkSession, data_dir: str, baseline: str = "baseline"
) -> DataFrame:
    """Compute bootstrap confidence intervals for each run's dev MRR and its gain over the baseline.

    The intervals quantify the uncertainty of evaluating on a small label set.
    """
    return evaluation.metric_intervals(
        _read_runs(spark, data_dir), read_label_slice(spark, data_dir, "dev"), baseline
    )


def unmatched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the declarations with no match in each run."""
    return evaluation.unmatched_queries(_read_runs(spark, data_dir))


def inspect_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top three candidates for the holdout declarations, with their descriptions."""
    rankings, regulations = read_tables(spark, data_dir, "run_rankings", "regulations")
    return evaluation.inspect_candidates(
        rankings, read_label_slice(spark, data_dir, "holdout"), regulations
    )


def code_level_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by tariff code level, separating near misses in the correct branch from wrong-group predictions."""
    return evaluation.code_level_errors(
        *read_tables(spark, data_dir, "run_rankings", "label_sheet", "regulations")
    )


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[str] = ("baseline", "challenger", "live"),
) -> DataFrame:
    """Pivot each dev label's rank by run, and add the rank change from the first run to the second."""
    return comparison.compare_runs(
        _read_runs(spark, data_dir), read_label_slice(spark, data_dir, "dev"), *runs
    )


def rank_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of runs, count the dev labels that improve, regress, enter or leave the top 10."""
    return comparison.rank_change_summary(
        _read_runs(spark, data_dir), read_label_slice(spark, data_dir, "dev")
    )


def run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise run overlap without labels. Runs with the least overlap are the best fusion candidates."""
    return comparison.run_overlap(_read_runs(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dev metrics for each experiment's latest submission in ``run_submissions``."""
    submissions, rankings = read_tables(
        spark, data_dir, "run_submissions", "run_rankings"
    )
    return comparison.leaderboard(
        submissions, rankings, read_label_slice(spark, data_dir, "dev")
    )
