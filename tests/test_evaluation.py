"""Tests for ranking metrics, their input validation and confidence intervals."""

import numpy as np
import pytest

from tariffmatch import score_ranking
from tariffmatch.operators import comparison
from tariffmatch.operators.reports import literal_rows
from tariffmatch.plans import evaluation, evaluation_sql
from tariffmatch.sources.csv_files import RANKING_SCHEMA
from tariffmatch.runtime.sizing import BROADCAST_BYTES, NAME_COUNT
from tests import plain
from tests.support import assert_matches_sql, copy_tables, rows

LABELS_SCHEMA = "declaration_id string, expected_regulation_id string"


@pytest.fixture
def ranking(spark):
    return literal_rows(
        spark,
        [(declaration_id, 3, "x", 1.0) for declaration_id in "abcdef"],
        RANKING_SCHEMA,
    )


def test_metric_denominator_includes_misses(spark, ranking):
    labels_df = literal_rows(
        spark,
        [("a", "x"), ("b", "x"), ("c", "x"), ("d", "y"), ("e", None)],
        LABELS_SCHEMA,
    )
    expected = {
        "n_queries": 5,
        "hit_at_1": 0,
        "hit_at_5": 0.6,
        "hit_at_10": 0.6,
        "mrr_at_10": pytest.approx(0.2),
    }
    assert score_ranking(ranking, labels_df).first().asDict() == expected


def test_cutoffs_are_sorted_and_mrr_uses_largest_cutoff(spark, ranking):
    metrics_df = score_ranking(
        ranking, literal_rows(spark, [("a", "x")], LABELS_SCHEMA), cutoffs=[2, 1, 2]
    )
    assert metrics_df.columns == ["n_queries", "hit_at_1", "hit_at_2", "mrr_at_2"]
    assert rows(metrics_df) == [(1, 0, 0, 0)]


@pytest.mark.parametrize(
    ("labels", "cutoffs", "message"),
    [
        ([], [1], "no labels"),
        ([("a", "x"), ("a", "y")], [1], "must be unique"),
        ([("a", "x")], [], "positive integers"),
        ([("a", "x")], [0, 1], "positive integers"),
        ([("q", "x")], [1], r"missing for labelled declarations: \['q'\]"),
    ],
)
def test_rejects_invalid_labels_or_cutoffs(spark, ranking, labels, cutoffs, message):
    with pytest.raises(ValueError, match=message):
        score_ranking(ranking, literal_rows(spark, labels, LABELS_SCHEMA), cutoffs)


def test_report_rows_are_sorted(spark, awkward_dir):
    rank_changes = [
        row.rank_change for row in evaluation.compare_runs(spark, awkward_dir).collect()
    ]
    assert rank_changes == sorted(
        rank_changes, key=lambda change: (change is None, -(change or 0))
    )
    report_rows = evaluation.label_outcomes(spark, awkward_dir).collect()
    outcomes = [(row.run_name, row.expected_rank or np.inf) for row in report_rows]
    assert outcomes == sorted(outcomes)


@pytest.mark.parametrize(
    "job",
    [
        "expected_ranks",
        "ranking_metrics",
        "slice_metrics",
        "challenge_metrics",
        "code_level_errors",
        "leaderboard",
    ],
)
def test_metrics_match_sql_when_runs_and_labels_exceed_size_limits(
    spark, data_root, settings, job
):
    settings(
        {
            NAME_COUNT.setting: 1,
            BROADCAST_BYTES.setting: 8000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        getattr(evaluation, job)(spark, data_dir),
        getattr(evaluation_sql, job.upper()),
        data_dir,
    )


def test_run_overlap_matches_sql_with_multiple_passes(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(comparison, "PAIRS_PER_PASS", 4)
    assert_matches_sql(
        evaluation.run_overlap(spark, awkward_dir),
        evaluation_sql.RUN_OVERLAP,
        awkward_dir,
    )


def test_confidence_intervals_match_reference_bootstrap(spark, data_root, settings):
    settings({NAME_COUNT.setting: 1})
    data_dir = str(data_root / "sf0.01")
    intervals_df = evaluation.metric_intervals(spark, data_dir)
    assert rows(intervals_df) == rows(evaluation.metric_intervals(spark, data_dir))

    labels = plain.load_dev_labels(data_dir)
    rankings = plain.read(data_dir, "run_rankings")
    runs = {row["run_name"] for row in rankings}
    rr_by_run = {
        run: plain.reciprocal_ranks(
            [r for r in rankings if r["run_name"] == run], labels
        )
        for run in runs
    }
    resample_indices = np.random.default_rng(7).integers(
        len(labels), size=(20_000, len(labels))
    )
    assert {(row.run_name, row.n_queries) for row in intervals_df.collect()} == {
        (run, len(labels)) for run in runs
    }
    for run, _, *estimates in intervals_df.collect():
        samples = rr_by_run[run], rr_by_run[run] - rr_by_run["baseline"]
        for sample, (mean, low, high) in zip(samples, (estimates[:3], estimates[3:])):
            bounds = np.quantile(
                sample[resample_indices].mean(axis=1), [0.015, 0.035, 0.965, 0.985]
            )
            assert mean == pytest.approx(sample.mean())
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_confidence_intervals_are_null_without_labels(spark, awkward_dir, tmp_path):
    report = evaluation.metric_intervals(
        spark, copy_tables(awkward_dir, tmp_path, label_sheet=lambda table: table[:0])
    )
    assert rows(report.drop("run_name")) == [(0, *[None] * 6)] * 6
