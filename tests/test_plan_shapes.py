"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from tariffmatch.operators import profiling, ranking_checks
from tariffmatch.plans import audit, checks, evaluation, fusion, labelling, reranking
from tariffmatch.runtime import sizing
from tariffmatch.runtime.workspace import store
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, awkward_dir, settings, monkeypatch):
    """Return a function that gets a job's physical plan, with inputs treated as large and auto-broadcast disabled."""
    monkeypatch.setattr(sizing, "ROW_GROUP_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    return lambda job: physical_plan(job(spark, awkward_dir))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (fusion.normalize_scores, 1),
        (audit.profile_approx, 0),
        (audit.value_counts, 1),
    ],
)
def test_number_of_shuffles(plan_of, job, shuffles):
    assert len(re.findall("Exchange (hash|range|RoundRobin)", plan_of(job))) == shuffles


def test_id_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(declaration_id,D000000001)" in plan_of(labelling.select_by_ids)


def test_slice_metrics_prunes_score_column_and_aggregates_before_shuffle(plan_of):
    plan = plan_of(evaluation.slice_metrics)
    (scan,) = [line for line in plan.splitlines() if "run_rankings.parquet" in line]
    assert "GreaterThanOrEqual(rank,1)" in scan and "score" not in scan
    assert re.search(
        r"Exchange hashpartitioning\(run_name.*\n.*partial_min\(rank", plan
    )


def capture_stored_plans(module, monkeypatch):
    plans = []
    monkeypatch.setattr(
        module, "store", lambda df: plans.append(physical_plan(df)) or store(df)
    )
    return plans


def test_ranking_metrics_scans_rankings_once_and_broadcast_joins_labels_before_shuffle(
    plan_of,
):
    plan = plan_of(evaluation.ranking_metrics)
    assert plan.count("run_rankings.parquet") == 1
    assert (
        "BroadcastHashJoin"
        in plan.split("run_rankings.parquet")[0].rsplit("Exchange hashpartitioning", 1)[
            1
        ]
    )


def test_check_ranking_scans_rankings_twice(plan_of, monkeypatch):
    stored_plans = capture_stored_plans(ranking_checks, monkeypatch)
    assert (
        "".join([plan_of(checks.check_ranking), *stored_plans]).count(
            "run_rankings.parquet"
        )
        == 2
    )


def test_profile_columns_does_not_shuffle_by_value(plan_of, monkeypatch):
    stored_plans = capture_stored_plans(profiling, monkeypatch)
    plans = "".join([plan_of(audit.profile_columns), *stored_plans])
    assert stored_plans and not re.search(r"Exchange hashpartitioning\(.*value#", plans)


@pytest.mark.parametrize(
    "job",
    [
        fusion.top_k,
        evaluation.run_overlap,
        audit.text_length_stats,
        reranking.rerank_stored_run,
    ],
)
def test_relational_jobs_avoid_python_udfs_and_unbounded_aggregates(plan_of, job):
    assert not re.search(
        "Python|Arrow|Pandas|collect_list|collect_set|percentile", plan_of(job)
    )
