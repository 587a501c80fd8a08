"""Tests that aggregation and sort task sizes stay bounded as the input grows. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tariffmatch import CHARACTERS_IN_WORDS, WORDS
from tariffmatch.operators import comparison, fusion, scores, terms
from tariffmatch.runtime import skew
from tariffmatch.runtime.sizing import GROUP_ROWS, scanned_bytes
from tariffmatch.runtime.workspace import materialize, store
from tests.support import physical_plan, rows


@pytest.fixture
def tasks(spark):
    return 4 * max(spark.sparkContext.defaultParallelism, 8)


@pytest.fixture
def large(spark, settings, tasks):
    """Return a factory that builds a stored table from SQL expressions over ``id``.

    The factory also sets the target partition size so that the table needs about ``tasks`` partitions.
    """

    def build_table(*expressions):
        df = store(spark.range(12_000, numPartitions=1).selectExpr(*expressions))
        settings({"spark.tariffmatch.partitionBytes": scanned_bytes(df) // tasks})
        return df

    return build_table


def max_partition_fraction(df):
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("analyzer", [WORDS, CHARACTERS_IN_WORDS])
def test_term_weights_distributes_large_corpus_across_partitions(
    large, tasks, analyzer
):
    texts = large("id", "concat('w', id % 7, ' v', id % 5) as text")
    weights = terms.term_weights(texts, analyzer, store(terms.fit_idf(texts, analyzer)))
    assert max_partition_fraction(weights) < 2 / tasks
    assert weights.agg(F.sum(F.col("weight") ** 2)).first()[0] == pytest.approx(12_000)


@pytest.fixture
def two_runs(large):
    """Return two runs over 2,000 declarations that share two of their three regulations per declaration."""
    return large(
        "if(id % 2 = 0, 'baseline', 'other') as run_name",
        "string(id div 6) as declaration_id",
        "int(id % 6 div 2 + 1) as rank",
        "string(id % 6 div 2 + id % 2) as regulation_id",
        "double(0) as score",
    )


def test_fuse_runs_distributes_large_runs_across_partitions(
    two_runs, tasks, monkeypatch
):
    fractions = []
    monkeypatch.setattr(
        fusion,
        "store",
        lambda df: fractions.append(max_partition_fraction(df)) or store(df),
    )
    fused, rejected = fusion.fuse_runs(two_runs, "baseline", ["other"])
    assert max(*fractions, max_partition_fraction(fused)) < 2 / tasks
    assert rows(fused.groupBy("rank", "baseline_rank", "other_rank").count()) == [
        (1, 2, 1, 2000),
        (2, 3, 2, 2000),
    ]
    assert rows(rejected.groupBy("reason").count()) == [("unmatched_pair", 4000)]


@pytest.fixture
def pair_scores(large):
    """Return 3,000 candidate pools, each with the scores 1 to 4."""
    pair_exprs = "string(id div 4) as declaration_id", "string(id % 4) as regulation_id"
    return large("'lexical' as scorer", *pair_exprs, "double(id % 4 + 1) as score")


def test_normalize_scores_distributes_pools_across_partitions(pair_scores, tasks):
    normalized = scores.normalize_scores(pair_scores)
    assert max_partition_fraction(normalized) < 2 / tasks
    assert rows(normalized.groupBy("normalized").count()) == [
        (0.25, 3000),
        (0.5, 3000),
        (0.75, 3000),
        (1.0, 3000),
    ]


def max_aggregation_groups(plan):
    """Return the largest output row count of any aggregate node in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return max_aggregation_groups(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return max_aggregation_groups(plan.plan())
    group_count = (
        plan.metrics().apply("numOutputRows").value()
        if "Aggregate" in plan.nodeName()
        else 0
    )
    return max(
        [
            group_count,
            *(
                max_aggregation_groups(plan.children().apply(i))
                for i in range(plan.children().size())
            ),
        ]
    )


def test_hot_key_detection_does_not_count_every_pool(spark, settings, monkeypatch):
    settings({GROUP_ROWS.setting: 100})
    pair_exprs = (
        "string(least(id, 200000)) as declaration_id",
        "string(id) as regulation_id",
    )
    scores_df = store(
        spark.range(200_101, numPartitions=1).selectExpr(
            "'lexical' as scorer", *pair_exprs, "2d as score"
        )
    )
    materialized_dfs = []
    monkeypatch.setattr(
        skew, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    assert rows(scores.normalize_scores(scores_df).groupBy("normalized").count()) == [
        (1.0, 200_101)
    ]
    assert rows(skew.find_hot_keys(scores_df, scores.POOL).table) == [
        ("lexical", "200000")
    ]
    assert (
        0
        < max(
            max_aggregation_groups(df._jdf.queryExecution().executedPlan())
            for df in materialized_dfs
        )
        < 70_000
    )


def test_top_k_distributes_pools_across_partitions(pair_scores, tasks):
    rankings = scores.top_k(pair_scores, 2).kept
    assert max_partition_fraction(rankings) < 2 / tasks
    assert rows(rankings.groupBy("rank", "score").count()) == [
        (1, 4.0, 3000),
        (2, 3.0, 3000),
    ]


def test_top_k_deduplicates_skewed_pool_across_partitions(
    large, tasks, settings, monkeypatch
):
    pair_exprs = "'d' as declaration_id", "string(least(id, 7999)) as regulation_id"
    scores_df = large("'lexical' as scorer", *pair_exprs, "double(id) as score")
    settings({GROUP_ROWS.setting: 100})
    deduped_dfs = []
    monkeypatch.setattr(
        scores,
        "first_rows",
        lambda df, *args: deduped_dfs.append(df) or skew.first_rows(df, *args),
    )
    rankings = scores.top_k(scores_df, 2).kept
    assert rows(rankings) == [
        ("lexical", "d", 1, "7999", 11_999.0),
        ("lexical", "d", 2, "7998", 7998.0),
    ]
    assert max_partition_fraction(deduped_dfs[-1]) < 2 / tasks


def test_run_overlap_repartitions_large_runs_before_aggregating(two_runs, tasks):
    overlap = comparison.run_overlap(two_runs)
    first_shuffle = physical_plan(overlap).rsplit("Exchange hashpartitioning", 1)[1]
    assert (
        "Aggregate" not in first_shuffle
        and int(re.search(r", (\d+)\)", first_shuffle)[1]) >= tasks
    )
    assert rows(overlap) == [("baseline", "other", 2000, 4000, 0, 0.5)]
