"""Run comparison reports: per-label ranks, rank change summaries, label-free overlap and a leaderboard."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.operators.evaluation import (
    label_outcomes,
    rank_within,
    run_metrics,
    run_names,
    run_table,
)
from tariffmatch.operators.reports import literal_rows, union_all
from tariffmatch.runtime.skew import WindowOps, first_rows, apply_per_group
from tariffmatch.schema import TOP_K

# Maximum run pairs per aggregation, since each pair adds several columns. Further pairs go into additional passes.
PAIRS_PER_PASS = 64
OVERLAP_SCHEMA = "run_a string, run_b string, n_declarations bigint, n_shared bigint, n_disjoint bigint, mean_jaccard double"


def _ranks_by_run(
    rankings: DataFrame, labels: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Add a ``ranks`` array holding each label's top-ten rank per run, in the order of ``runs``."""
    ranks = F.array(
        *(F.min(F.when(F.col("run_name") == run, rank_within())) for run in runs)
    ).cast("array<int>")
    return (
        label_outcomes(rankings, labels, runs)
        .groupBy(*labels.columns)
        .agg(ranks.alias("ranks"))
    )


def compare_runs(
    rankings: DataFrame, labels: DataFrame, old_run: str, new_run: str, *other_runs: str
) -> DataFrame:
    """Return each label's top-ten rank per run, sorted by descending ``rank_change``; positive favours the new run."""
    runs = [old_run, new_run, *other_runs]
    label_cols = ["declaration_id", "expected_regulation_id", "selection_type"]
    ranks = F.col("ranks")
    return (
        _ranks_by_run(rankings, labels.select(*label_cols), runs)
        .select(
            *label_cols,
            *(ranks[i].alias(f"{run}_rank") for i, run in enumerate(runs)),
            (ranks[0] - ranks[1]).alias("rank_change"),
        )
        .orderBy(F.desc_nulls_last("rank_change"), "declaration_id")
    )


def rank_change_summary(rankings: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the improved, unchanged, worsened, recovered and lost labels for each ordered pair of runs."""
    runs = run_names(rankings)
    label_ranks = _ranks_by_run(
        rankings, labels.select("declaration_id", "expected_regulation_id"), runs
    )
    # A zero-count placeholder row keeps every pair of runs in the report when there are no labels.
    placeholder = literal_rows(
        labels.sparkSession, [(None, 0)], "ranks array<int>, count bigint"
    )
    runs_array = F.lit(runs).cast("array<string>")
    old_rank = F.get("ranks", F.col("old"))
    new_rank = F.get("ranks", F.col("new"))
    changes = {
        "improved": new_rank < old_rank,
        "unchanged": new_rank == old_rank,
        "worsened": new_rank > old_rank,
        "recovered_in_top_10": old_rank.isNull() & new_rank.isNotNull(),
        "lost_from_top_10": old_rank.isNotNull() & new_rank.isNull(),
    }
    return (
        label_ranks.groupBy("ranks")
        .count()
        .unionByName(placeholder)
        .select("*", F.posexplode(runs_array).alias("old", "old_run"))
        .select("*", F.posexplode(runs_array).alias("new", "new_run"))
        .filter(F.col("old") != F.col("new"))
        .groupBy("old_run", "new_run")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in changes.items()
            )
        )
    )


def run_overlap(rankings: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Measure the overlap of the ``top_k`` regulations for each pair of runs, over declarations ranked by both."""
    pairs = list(itertools.combinations(run_names(rankings), 2))
    top_ranked = rankings.filter(F.col("rank").between(1, top_k)).dropna(
        subset=["declaration_id", "regulation_id"]
    )
    passes = [
        _aggregate_overlap(top_ranked, pairs[i : i + PAIRS_PER_PASS])
        for i in range(0, len(pairs), PAIRS_PER_PASS)
    ]
    return union_all(
        passes or [literal_rows(rankings.sparkSession, [], OVERLAP_SCHEMA)]
    )


def _aggregate_overlap(
    top_ranked: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute overlap with one shuffle by declaration and three aggregations. Hot keys are pre-aggregated map-side."""
    run_cols = {
        run: f"run_{i}" for i, run in enumerate(sorted({*itertools.chain(*pairs)}))
    }

    def compute_set_sizes(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        return (
            df.groupBy(*window_ops.keys, "regulation_id")
            .agg(
                *(
                    F.bool_or(F.col("run_name") == run).alias(name)
                    for run, name in run_cols.items()
                )
            )
            .groupBy(*window_ops.keys)
            .agg(
                *(F.count_if(name).alias(name) for name in run_cols.values()),
                *(
                    F.count_if(F.least(run_cols[a], run_cols[b])).alias(f"both_{i}")
                    for i, (a, b) in enumerate(pairs)
                ),
            )
        )

    set_sizes = apply_per_group(
        top_ranked.filter(F.col("run_name").isin(*run_cols)),
        ["declaration_id"],
        compute_set_sizes,
    )
    reports = []
    for i, (a, b) in enumerate(pairs):
        size_a = F.col(run_cols[a])
        size_b = F.col(run_cols[b])
        intersection = F.when((size_a > 0) & (size_b > 0), F.col(f"both_{i}"))
        totals = (
            F.count(intersection),
            F.coalesce(F.sum(intersection), F.lit(0)),
            F.count_if(intersection == 0),
        )
        reports.append(
            F.struct(
                F.lit(a),
                F.lit(b),
                *totals,
                F.avg(intersection / (size_a + size_b - intersection)),
            )
        )
    reports_array = F.array(*reports).cast(f"array<struct<{OVERLAP_SCHEMA}>>")
    return set_sizes.agg(reports_array.alias("reports")).select(F.inline("reports"))


def leaderboard(
    submissions: DataFrame, rankings: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each experiment's latest submission with its run metrics. A run with no rows scores 0."""
    latest = first_rows(
        submissions, ["experiment"], [F.desc("submission_no")], 1, "recency"
    )
    metrics = run_metrics(rankings, labels, run_table(latest))
    return latest.join(metrics, "run_name").select(
        "experiment", "submission_no", "configuration", *metrics.columns
    )
