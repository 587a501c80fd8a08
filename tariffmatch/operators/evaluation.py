"""Evaluate how well each run retrieves the expected regulation for each label.

A rankings table has the ranking columns plus ``run_name``. A label's rank in a run is the minimum rank (at least 1)
at which the run returns its expected regulation; if there is none, the label is a *miss*. Misses always count
towards the denominator, and the alternative regulation gets no credit.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.functions.codes import LEVEL_LENGTHS, ancestor_code, is_full_code
from tariffmatch.functions.labels import SLICES, slice_names
from tariffmatch.functions.numbers import finite_or_null
from tariffmatch.functions.text import declaration_text
from tariffmatch.functions.wording import hard_case_tags
from tariffmatch.operators.reports import (
    explode_names,
    sample_distinct_values,
    first_matching_condition,
    cartesian_grid,
)
from tariffmatch.runtime.bloom import flag_possible_matches
from tariffmatch.runtime.sizing import distinct_names, fits_broadcast, is_auto_broadcast
from tariffmatch.runtime.skew import join_lookup, join_skewed
from tariffmatch.runtime.workspace import store
from tariffmatch.schema import TOP_K

CUTOFFS = (1, 5, 10)
BOOTSTRAP_RESAMPLES = 20_000
LABEL_COLUMNS = ["declaration_id", "expected_regulation_id"]

# Either caller-supplied run names, or a DataFrame of any size with one row per ``run_name``.
Runs = Sequence[str] | DataFrame


def run_names(rankings: DataFrame) -> list[str]:
    """Collect the distinct run names, for reports that cross each run with every label or every other run."""
    return distinct_names(rankings, "run_name")


def run_table(rankings: DataFrame) -> DataFrame:
    """Return a stored DataFrame with one row per ``run_name``, with no limit on the number of runs."""
    return store(rankings.select("run_name").dropna().distinct())


def _can_broadcast(df: DataFrame) -> bool:
    return is_auto_broadcast(df) or fits_broadcast(df)


def _best_rank_per_pair(rankings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the best rank, and the best finite score at that rank, for each run's pairs that may match a label.

    Rows are filtered map-side using the broadcast labels or a Bloom filter. The remaining rows are partially
    aggregated to one per pair before the shuffle, so a declaration that was ranked many times does not cause skew.
    """
    candidates = rankings.where(F.col("rank") >= 1).withColumnRenamed(
        "regulation_id", "expected_regulation_id"
    )
    ground_truth = labels.select(*LABEL_COLUMNS)
    if _can_broadcast(ground_truth):
        candidates = candidates.join(
            F.broadcast(ground_truth), LABEL_COLUMNS, "left_semi"
        )
    else:
        candidates = flag_possible_matches(
            candidates, ground_truth, LABEL_COLUMNS, "is_possible"
        ).where("is_possible")
    best = F.max(
        F.struct(-F.col("rank"), finite_or_null(F.col("score")).alias("score"))
    )
    agg_exprs = F.min("rank").alias("expected_rank"), best["score"].alias(
        "expected_score"
    )
    return candidates.groupBy("run_name", *LABEL_COLUMNS).agg(*agg_exprs)


def label_hits(rankings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each run's hits, one per label, with ``expected_rank`` and its best finite ``expected_score``."""
    return labels.join(_best_rank_per_pair(rankings, labels), LABEL_COLUMNS)


def label_outcomes(
    rankings: DataFrame, labels: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Like :func:`label_hits` for the given ``runs``, but also include misses, with a null rank and score."""
    best_ranks = _best_rank_per_pair(
        rankings.where(F.col("run_name").isin(*runs)), labels
    )
    return labels.withColumn("run_name", explode_names(runs)).join(
        best_ranks, ["run_name", *LABEL_COLUMNS], "left"
    )


def rank_within(cutoff: int = TOP_K) -> Column:
    """Return ``expected_rank``, or null (a miss) if it exceeds the cutoff."""
    return F.when(F.col("expected_rank") <= cutoff, F.col("expected_rank"))


def metrics(
    outcomes: DataFrame,
    by: Sequence[str] = (),
    cutoffs: Iterable[int] = CUTOFFS,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``expected_rank`` into ``n_queries``, Hit@k for each cutoff, and MRR at the largest cutoff.

    Any ``groups`` given are reported even if they have no outcomes. Metrics are null when there are no labels.
    """
    flagged = outcomes.select(*by, "expected_rank", F.lit(True).alias("is_label"))
    if groups is not None:
        flagged = flagged.unionByName(groups, allowMissingColumns=True)
    n_labels = F.count("is_label")
    return flagged.groupBy(*by).agg(
        n_labels.alias("n_queries"), *_metric_columns(cutoffs, n_labels)
    )


def _metric_columns(cutoffs: Iterable[int], n_labels: Column) -> list[Column]:
    cutoffs = sorted(set(cutoffs))
    if not cutoffs or cutoffs[0] < 1:
        raise ValueError("cutoffs must be one or more positive integers")
    reciprocal_rank = F.coalesce(1.0 / rank_within(cutoffs[-1]), F.lit(0.0))
    return [
        *(
            F.try_divide(F.count(rank_within(k)), n_labels).alias(f"hit_at_{k}")
            for k in cutoffs
        ),
        F.try_divide(F.sum(reciprocal_rank), n_labels).alias(f"mrr_at_{cutoffs[-1]}"),
    ]


def _count_labels_by_section(labels: DataFrame, section: Column) -> dict[str, int]:
    """Count the labels in each section. Section cardinality is bounded by the code, so collecting is safe."""
    return dict(
        labels.select(section.alias("section")).groupBy("section").count().collect()
    )


def _run_section_grid(
    spark: SparkSession, runs: Runs, sizes: Mapping[str, int]
) -> DataFrame:
    """Cross each run with each ``section`` and its ``size``. Misses are derived from the sizes and need no rows."""
    sections = F.array(
        *(
            F.struct(F.lit(name), F.lit(size).cast("long"))
            for name, size in sizes.items()
        )
    )
    runs_df = (
        runs if isinstance(runs, DataFrame) else cartesian_grid(spark, run_name=runs)
    )
    return runs_df.select(
        "run_name",
        F.inline(sections.cast("array<struct<section string, size bigint>>")),
    )


def _section_metrics(
    rankings: DataFrame,
    labels: DataFrame,
    runs: Runs,
    required: Iterable[str] = (),
    cutoffs: Iterable[int] = CUTOFFS,
) -> DataFrame:
    """Compute :func:`metrics` per run for each ``section`` in the labels' ``sections`` or in ``required``."""
    section = F.explode("sections")
    size = F.max("size")
    totals = _run_section_grid(
        labels.sparkSession,
        runs,
        dict.fromkeys(required, 0) | _count_labels_by_section(labels, section),
    )
    hits = label_hits(rankings, labels).select(
        "run_name", "expected_rank", section.alias("section")
    )
    grouped = hits.unionByName(totals, allowMissingColumns=True).groupBy(
        "run_name", "section"
    )
    return grouped.agg(size.alias("n_queries"), *_metric_columns(cutoffs, size)).dropna(
        subset="n_queries"
    )


def run_metrics(
    rankings: DataFrame, labels: DataFrame, runs: Runs, cutoffs: Iterable[int] = CUTOFFS
) -> DataFrame:
    """Compute :func:`metrics` per run. A declaration absent from a run counts as a miss."""
    all_labels = labels.withColumn("sections", F.lit(["all"]))
    return _section_metrics(rankings, all_labels, runs, ["all"], cutoffs).drop(
        "section"
    )


def _join_labels(rankings: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Left join rankings to labels. Before a shuffle join, collapse definitely unlabelled rows to one per run."""
    if _can_broadcast(ground_truth):
        return rankings.join(F.broadcast(ground_truth), "declaration_id", "left")
    flagged = flag_possible_matches(
        rankings, ground_truth, ["declaration_id"], "is_possible"
    )
    keys = (
        F.when(F.col("is_possible"), F.col(name)).alias(name)
        for name in ("declaration_id", "regulation_id")
    )
    best_ranks = flagged.groupBy("run_name", *keys).agg(
        F.min(F.when(F.col("rank") >= 1, F.col("rank"))).alias("rank")
    )
    return join_skewed(store(best_ranks), ground_truth, ["declaration_id"], "left")


def complete_run_metrics(
    rankings: DataFrame, labels: DataFrame, cutoffs: Iterable[int] = CUTOFFS
) -> DataFrame:
    """Compute :func:`metrics` per run in one scan; null for runs that omit labelled declarations (``n_unranked``).

    A run's unlabelled rows share one key, so partial aggregation reduces them to one row per task before the shuffle.
    """
    ground_truth = labels.select(
        "declaration_id",
        "expected_regulation_id",
        F.col("declaration_id").alias("label"),
    )
    n_labels, n_distinct = ground_truth.agg(
        F.count("*"), F.count_distinct(F.array("label"))
    ).first()
    n_unranked = n_labels - F.count("label")
    metric_cols = _metric_columns(cutoffs, F.when(n_unranked == 0, n_labels))
    if n_distinct < n_labels:
        duplicate_ids = sample_distinct_values(
            ground_truth.groupBy("label").count().where("count > 1"), "label"
        )
        raise ValueError(
            f"declaration_id must be unique among the labels: {duplicate_ids}"
        )
    is_hit = (F.col("regulation_id") == F.col("expected_regulation_id")) & (
        F.col("rank") >= 1
    )
    return (
        _join_labels(rankings, ground_truth)
        .groupBy("run_name", "label")
        .agg(F.min(F.when(is_hit, F.col("rank"))).alias("expected_rank"))
        .groupBy("run_name")
        .agg(
            F.lit(n_labels).cast("long").alias("n_queries"),
            *metric_cols,
            n_unranked.alias("n_unranked"),
        )
    )


def require_complete_runs(
    rankings: DataFrame, labels: DataFrame, runs: Sequence[str]
) -> None:
    """Raise ``ValueError`` if there are no labels, or if any of the ``runs`` omits a labelled declaration."""
    if labels.isEmpty():
        raise ValueError("there are no labels to score against")
    keys = ["run_name", "declaration_id"]
    required = labels.select("declaration_id", explode_names(runs).alias("run_name"))
    if missing_ids := sample_distinct_values(
        required.join(rankings.select(*keys).distinct(), keys, "left_anti"),
        "declaration_id",
    ):
        raise ValueError(
            f"predictions are missing for labelled declarations: {missing_ids}"
        )


def score_ranking(
    ranking: DataFrame, labels: DataFrame, cutoffs: Iterable[int] = CUTOFFS
) -> DataFrame:
    """Return one row of :func:`metrics` for a single ranking, which must cover every labelled declaration."""
    run = ranking.withColumn("run_name", F.lit("ranking"))
    require_complete_runs(run, labels, ["ranking"])
    return complete_run_metrics(run, labels, cutoffs).drop("run_name", "n_unranked")


def slice_metrics(
    rankings: DataFrame, labels: DataFrame, runs: Runs, slices: Sequence[str] = SLICES
) -> DataFrame:
    """Compute :func:`metrics` per run and label slice. Slices may overlap."""
    sliced = labels.withColumn("sections", slice_names(slices)).where(
        F.size("sections") > 0
    )
    return _section_metrics(rankings, sliced, runs, slices).withColumnRenamed(
        "section", "slice_name"
    )


def hard_case_metrics(
    rankings: DataFrame, labels: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Compute :func:`metrics` per run and hard-case tag, grouping labels with no tag under ``untagged``."""
    tagged = labels.join(declarations, "declaration_id").withColumn(
        "tags", hard_case_tags(declaration_text())
    )
    sections = (
        F.when(F.size("tags") > 0, F.col("tags"))
        .otherwise(F.lit(["untagged"]))
        .alias("sections")
    )
    report = _section_metrics(
        rankings, store(tagged.select(*LABEL_COLUMNS, sections)), run_table(rankings)
    )
    return report.withColumnRenamed("section", "tag")


def unmatched_queries(rankings: DataFrame) -> DataFrame:
    """Count each run's declarations, and those whose best score is exactly 0 because nothing matched them."""
    has_id = F.col("declaration_id").isNotNull()
    return (
        rankings.groupBy("run_name", "declaration_id")
        .agg(F.max(F.when(~F.isnan("score"), F.col("score"))).alias("best"))
        .groupBy("run_name")
        .agg(
            F.count_if(has_id).alias("n_declarations"),
            F.count_if(has_id & (F.col("best") == 0)).alias("n_unmatched"),
        )
    )


def inspect_candidates(
    rankings: DataFrame, labels: DataFrame, regulations: DataFrame, depth: int = 3
) -> DataFrame:
    """Return the top ``depth`` candidates for each labelled declaration, with their texts and ``is_expected``."""
    output_cols = ["run_name", "declaration_id", "rank", "regulation_id"]
    top_ranked = rankings.where(
        F.col("rank").between(1, depth) & F.col("regulation_id").isNotNull()
    )
    ground_truth = labels.select("declaration_id", "expected_regulation_id")
    labelled = (
        join_skewed(top_ranked, ground_truth, ["declaration_id"])
        .select(*output_cols, "expected_regulation_id")
        .distinct()
    )
    is_expected = (
        F.col("regulation_id")
        .eqNullSafe(F.col("expected_regulation_id"))
        .alias("is_expected")
    )
    texts = regulations.select("regulation_id", "code", "description")
    return join_lookup(labelled, texts, ["regulation_id"], "left").select(
        *output_cols, "code", "description", is_expected
    )


def code_level_errors(
    rankings: DataFrame, labels: DataFrame, regulations: DataFrame
) -> DataFrame:
    """Count labels per run and expected tariff group by the deepest hierarchy level the top-1 prediction matches."""
    codes = regulations.select("regulation_id", "code")
    full_codes = codes.where(is_full_code(F.col("code"))).toDF(
        "expected_regulation_id", "expected_code"
    )
    ground_truth = join_lookup(labels, full_codes, ["expected_regulation_id"])
    predictions = (
        rankings.where(F.col("rank") == 1)
        .groupBy("run_name", "declaration_id")
        .agg(F.min("regulation_id").alias("regulation_id"))
    )
    labelled_predictions = ground_truth.join(
        predictions.dropna(subset="regulation_id"), "declaration_id"
    )
    code = F.col("code")
    expected_code = F.col("expected_code")
    group_code = ancestor_code(expected_code, "group")
    match_levels = {
        "exact": F.col("regulation_id") == F.col("expected_regulation_id"),
        **{
            f"same_{level}": code.startswith(ancestor_code(expected_code, level))
            for level in reversed(LEVEL_LENGTHS)
        },
        "other": F.lit(True),
    }
    totals = _run_section_grid(
        labels.sparkSession,
        run_table(rankings),
        _count_labels_by_section(ground_truth, group_code),
    )
    return (
        join_lookup(labelled_predictions, codes, ["regulation_id"], "left")
        .select(
            "run_name",
            group_code.alias("section"),
            first_matching_condition(match_levels).alias("distance"),
        )
        .unionByName(totals, allowMissingColumns=True)
        .groupBy("run_name", F.col("section").alias("group_code"))
        .agg(
            F.max("size").alias("n_queries"),
            (F.max("size") - F.count("distance")).alias("n_no_answer"),
            *(
                F.count_if(F.col("distance") == name).alias(f"n_{name}")
                for name in match_levels
            ),
        )
    )


def metric_intervals(
    rankings: DataFrame,
    labels: DataFrame,
    baseline: str,
    seed: int = 42,
    resamples: int = BOOTSTRAP_RESAMPLES,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's MRR@10 and its paired gain over ``baseline``.

    A label contributes only its ranks in the two runs, which have 121 possible combinations. Spark counts each
    combination, so a bootstrap resample is a single multinomial draw, regardless of the number of labels.
    """
    runs = run_table(rankings)
    ground_truth = labels.select(*LABEL_COLUMNS)
    baseline_outcomes = label_outcomes(rankings, ground_truth, [baseline])
    baseline_ranks = store(
        baseline_outcomes.select(
            *LABEL_COLUMNS, rank_within().cast("string").alias("section")
        )
    )
    hits = label_hits(rankings, baseline_ranks).select(
        "run_name", "section", rank_within().alias("rank")
    )
    # Count every label as a miss in every run. Each hit then subtracts 1 from the misses and adds 1 at its rank.
    misses = _run_section_grid(
        labels.sparkSession,
        runs,
        _count_labels_by_section(baseline_ranks, F.col("section")),
    )
    deltas = hits.withColumn("size", F.explode(F.lit([-1, 1])))
    deltas = deltas.withColumn("rank", F.when(F.col("size") == 1, F.col("rank")))
    run_rr, baseline_rr = (
        F.coalesce(1.0 / F.col(rank).cast("int"), F.lit(0.0))
        for rank in ("rank", "section")
    )
    counts = (
        deltas.unionByName(misses, allowMissingColumns=True)
        .groupBy("run_name", run_rr.alias("mrr"), (run_rr - baseline_rr).alias("gain"))
        .agg(F.sum("size").alias("count"))
        .where(F.col("count") > 0)
    )

    def bootstrap_run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["mrr", "gain"])
        total = pdf["count"].sum()
        draws = np.random.default_rng(seed).multinomial(
            total, pdf["count"] / total, resamples
        )
        row = [pdf["run_name"].iloc[0], total]
        for values in (pdf["mrr"].to_numpy(), pdf["gain"].to_numpy()):
            interval = np.quantile(
                draws @ values / total, [0.025, 0.975], method="inverted_cdf"
            )
            row += [pdf["count"] @ values / total, *interval]
        return pd.DataFrame([row])

    estimates_ddl = ", ".join(
        f"{name} double"
        for name in "mrr_at_10 mrr_low mrr_high gain gain_low gain_high".split()
    )
    intervals = counts.groupBy("run_name").applyInPandas(
        bootstrap_run, f"run_name string, n_queries bigint, {estimates_ddl}"
    )
    return runs.join(intervals, "run_name", "left").fillna({"n_queries": 0})
