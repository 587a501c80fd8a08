"""Jobs for ranker selection on dev labels, one-time holdout evaluation and error analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffmatch.functions.numbers import quantize_score
from tariffmatch.operators import evaluation, hierarchy, reranking
from tariffmatch.operators.embedding import Encoder
from tariffmatch.operators.fusion import SIDES
from tariffmatch.operators.ranking_checks import require_valid_runs, validated
from tariffmatch.operators.reports import literal_rows
from tariffmatch.operators.search.index import Index
from tariffmatch.operators.search.rankers import Ranker
from tariffmatch.operators.search.scorers import Bm25, Dense
from tariffmatch.operators.selection import keep_ids
from tariffmatch.plans import inputs, ranking
from tariffmatch.plans.settings import RankerSettings
from tariffmatch.runtime.session import run_concurrently
from tariffmatch.runtime.workspace import resolve_output_dir, store
from tariffmatch.schema import (
    RANKING_COLUMNS,
    SHORTLIST_LENGTH,
    TOP_K,
    require_positive,
)
from tariffmatch.sources.csv_files import write_predictions
from tariffmatch.sources.keyed_table import KeyedTable
from tariffmatch.sources.tables import read_table, write_table

RERANK_EXPERIMENT = "E7"
# Order matters: ties between experiments go to the one listed first.
EXPERIMENT_DESCRIPTIONS = {
    "E0": "word TF-IDF",
    "E1": "TF-IDF of words and word pairs",
    "E2": "character TF-IDF",
    "E2b": "BM25",
    "E3": "equal blend of word and character TF-IDF",
    "E4a": "character TF-IDF with explanations",
    "E4b": "character TF-IDF with explanations and notes",
    "E4c": "character TF-IDF with the names of ancestors",
    "E5": "cosine of embeddings",
    "E6": "rank fusion of character TF-IDF and embeddings",
    RERANK_EXPERIMENT: "the first thirty of E6, reranked by a pair model",
}
# Minimum holdout metrics required to promote a ranker to production.
QUALITY_THRESHOLDS = {
    "hit_at_1": 0.3,
    "hit_at_5": 0.68,
    "hit_at_10": 0.8,
    "mrr_at_10": 0.45,
}
# Configurations evaluated when the tuning job is given no settings.
DEFAULT_TUNING_GRID = (
    RankerSettings(),
    RankerSettings(constant=10),
    RankerSettings("bm25", k1=1.2, b=0.75),
    RankerSettings("bm25", k1=0.9, b=0.4),
    RankerSettings("tfidf", "word", (1, 3)),
    RankerSettings("tfidf", "char_wb", (2, 4)),
    RankerSettings("tfidf", "char"),
    RankerSettings("tfidf", "char", document_columns=("description", "explanation")),
)


def first_stage_rankers(encoder: Encoder) -> dict[str, Ranker]:
    """Return the first-stage ranker for each experiment in ``EXPERIMENT_DESCRIPTIONS``."""
    return {
        "E0": ranking.WORD_TFIDF,
        "E1": ranking.BIGRAM_TFIDF,
        "E2": ranking.CHAR_TFIDF,
        "E2b": Bm25(),
        "E3": ranking.WORD_CHAR_BLEND,
        "E4a": ranking.WITH_EXPLANATION,
        "E4b": ranking.WITH_EXPLANATION_AND_NOTES,
        "E4c": ranking.WITH_HIERARCHY,
        "E5": Dense(encoder),
        "E6": ranking.hybrid(encoder),
        RERANK_EXPERIMENT: ranking.hybrid(encoder),
    }


def experiment_suite_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: Sequence[str] = (),
    encoder: Encoder | None = None,
    model: reranking.PairModel | None = None,
) -> DataFrame:
    """Run all experiments, or those in ``only``, and upsert their dev metrics into the ``leaderboard`` table.

    All first-stage rankings are computed in a single pass over the declarations. Returns the full leaderboard,
    with the best experiment per slice flagged. Holdout labels are never used.
    """
    all_rankers = first_stage_rankers(inputs.resolve_encoder(spark, data_dir, encoder))
    if unknown := sorted(set(only) - set(all_rankers)):
        raise ValueError(f"unknown experiments: {unknown}")
    rankers = {
        name: ranker for name, ranker in all_rankers.items() if name in only or not only
    }

    declarations, regulations = inputs.read_validated_inputs(spark, data_dir)
    if ranking.WITH_HIERARCHY in rankers.values():
        nodes = hierarchy.hierarchy_nodes(inputs.read_tariff_lines(spark, data_dir))
        regulations = store(hierarchy.with_ancestors(regulations, nodes))
    rankings = _run_experiments(declarations, regulations, rankers, model)

    labels = read_table(spark, data_dir, "label_sheet")
    metrics = evaluation.slice_metrics(
        rankings, labels, list(rankers), ["dev", "dev_high"]
    )
    descriptions = literal_rows(
        spark,
        list(EXPERIMENT_DESCRIPTIONS.items()),
        "run_name string, configuration string",
    )
    updates = metrics.join(descriptions, "run_name").select(
        F.col("run_name").alias("experiment"),
        "slice_name",
        "configuration",
        *metrics.columns[2:],
    )
    leaderboard = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'experiments')}/leaderboard",
        ["experiment"],
    )
    leaderboard.upsert(updates)

    experiment_order = F.array_position(
        F.lit(list(EXPERIMENT_DESCRIPTIONS)), F.col("experiment")
    )
    sort_keys = [quantize_score(F.col("mrr_at_10")).desc(), experiment_order]
    rank = F.row_number().over(Window.partitionBy("slice_name").orderBy(*sort_keys))
    return leaderboard.read().withColumn("is_best", rank == 1)


def _run_experiments(
    declarations: DataFrame,
    regulations: DataFrame,
    rankers: dict[str, Ranker],
    model: reranking.PairModel | None,
) -> DataFrame:
    runs = {
        name: (ranker, SHORTLIST_LENGTH if name == RERANK_EXPERIMENT else TOP_K)
        for name, ranker in rankers.items()
    }
    first_stage = store(Index(regulations).rank_many(declarations, runs))
    is_shortlist = F.col("run_name") == RERANK_EXPERIMENT

    def validate_runs(
        rankings: DataFrame, run_names: Sequence[str], top_k: int = TOP_K
    ) -> DataFrame:
        require_valid_runs(rankings, declarations, regulations, run_names, top_k)
        return rankings

    def get_single_stage_runs() -> DataFrame:
        return validate_runs(
            first_stage.filter(~is_shortlist),
            [name for name in rankers if name != RERANK_EXPERIMENT],
        )

    def build_reranked_run() -> DataFrame:
        shortlist = validate_runs(
            first_stage.filter(is_shortlist), [RERANK_EXPERIMENT], SHORTLIST_LENGTH
        )
        reranked = reranking.rerank_shortlist(
            shortlist, declarations, regulations, model
        )
        return validate_runs(
            store(
                reranked.select(
                    *RANKING_COLUMNS, F.lit(RERANK_EXPERIMENT).alias("run_name")
                )
            ),
            [RERANK_EXPERIMENT],
        )

    if RERANK_EXPERIMENT not in rankers:
        return get_single_stage_runs()
    return DataFrame.unionByName(
        *run_concurrently(
            declarations.sparkSession, [get_single_stage_runs, build_reranked_run]
        )
    )


def tune_ranking_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Sequence[RankerSettings | Mapping | str] = (),
    encoder: Encoder | None = None,
    top_k: int = TOP_K,
    batch_size: int | None = None,
    device: str | None = None,
) -> DataFrame:
    """Evaluate ranker ``settings`` on the dev labels and use the best to write ``predictions.csv`` for all declarations.

    Each setting is a JSON object such as ``{"method": "bm25", "k1": 1.2}``; the default is ``DEFAULT_TUNING_GRID``.
    Returns the metrics per setting, numbered in input order. The highest MRR wins; ties go to the earlier setting.
    """
    require_positive(top_k=top_k)
    grid = [RankerSettings.of(setting) for setting in settings or DEFAULT_TUNING_GRID]
    if batch_size is not None or any(setting.needs_encoder for setting in grid):
        encoder = inputs.resolve_encoder(spark, data_dir, encoder).configured(
            batch_size, device
        )
    runs = {
        str(setting_no): (setting.ranker(encoder), TOP_K)
        for setting_no, setting in enumerate(grid, start=1)
    }
    declarations, regulations = inputs.read_validated_inputs(spark, data_dir)
    index = Index(regulations)
    labels = inputs.read_label_slice(spark, data_dir, "dev")

    # Declarations are ranked independently, so only the best setting needs to rank the unlabelled ones.
    labelled_declarations = keep_ids(declarations, labels)
    trial_rankings = store(index.rank_many(labelled_declarations, runs))
    require_valid_runs(trial_rankings, labelled_declarations, regulations, list(runs))
    metrics = evaluation.run_metrics(trial_rankings, labels, list(runs))
    report = store(
        metrics.select(
            F.col("run_name").cast("int").alias("setting_no"), *metrics.columns[1:]
        )
    )
    best_setting_no = (
        report.orderBy(quantize_score(F.col("mrr_at_10")).desc(), "setting_no")
        .first()
        .setting_no
    )

    rankings = index.rank(declarations, runs[str(best_setting_no)][0], top_k)
    write_predictions(
        validated(rankings, declarations, regulations, top_k),
        resolve_output_dir(spark, out_dir, "tuning"),
    )
    return report.withColumn("is_best", F.col("setting_no") == best_setting_no)


def holdout_evaluation_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Evaluate the production ranker on the holdout labels and report whether it meets the quality thresholds.

    Also writes each label's rank (``holdout_ranks``) and top three candidates (``holdout_candidates``).
    """
    declarations, regulations = inputs.read_inputs(spark, data_dir)
    labels = inputs.read_label_slice(spark, data_dir, "holdout")
    # Declarations are ranked independently, so the unlabelled ones can be skipped.
    ranker = ranking.hybrid(inputs.resolve_encoder(spark, data_dir, encoder))
    rankings = ranking.rank(
        keep_ids(declarations, labels), regulations, ranker
    ).withColumn("run_name", F.lit("hybrid"))

    output_columns = [
        "declaration_id",
        "expected_regulation_id",
        "confidence",
        "expected_rank",
    ]
    ranks = evaluation.label_outcomes(rankings, labels, ["hybrid"]).select(
        *output_columns
    )
    candidates = evaluation.inspect_candidates(rankings, labels, regulations).drop(
        "run_name"
    )
    out_dir = resolve_output_dir(spark, out_dir, "holdout")
    write_tasks = [
        lambda: write_table(ranks, out_dir, "holdout_ranks"),
        lambda: write_table(candidates, out_dir, "holdout_candidates"),
    ]
    stored_ranks, _ = run_concurrently(spark, write_tasks)
    threshold_checks = (
        quantize_score(F.col(name)) >= threshold
        for name, threshold in QUALITY_THRESHOLDS.items()
    )
    return evaluation.metrics(stored_ranks).withColumn(
        "meets_minimum", F.least(*threshold_checks).eqNullSafe(True)
    )


def error_analysis_job(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Report the production ranker's lexical and semantic ranks for the expected and top-ranked regulations.

    No top-k cutoff is applied.
    """
    declarations, regulations = inputs.read_validated_inputs(spark, data_dir)
    label_columns = ["declaration_id", "split", "confidence", "expected_regulation_id"]
    labels = read_table(spark, data_dir, "label_sheet").select(*label_columns)
    ranker = ranking.hybrid(inputs.resolve_encoder(spark, data_dir, encoder))
    ranks = Index(regulations).locate(
        declarations.join(labels, "declaration_id"), ranker, "expected_regulation_id"
    )

    def get_expected_field(column: str) -> Column:
        return F.max(
            F.when(
                F.col("regulation_id") == F.col("expected_regulation_id"), F.col(column)
            )
        )

    def get_top_ranked_field(column: str) -> Column:
        return F.max(F.when(F.col("rank") == 1, F.col(column)))

    fused_rank = get_expected_field("rank")
    return (
        ranks.join(labels, "declaration_id")
        .groupBy(*label_columns)
        .agg(
            *(
                get_expected_field(f"{side}_rank").cast("int").alias(f"{side}_rank")
                for side in SIDES
            ),
            fused_rank.alias("fused_rank"),
            get_top_ranked_field("regulation_id").alias("winner_id"),
            *(
                get_top_ranked_field(f"{side}_rank")
                .cast("int")
                .alias(f"winner_{side}_rank")
                for side in SIDES
            ),
            F.when(fused_rank == 1, "first")
            .when(fused_rank <= TOP_K, "misordered")
            .otherwise("missed")
            .alias("outcome"),
        )
    )
