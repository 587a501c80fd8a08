"""Jobs that fuse stored results: the ``pair_scores`` of two external scorers, or the rankings of previous runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.operators import fusion, scores
from tariffmatch.operators.evaluation import metrics, run_names
from tariffmatch.operators.reports import cartesian_grid, union_sections
from tariffmatch.plans.inputs import read_label_slice
from tariffmatch.runtime.workspace import resolve_output_dir
from tariffmatch.schema import RANKING_COLUMNS, TOP_K
from tariffmatch.sources.csv_files import read_ranking
from tariffmatch.sources.tables import quarantine, read_table


def top_k(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_K,
    strict: bool = False,
) -> DataFrame:
    """Return the top ``k`` regulations per scorer and declaration.

    Rows missing an ID or a finite score are written to ``quarantine``.
    """
    rankings = scores.top_k(read_table(spark, data_dir, "pair_scores"), k)
    return quarantine(rankings, resolve_output_dir(spark, out_dir, "top-k"), strict)


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize scores to a common scale by dividing by the maximum per scorer and declaration."""
    return scores.normalize_scores(read_table(spark, data_dir, "pair_scores"))


def align_rankings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Align scores by (declaration, regulation) pair to find the duplicate and unmatched pairs that prevent fusion."""
    return fusion.align_scores(read_table(spark, data_dir, "pair_scores"), strict)


def fuse_rrf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_K,
    constant: int = fusion.RRF_CONSTANT,
    strict: bool = False,
) -> DataFrame:
    """Combine the scorers using reciprocal rank fusion (RRF).

    Declarations whose pairs do not align across scorers are written to ``quarantine``.
    """
    fused = fusion.fuse(
        read_table(spark, data_dir, "pair_scores"),
        fusion.ReciprocalRankFusion(constant),
        k,
    )
    valid_rankings = quarantine(
        fused, resolve_output_dir(spark, out_dir, "fusion"), strict
    )
    return valid_rankings.select(
        *RANKING_COLUMNS, *(F.col(f"{side}_rank").cast("int") for side in fusion.SIDES)
    )


def fuse_weighted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_K,
    lexical_weight: float = 0.5,
    strict: bool = False,
) -> DataFrame:
    """Combine the scorers using a weighted sum of their normalized scores.

    Declarations whose pairs do not align across scorers are written to ``quarantine``.
    """
    method = fusion.WeightedScoreFusion(lexical_weight, 1 - lexical_weight)
    fused = fusion.fuse(read_table(spark, data_dir, "pair_scores"), method, k)
    return quarantine(
        fused, resolve_output_dir(spark, out_dir, "fusion"), strict
    ).select(*RANKING_COLUMNS)


def fuse_stored_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baseline: str = "baseline",
    paths: Sequence[str] = (),
    k: int = TOP_K,
    constant: int = fusion.RRF_CONSTANT,
    strict: bool = False,
) -> DataFrame:
    """Fuse the ``baseline`` run in ``run_rankings`` with each of the other runs, using stored ranks without rescoring.

    If ``paths`` is given (tables or CSV output from the ranking jobs), the first is fused with each of the others
    instead. Rows for pairs that do not align are written to ``quarantine``.
    """
    if len(paths) == 1 or len(set(paths)) < len(paths):
        raise ValueError("paths must name at least two rankings, each once")
    if paths:
        baseline, *other_runs = paths
        rankings = union_sections(
            "run_name", {path: read_ranking(spark, path) for path in paths}
        )
    else:
        rankings = read_table(spark, data_dir, "run_rankings")
        other_runs = [run for run in run_names(rankings) if run != baseline]
    fused = fusion.fuse_runs(rankings, baseline, other_runs, k, constant)
    return quarantine(fused, resolve_output_dir(spark, out_dir, "fusion"), strict)


def fusion_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    constants: Sequence[int] = (1, 10, 30, 60, 100),
    lexical_percents: Sequence[int] = (0, 25, 50, 75, 100),
) -> DataFrame:
    """Compute dev metrics for each RRF constant and each score fusion weight."""
    methods = {
        f"rrf {constant}": fusion.ReciprocalRankFusion(constant)
        for constant in constants
    }
    methods |= {
        f"weighted {p}": fusion.WeightedScoreFusion(p / 100, (100 - p) / 100)
        for p in lexical_percents
    }
    pair_scores = read_table(spark, data_dir, "pair_scores")
    labels = read_label_slice(spark, data_dir, "dev")
    outcomes = fusion.expected_ranks_by_method(pair_scores, labels, methods)
    report = metrics(
        outcomes, ["run_name"], groups=cartesian_grid(spark, run_name=methods)
    )
    name_parts = F.split("run_name", " ")
    return report.select(
        name_parts[0].alias("method"),
        name_parts[1].cast("int").alias("setting"),
        *report.columns[1:],
    )
