"""Fuse the stored output of the ``lexical`` and ``semantic`` scorers over the same candidates.

Fusing lists that cover different candidates gives misleading ranks, so a declaration is fused only if it is *valid*:
all its rows have a regulation and a finite score, and each regulation has exactly one row from each scorer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.numbers import (
    quantize_score,
    finite_or_null,
    normalize_by_max,
)
from tariffmatch.operators.reports import (
    ValidationResult,
    sample_distinct_values,
    first_matching_condition,
    union_sections,
)
from tariffmatch.runtime.skew import WindowOps, first_rows, join_skewed, apply_per_group
from tariffmatch.runtime.workspace import store
from tariffmatch.schema import RANKING_COLUMNS, TOP_K, require_positive

RRF_CONSTANT = 60
SIDES = ("lexical", "semantic")
DECLARATION = ("declaration_id",)


def reciprocal_rank_score(lexical_rank, semantic_rank, constant: int):
    """Compute the reciprocal rank fusion (RRF) score of two ranks, given as Spark columns or NumPy arrays."""
    return 1.0 / (constant + lexical_rank) + 1.0 / (constant + semantic_rank)


@dataclass(frozen=True)
class ReciprocalRankFusion:
    """Fuse using only the two ranks, so the result is independent of each scorer's scale."""

    constant: int = RRF_CONSTANT

    details = ("lexical_rank", "semantic_rank")

    def __post_init__(self) -> None:
        require_positive(constant=self.constant)

    def score(self) -> Column:
        return reciprocal_rank_score(
            F.col("lexical_rank"), F.col("semantic_rank"), self.constant
        )

    def order(self) -> list[Column]:
        """Return ascending sort keys that put the best candidate first."""
        return [-self.score(), F.col("lexical_rank")]

    @staticmethod
    def prepare(pairs: DataFrame, window_ops: WindowOps) -> DataFrame:
        for scorer in SIDES:
            pairs = window_ops.number(
                pairs,
                f"{scorer}_rank",
                [F.desc(f"{scorer}_score"), F.asc("regulation_id")],
            )
        return pairs


@dataclass(frozen=True)
class WeightedScoreFusion:
    """Fuse using a weighted sum of the two scores, each normalized by its maximum for the declaration."""

    lexical_weight: float = 0.5
    semantic_weight: float = 0.5

    details = ()

    def score(self) -> Column:
        lexical, semantic = (
            normalize_by_max(F.col(f"{scorer}_score"), F.col(f"{scorer}_peak"))
            for scorer in SIDES
        )
        return self.lexical_weight * lexical + self.semantic_weight * semantic

    def order(self) -> list[Column]:
        """Return ascending sort keys that put the best candidate first."""
        return [
            -quantize_score(self.score()),
            -F.col("lexical_score"),
            F.col("regulation_id"),
        ]

    @staticmethod
    def prepare(pairs: DataFrame, window_ops: WindowOps) -> DataFrame:
        return window_ops.annotate(
            pairs, **{f"{scorer}_peak": F.max(f"{scorer}_score") for scorer in SIDES}
        )


@dataclass(frozen=True)
class LogOddsFusion:
    """Fuse the two raw scores using the coefficients of a trained fusion model."""

    intercept: float
    lexical: float
    semantic: float

    details = ()

    def score(self) -> Column:
        return (
            self.intercept
            + self.lexical * F.col("lexical_score")
            + self.semantic * F.col("semantic_score")
        )

    def order(self) -> list[Column]:
        """Return ascending sort keys that put the best candidate first."""
        return [-self.score(), F.col("regulation_id")]

    @staticmethod
    def prepare(pairs: DataFrame, window_ops: WindowOps) -> DataFrame:
        return pairs


FusionMethod = ReciprocalRankFusion | WeightedScoreFusion | LogOddsFusion


def _filter_fusion_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(
        F.col("scorer").isin(*SIDES) & F.col("declaration_id").isNotNull()
    )


def _pivot_scores(scores: DataFrame, *carried: Column) -> DataFrame:
    """Pivot to one row per pair. A scorer's score is null unless it has exactly one row and the score is finite."""
    counts = {scorer: F.count_if(F.col("scorer") == scorer) for scorer in SIDES}
    values = {
        scorer: F.max(F.when(F.col("scorer") == scorer, finite_or_null(F.col("score"))))
        for scorer in SIDES
    }
    status = (
        F.when((counts["lexical"] > 1) | (counts["semantic"] > 1), "repeated")
        .when(counts["semantic"] == 0, "lexical_only")
        .when(counts["lexical"] == 0, "semantic_only")
        .otherwise("matched")
    )
    return scores.groupBy("declaration_id", "regulation_id").agg(
        *(counts[scorer].alias(f"n_{scorer}") for scorer in SIDES),
        status.alias("status"),
        *(
            F.when(counts[scorer] == 1, values[scorer]).alias(f"{scorer}_score")
            for scorer in SIDES
        ),
        *carried,
    )


def _with_rejection_reason(pairs: DataFrame, window_ops: WindowOps) -> DataFrame:
    """Set ``reason`` on every pair of an invalid declaration to the first check that the declaration fails."""
    rejection_rules = {
        "null_regulation": F.col("regulation_id").isNull(),
        "repeated_pair": F.col("status") == "repeated",
        "unmatched_pair": F.col("status") != "matched",
        "score_not_finite": F.col("lexical_score").isNull()
        | F.col("semantic_score").isNull(),
    }
    rule_idx = F.coalesce(
        *(F.when(condition, i) for i, condition in enumerate(rejection_rules.values()))
    )
    return window_ops.annotate(pairs, reason=F.min(rule_idx)).withColumn(
        "reason", F.get(F.lit(list(rejection_rules)), "reason")
    )


def align_scores(scores: DataFrame, strict: bool = False) -> DataFrame:
    """Align the two scorers' output by pair, with a ``status`` that flags duplicate and unmatched pairs.

    If ``strict`` is set, raise ``ValueError`` when any pair is not ``matched``.
    """
    pairs = _pivot_scores(
        _filter_fusion_scores(scores).filter(F.col("regulation_id").isNotNull())
    )
    if strict and (
        invalid_ids := sample_distinct_values(
            pairs.filter(F.col("status") != "matched"), "declaration_id"
        )
    ):
        raise ValueError(
            f"both sides must hold the same pairs, once each; they differ for {invalid_ids}"
        )
    return pairs


def fuse(
    scores: DataFrame, method: FusionMethod, top_k: int = TOP_K
) -> ValidationResult:
    """Return the ``top_k`` regulations for each valid declaration, with the method's ``details`` columns appended.

    Each invalid declaration produces one rejected row.
    """
    require_positive(top_k=top_k)

    def rank_candidates(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        pairs = _with_rejection_reason(
            method.prepare(_pivot_scores(df), window_ops), window_ops
        ).withColumn("score", method.score())
        ranked = first_rows(pairs, DECLARATION, method.order(), top_k, "rank")
        return ranked.select(*RANKING_COLUMNS, *method.details, "reason")

    fused, rejected = ValidationResult.by(
        store(
            apply_per_group(_filter_fusion_scores(scores), DECLARATION, rank_candidates)
        ),
        F.col("reason"),
    )
    return ValidationResult(
        fused, rejected.filter(F.col("rank") == 1).select("declaration_id", "reason")
    )


def fuse_runs(
    rankings: DataFrame,
    baseline: str,
    other_runs: Sequence[str],
    top_k: int = TOP_K,
    constant: int = RRF_CONSTANT,
) -> ValidationResult:
    """Fuse the ``baseline`` run with each ``other_run`` separately, using their stored ranks; scores are ignored.

    A pair is fused if both ids are non-null and it has exactly one row, with a rank of at least 1, in each of the two
    runs. Rows of all other pairs are rejected; baseline rows are rejected once per other run.
    """
    require_positive(top_k=top_k, constant=constant)
    is_baseline = F.col("run_name") == baseline
    keys = ["other_run", "declaration_id", "regulation_id"]
    paired_runs = F.when(
        is_baseline, F.lit(list(other_runs)).cast("array<string>")
    ).otherwise(F.array("run_name"))
    selected = rankings.filter(F.col("run_name").isin(baseline, *other_runs))
    rank_cols = ["baseline_rank", "other_rank"]
    pair_aggs = {
        "baseline_rows": F.count_if(is_baseline),
        "other_rows": F.count_if(~is_baseline),
        "baseline_rank": F.max(F.when(is_baseline, F.coalesce("rank", F.lit(0)))),
        "other_rank": F.max(F.when(~is_baseline, F.coalesce("rank", F.lit(0)))),
    }
    rejection_rules = {
        "repeated_pair": F.greatest("baseline_rows", "other_rows") > 1,
        "bad_rank": F.least(*rank_cols) < 1,
        "unmatched_pair": F.least("baseline_rows", "other_rows") == 0,
    }

    def validate_pairs(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        pair_window_ops = replace(window_ops, keys=tuple(keys))
        validated = pair_window_ops.annotate(
            df.withColumn("other_run", F.explode(paired_runs)), **pair_aggs
        )
        validated = validated.withColumn(
            "reason", first_matching_condition(rejection_rules)
        ).drop("baseline_rows", "other_rows")
        # Deduplicate valid pairs by keeping only the other run's row.
        return validated.filter(F.col("reason").isNotNull() | ~is_baseline)

    valid, rejected = ValidationResult.by(
        store(
            apply_per_group(
                selected.dropna(subset=keys[1:]), DECLARATION, validate_pairs
            )
        ),
        F.col("reason"),
    )
    score = reciprocal_rank_score(
        *(F.col(name).cast("long") for name in rank_cols), constant
    ).alias("score")
    sort_keys = [F.desc("score"), *rank_cols, "regulation_id"]
    scored = valid.select(
        *keys,
        *(F.col(name).cast(rankings.schema["rank"].dataType) for name in rank_cols),
        score,
    )
    fused = apply_per_group(
        scored,
        DECLARATION,
        lambda pairs, _: first_rows(pairs, keys[:2], sort_keys, top_k, "rank"),
    )
    null_id_rows = selected.filter("declaration_id is null or regulation_id is null")
    null_id_rows = null_id_rows.select(
        "*", F.explode(paired_runs).alias("other_run"), F.lit("null_id").alias("reason")
    )
    return ValidationResult(
        fused.select("other_run", *RANKING_COLUMNS, *rank_cols),
        null_id_rows.unionByName(rejected.drop(*rank_cols)),
    )


def fuse_rankings(
    lexical: DataFrame,
    semantic: DataFrame,
    top_k: int = TOP_K,
    constant: int = RRF_CONSTANT,
) -> DataFrame:
    """Fuse two rankings by rank, ignoring scores. Both must contain the same pairs, without duplicates."""
    combined = union_sections(
        "run_name",
        {
            scorer: ranking.select(*RANKING_COLUMNS)
            for scorer, ranking in zip(SIDES, (lexical, semantic))
        },
    )
    fused, rejected = fuse_runs(combined, "lexical", ["semantic"], top_k, constant)
    if invalid_ids := sample_distinct_values(rejected, "declaration_id"):
        raise ValueError(
            f"both sides must hold the same pairs, once each; they differ for {invalid_ids}"
        )
    return fused.select(*RANKING_COLUMNS)


def expected_ranks_by_method(
    scores: DataFrame, labels: DataFrame, methods: Mapping[str, FusionMethod]
) -> DataFrame:
    """Return the rank of each label's expected regulation under each method (``run_name``), or null if unranked.

    Instead of building fused rankings, this counts the candidates ranked above the expected one for all methods at once.
    """
    ground_truth = labels.select("declaration_id", "expected_regulation_id")
    is_expected = F.bool_or(
        F.col("regulation_id") == F.col("expected_regulation_id")
    ).alias("is_expected")
    sort_keys = {
        f"key_{i}": F.struct(*method.order())
        for i, method in enumerate(methods.values())
    }

    def compute_ranks(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        pairs = _with_rejection_reason(
            _pivot_scores(df, is_expected), window_ops
        ).filter(F.col("reason").isNull())
        for prepare in dict.fromkeys(method.prepare for method in methods.values()):
            pairs = prepare(pairs, window_ops)
        pairs = pairs.select(
            "declaration_id",
            "is_expected",
            *(key.alias(name) for name, key in sort_keys.items()),
        )
        pairs = window_ops.annotate(
            pairs, expected=F.max(F.when(F.col("is_expected"), F.struct(*sort_keys)))
        )
        ranks = (
            F.count_if(F.col(name) < F.col("expected")[name]) + 1 for name in sort_keys
        )
        return (
            pairs.filter(F.col("expected").isNotNull())
            .groupBy("declaration_id")
            .agg(F.array(*ranks).alias("ranks"))
        )

    expected_ranks = apply_per_group(
        join_skewed(_filter_fusion_scores(scores), ground_truth, DECLARATION),
        DECLARATION,
        compute_ranks,
    )
    return (
        ground_truth.join(expected_ranks, "declaration_id", "left")
        .select(
            "declaration_id",
            "ranks",
            F.posexplode(F.lit(list(methods))).alias("number", "run_name"),
        )
        .select(
            "run_name",
            "declaration_id",
            F.get("ranks", F.col("number")).alias("expected_rank"),
        )
    )
