"""Convert raw pair scores into ranked lists.

A table of pair scores has ``scorer``, ``declaration_id``, ``regulation_id`` and ``score``. A *pool* is the
set of regulations that one scorer scored for one declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.numbers import is_finite, normalize_by_max
from tariffmatch.operators.reports import ValidationResult, first_matching_condition
from tariffmatch.runtime.sizing import repartition_by_size
from tariffmatch.runtime.skew import (
    WindowOps,
    SkewedWindowOps,
    first_rows,
    apply_per_group,
)
from tariffmatch.schema import RANKING_COLUMNS, TOP_K, require_positive

POOL = ("scorer", "declaration_id")
PAIR = (*POOL, "regulation_id")


def _validate_scores(scores: DataFrame) -> ValidationResult:
    null_id = F.col("declaration_id").isNull() | F.col("regulation_id").isNull()
    return ValidationResult.by(
        scores,
        first_matching_condition(
            {"null_id": null_id, "score_not_finite": ~is_finite("score")}
        ),
    )


def _max_score_per_pair(scores: DataFrame, window_ops: WindowOps) -> DataFrame:
    """Deduplicate pairs, keeping the maximum score.

    Non-skewed pools already arrive in partitions of bounded size; skewed pools are repartitioned by size here.
    """
    max_score = F.max("score").alias("score")
    if isinstance(window_ops, SkewedWindowOps):
        # Pre-aggregate per source partition, so that a pair's duplicates are never all shuffled to one task.
        salted = repartition_by_size(
            scores.withColumn("_source", F.spark_partition_id()), *PAIR, "_source"
        )
        scores = repartition_by_size(
            salted.groupBy(*PAIR, "_source").agg(max_score), *PAIR
        )
    return scores.groupBy(*PAIR).agg(max_score)


def top_k(scores: DataFrame, k: int = TOP_K) -> ValidationResult:
    """Rank each pool from 1 by descending score, breaking ties by ascending regulation id, and keep the top ``k``.

    Duplicate pairs count once, with their maximum score. Rows with a null id or without a finite score are rejected.
    """
    require_positive(top_k=k)

    def select_top_k(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        return first_rows(
            _max_score_per_pair(df, window_ops),
            window_ops.keys,
            [F.desc("score"), "regulation_id"],
            k,
            "rank",
        )

    valid, rejected = _validate_scores(scores)
    return ValidationResult(
        apply_per_group(valid, POOL, select_top_k).select("scorer", *RANKING_COLUMNS),
        rejected,
    )


def normalize_scores(scores: DataFrame) -> DataFrame:
    """Add ``normalized`` to each valid pair: its score divided by the pool's maximum, if that maximum is positive."""

    def normalize_pools(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        pairs = window_ops.annotate(
            _max_score_per_pair(df, window_ops), peak=F.max("score")
        )
        return pairs.withColumn(
            "normalized", normalize_by_max(F.col("score"), F.col("peak"))
        ).drop("peak")

    return apply_per_group(_validate_scores(scores).kept, POOL, normalize_pools)
