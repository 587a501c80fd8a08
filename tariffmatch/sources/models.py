"""Load trained models from small Parquet tables. Missing, uncommitted or incomplete models raise an error."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.operators.code_groups import BIAS_TERM
from tariffmatch.operators.finetuning import TunedWeights
from tariffmatch.schema import require_columns
from tariffmatch.sources.tables import read_committed_table


def _are_finite(values: Iterable[float | None]) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def _read_model_table(
    spark: SparkSession, model_dir: str, name: str, columns: Collection[str]
) -> DataFrame:
    table = read_committed_table(spark, model_dir, name)
    require_columns(table, columns)
    return table.select(*columns)


def load_coefficients(
    spark: SparkSession, model_dir: str, name: str, features: Collection[str]
) -> dict[str, float]:
    """Load the coefficients of the ``fusion_model`` or ``reranker_model``, keyed by feature."""
    rows = _read_model_table(spark, model_dir, name, ["feature", "coefficient"]).take(
        len(features) + 1
    )
    coefficients = dict(rows)
    if len(rows) != len(features) or not _are_finite(map(coefficients.get, features)):
        raise ValueError(
            f"{name} is incomplete: it needs one finite coefficient for each of {list(features)}"
        )
    return coefficients


def load_pair_model(
    spark: SparkSession, model_dir: str, dimensions: int
) -> TunedWeights:
    models = [
        TunedWeights(*row)
        for row in _read_model_table(
            spark, model_dir, "pair_model", TunedWeights._fields
        ).take(2)
    ]
    if (
        len(models) != 1
        or len(models[0].axes or ()) != dimensions
        or not _are_finite([*models[0][:-1], *models[0].axes])
    ):
        raise ValueError(
            f"pair_model is incomplete: it needs one row of finite weights for {dimensions} axes"
        )
    return models[0]


def load_group_model(spark: SparkSession, model_dir: str) -> DataFrame:
    model = _read_model_table(spark, model_dir, "group_model", ["term", "votes"])
    if model.filter((F.col("term") == BIAS_TERM) & (F.size("votes") > 0)).isEmpty():
        raise ValueError(
            "group_model is incomplete: it has no vote for a text without known words"
        )
    return model
