"""Shared column names, plus argument and schema validation that does not trigger a Spark job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

RANKING_COLUMNS = ("declaration_id", "rank", "regulation_id", "score")
LABEL_COLUMNS = (
    "split",
    "selection_type",
    "declaration_id",
    "expected_regulation_id",
    "confidence",
    "alternative_regulation_id",
    "rationale",
)

# The id column comes first.
REQUIRED_DECLARATION_COLUMNS = ("declaration_id", "g31_1", "desc_extention")
REQUIRED_REGULATION_COLUMNS = ("regulation_id", "code", "description")

DECLARATION_TEXT_COLUMNS = ("g31_1", "desc_extention")
REGULATION_TEXT_COLUMNS = ("description", "notes", "explanation")

TOP_K = 10
SHORTLIST_LENGTH = 30


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {missing}")


def require_positive(**arguments: int) -> None:
    """Raise ``ValueError`` naming the first argument below 1."""
    for name, value in arguments.items():
        if value < 1:
            raise ValueError(f"{name} must be positive")
