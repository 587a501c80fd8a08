"""Slices of the labeled data used to evaluate rankings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("dev", "holdout")
CONFIDENCES = ("high", "medium", "low")
SLICES = ("dev", "dev_high", "holdout")


def in_slice(name: str) -> Column:
    """Return whether a label belongs to the named slice; never null.

    ``dev`` excludes only ``low`` confidence labels, ``dev_high`` includes only ``high`` confidence labels, and
    ``holdout`` includes all confidence levels.
    """
    split = F.col("split")
    confidence = F.col("confidence")
    if name == "dev":
        return split.eqNullSafe("dev") & ~confidence.eqNullSafe("low")
    if name == "dev_high":
        return split.eqNullSafe("dev") & confidence.eqNullSafe("high")
    if name == "holdout":
        return split.eqNullSafe("holdout")
    raise ValueError(f"slice must be one of {SLICES}, not {name!r}")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    empty = F.array().cast("array<string>")
    return F.concat(
        empty,
        *(
            F.when(cond, F.array(F.lit(name))).otherwise(empty)
            for name, cond in conditions.items()
        ),
    )


def slice_names(slices: Sequence[str] = SLICES) -> Column:
    """Return an array of the names in ``slices`` that a label belongs to."""
    return matching_condition_names({name: in_slice(name) for name in slices})
