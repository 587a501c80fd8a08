"""Helpers to avoid re-evaluating an expensive expression that is referenced multiple times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` and pass it to ``body``, so array lambdas that reference it do not recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that Catalyst cannot inline its expression into downstream filters and projections."""
    return F.explode(F.array(value))
