"""Numeric expressions: finiteness checks, score comparison, amount parsing and exact percentages."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare summed scores at nine decimal places so that floating-point summation order cannot affect tie-breaking.
SCORE_SCALE = 1e9
TIE_TOLERANCE = 1 / SCORE_SCALE
# Doubles this large have no precision at the ninth decimal place, so rounding is skipped.
SCORE_ROUNDING_LIMIT = 1e15

# Optional sign, digits with at most one decimal point, optional exponent; allows surrounding ASCII whitespace.
AMOUNT_PATTERN = (
    r"\A\s*+([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite; false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def quantize_score(score: Column) -> Column:
    """Round the score to the precision used for ranking comparisons."""
    rounded = F.rint(score * SCORE_SCALE) / SCORE_SCALE
    return F.when(F.abs(score) < SCORE_ROUNDING_LIMIT, rounded).otherwise(score)


def normalize_by_max(score: Column, max_score: Column) -> Column:
    """Divide the score by ``max_score``, or leave it unchanged if ``max_score`` is not positive."""
    return score / F.when(max_score > 0, max_score).otherwise(1.0)


def parse_amount(text: Column) -> Column:
    """Parse text as a finite double, or return null. A plain cast would also accept ``15d`` and ``NaN``."""
    return finite_or_null(F.regexp_extract(text, AMOUNT_PATTERN, 1).try_cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an exact percentage of ``total``, rounded half-even to 2 decimals; null if ``total`` is 0."""
    total = F.nullif(total, F.lit(0))
    basis_points = integer_divide(part * 10_000, total)
    twice_remainder = part * 10_000 % total * 2
    round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (basis_points % 2 == 1)
    )
    return (basis_points + round_up.cast("long")) / 100


def is_finite_vector(vector: Column, dimensions: int) -> Column:
    """Return whether the array consists of exactly ``dimensions`` finite numbers."""
    # When the value is absent, array_contains returns null instead of false if and only if the array contains a null.
    has_no_missing = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(
        (F.array_size(vector) == dimensions) & has_no_missing & is_bounded, F.lit(False)
    )


def is_finite_nonzero_vector(vector: Column, dimensions: int) -> Column:
    """Return whether the vector is finite and nonzero, as required for cosine similarity."""
    return is_finite_vector(vector, dimensions) & (
        (F.array_max(vector) != 0) | (F.array_min(vector) != 0)
    )
