"""Expressions for working with tariff codes and parsing tariff schedule lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffmatch.functions.text import SPACE, strip

CODE_LENGTH = 10
# Code prefix length for each level of the tariff hierarchy.
LEVEL_LENGTHS = {"group": 2, "heading": 4, "subheading": 6}


def is_full_code(code: Column) -> Column:
    """Return whether the code is exactly ten ASCII digits."""
    return F.coalesce(code.rlike(rf"\A[0-9]{{{CODE_LENGTH}}}\z"), F.lit(False))


def ancestor_code(code: Column, level: str) -> Column:
    """Return the code prefix for the ``group``, ``heading`` or ``subheading`` level."""
    return F.substring(code, 1, LEVEL_LENGTHS[level])


def parse_node_code(line: Column) -> Column:
    """Extract the code from a line of the form ``0301 | text``; return an empty string for any other line."""
    return F.regexp_extract(line, rf"(?s)\A{SPACE}*+([0-9]{{2,10}}){SPACE}*+\|.", 1)


def parse_node_description(line: Column) -> Column:
    """Extract the text after the first pipe, removing the first run of indentation dashes and any trailing colons."""
    text = strip(F.regexp_replace(line, rf"\A[^|]*+\|{SPACE}*+[-–—]*+", ""))
    return F.rtrim(text, F.lit(":"))


def parse_leading_code(line: Column) -> Column:
    """Extract a code of 4 to 10 digits that is alone on the line or precedes the first pipe; empty if there is none."""
    return F.regexp_extract(line, rf"\A{SPACE}*+([0-9]{{4,10}}){SPACE}*+(?:\||\z)", 1)
