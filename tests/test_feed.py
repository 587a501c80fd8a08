"""Tests that feed line validation matches a strict JSON parser."""

import json
import random

from tariffmatch.sources.feed import parse_lines
from tests.support import rows

RECORD = (
    '{"G32": 12, "G31_1": "вал \\"А\\" \\u0431", "permitting_docs": ["a", null, 1.5], "GD0": {"a": [true]}, '
    '"sender": {"desk": "x"}, "declaration_id": "D1"}'
)


def make_corrupted_lines(count):
    """Yield randomly corrupted copies of a synthetic record."""
    rng = random.Random(0)
    for _ in range(count):
        offset = rng.randrange(len(RECORD) + 1)
        insertion = rng.choice(
            ["", *"{}[],:\"'\\ \t0x-.", "NaN", "/**/", "null", "}]", '""']
        )
        yield RECORD[:offset] + insertion + RECORD[
            offset + rng.choice([0, 0, 1, 2, 1000]) :
        ]


def reference_rejection_reason(line):
    def reject_constant(constant):
        raise ValueError(constant)

    if not line.strip():
        return "blank"
    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "malformed"
    return "no_id" if value.get("declaration_id") is None else None


def test_corrupted_line_rejection_matches_strict_json_parser(spark):
    lines = sorted(set(make_corrupted_lines(20_000)))
    parsed_rows = rows(
        parse_lines(spark.createDataFrame([[line] for line in lines], "line string")),
        "line",
        "fault",
    )
    assert len(parsed_rows) == len(lines)
    assert [
        (line, reason)
        for line, reason in parsed_rows
        if reason != reference_rejection_reason(line)
    ] == []
