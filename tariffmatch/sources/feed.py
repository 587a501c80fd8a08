"""Parse the feed of new and corrected declarations: raw JSON lines that may be late, duplicated or malformed.

Rows with the same ``line_id`` are duplicates. The latest record for a ``declaration_id`` is the one with the
greatest ``sent_at`` (null counts as the earliest), with ties broken by the greatest ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.text import is_blank
from tariffmatch.operators.reports import first_matching_condition
from tariffmatch.runtime.skew import first_rows
from tariffmatch.schema import REQUIRED_DECLARATION_COLUMNS
from tariffmatch.sources.records import (
    DECLARATION_KEYS,
    find_missing_columns,
    typed_columns,
    with_parsed_record,
)

FEED_SCHEMA = "line_id bigint, sent_at timestamp_ntz, line string"
VERSION_COLUMNS = ("sent_at", "line_id")
REJECTION_REASONS = ("blank", "malformed", "no_id")
DECLARATION_COLUMNS = tuple(key.lower() for key in DECLARATION_KEYS)


def parse_lines(feed: DataFrame) -> DataFrame:
    """Add declaration columns to a batch or streaming feed, with the rejection reason for invalid lines in ``fault``."""
    conditions = (
        is_blank("line"),
        F.col("record").isNull(),
        F.col("record.declaration_id").isNull(),
    )
    return (
        with_parsed_record(feed, DECLARATION_KEYS)
        .select(
            *feed.columns,
            first_matching_condition(dict(zip(REJECTION_REASONS, conditions))).alias(
                "fault"
            ),
            "record.*",
        )
        .select(*feed.columns, "fault", *typed_columns(DECLARATION_KEYS))
    )


def is_object() -> Column:
    """Return whether a parsed line is a single complete JSON object, with or without an id."""
    return F.col("fault").isNull() | (F.col("fault") == "no_id")


def find_missing_required_columns(parsed: DataFrame) -> list[str]:
    """Return the required declaration columns whose key is absent from every JSON object in the feed."""
    return find_missing_columns(
        parsed.filter(is_object()), DECLARATION_KEYS, REQUIRED_DECLARATION_COLUMNS
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, and their rejection reason as ``status``."""
    return parsed.filter(F.col("fault").isNotNull()).select(
        "line_id", "sent_at", "line", F.col("fault").alias("status")
    )


def get_latest_records(parsed: DataFrame) -> DataFrame:
    """Return the latest valid record for each declaration, with the version columns first."""
    records = parsed.filter(F.col("fault").isNull()).select(
        *VERSION_COLUMNS, *DECLARATION_COLUMNS
    )
    return first_rows(
        records,
        ["declaration_id"],
        [F.desc_nulls_last(name) for name in VERSION_COLUMNS],
        1,
        "age",
    ).drop("age")


def with_status(parsed: DataFrame) -> DataFrame:
    """Add ``status`` to already deduplicated parsed lines: the rejection reason, ``superseded`` or ``accepted``."""
    # Join on line_id rather than declaration_id to avoid skew from declarations with many versions.
    accepted = get_latest_records(parsed).select(
        "line_id", F.lit("accepted").alias("status")
    )
    status = F.coalesce("fault", "status", F.lit("superseded"))
    return parsed.join(accepted, "line_id", "left").withColumn("status", status)
