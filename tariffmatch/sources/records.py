"""Read declarations and regulations from JSON Lines files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.functions.binding import evaluate_once
from tariffmatch.functions.text import is_blank
from tariffmatch.runtime.workspace import store
from tariffmatch.schema import REQUIRED_DECLARATION_COLUMNS, REQUIRED_REGULATION_COLUMNS
from tariffmatch.sources.tables import require_path

# JSON keys and their Spark types. Column names are the lowercased keys. Ids, codes and amounts are strings to
# preserve leading zeros and malformed amounts.
DECLARATION_KEYS = {
    "declaration_id": "string",
    "G31_1": "string",
    "desc_extention": "string",
    "G011": "string",
    "G221": "string",
    "G34": "string",
    "G42": "string",
    "GD0": "string",
    "GD00": "string",
    "ND": "string",
    "G32": "bigint",
    "has_acceptance_docs": "boolean",
    "permitting_docs": "array<string>",
}
REGULATION_KEYS = dict.fromkeys(
    ("regulation_id", "code", "description", "notes", "explanation"), "string"
)

# Spark accepts these non-standard JSON extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MAX_PREVIEW_CHARS = 200


def raw_schema(field_types: Mapping[str, str]) -> str:
    """Build a schema that accepts any JSON value, so that one type mismatch cannot invalidate the whole record."""
    return ", ".join(
        f"{key} {'variant' if dtype.startswith('array') else 'string'}"
        for key, dtype in field_types.items()
    )


def typed_columns(field_types: Mapping[str, str]) -> list[Column]:
    """Cast the :func:`raw_schema` columns to their target types and lowercase their names. Failed casts yield null."""
    return [
        F.col(key).try_cast(dtype).alias(key.lower())
        for key, dtype in field_types.items()
    ]


def with_parsed_record(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Add ``record``, parsed with :func:`raw_schema`. It is null unless ``line`` is exactly one valid JSON object."""
    # Spark's parser ignores anything after the first value and unwraps arrays. To detect this, parse the line as the
    # first element of an array ending in a checksum, which comes second only if the line was exactly one value. The
    # parser also recovers from some syntax errors, which only the corrupt record column reveals.
    checksum = F.xxhash64("line").cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), "line", F.lit(',{"checksum":"'), checksum, F.lit('"}]}')
    )
    schema = f"items array<struct<{raw_schema(field_types)}, checksum string>>, corrupt string"
    parsed = F.from_json(
        wrapped, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    )
    is_valid = F.col("parsed.corrupt").isNull() & (
        F.get("parsed.items", 1)["checksum"] == checksum
    )
    record = F.when(is_valid, F.get("parsed.items", 0))
    return (
        lines.withColumn("parsed", evaluate_once(parsed))
        .withColumn("record", record)
        .drop("parsed")
    )


def find_missing_columns(
    lines: DataFrame, field_types: Mapping[str, str], required: Sequence[str]
) -> list[str]:
    """Return the ``required`` columns whose key is absent from every JSON object in the ``line`` column.

    The check short-circuits on the first record with all required keys, so little of a valid input is scanned.
    """
    required_keys = [key for key in field_types if key.lower() in required]
    json_keys = F.json_object_keys("line")
    if not lines.filter(
        F.array_size(F.array_except(F.lit(required_keys), json_keys)) == 0
    ).isEmpty():
        return []
    key_presence = lines.agg(
        *(F.bool_or(F.array_contains(json_keys, key)) for key in required_keys)
    ).first()
    return [
        key.lower()
        for key, is_present in zip(required_keys, key_presence)
        if not is_present
    ]


def read_json_lines(
    spark: SparkSession,
    path: str,
    field_types: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Parse JSON Lines with an explicit schema and materialize the result. Blank lines are skipped.

    Raise ``ValueError`` if a required key is absent from every record or any line is not exactly one JSON object.
    """
    lines = (
        spark.read.text(require_path(spark, path))
        .toDF("line")
        .filter(~is_blank("line"))
    )
    malformed = F.when(
        F.col("record").isNull(), F.left("line", F.lit(MAX_PREVIEW_CHARS))
    ).alias("malformed")
    parsed = store(
        with_parsed_record(lines, field_types)
        .select(malformed, "record.*")
        .select("malformed", *typed_columns(field_types))
    )
    if malformed_row := parsed.select("malformed").dropna().first():
        raise ValueError(f"malformed line in {path}: {malformed_row[0]}")
    if missing := find_missing_columns(lines, field_types, required):
        raise ValueError(f"missing columns: {missing} in {path}")
    return parsed.drop("malformed")


def read_declarations(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``columns`` (default: all) from ``declarations.jsonl``, which may be a single file or a directory."""
    field_types = {
        key: dtype
        for key, dtype in DECLARATION_KEYS.items()
        if columns is None or key.lower() in columns
    }
    return read_json_lines(
        spark,
        f"{data_dir}/declarations.jsonl",
        field_types,
        REQUIRED_DECLARATION_COLUMNS,
    )


def read_regulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``regulations.jsonl``, which may be a single file or a directory."""
    return read_json_lines(
        spark,
        f"{data_dir}/regulations.jsonl",
        REGULATION_KEYS,
        REQUIRED_REGULATION_COLUMNS,
    )
