"""Shared input readers and validation for jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.functions.labels import in_slice
from tariffmatch.functions.numbers import is_finite_nonzero_vector
from tariffmatch.operators.embedding import DIMENSIONS, Encoder, WordVectorEncoder
from tariffmatch.operators.input_checks import require_table
from tariffmatch.operators.reports import ValidationResult
from tariffmatch.operators.terms import build_texts
from tariffmatch.runtime.session import run_concurrently
from tariffmatch.runtime.workspace import exists
from tariffmatch.schema import (
    DECLARATION_TEXT_COLUMNS,
    REQUIRED_DECLARATION_COLUMNS,
    REQUIRED_REGULATION_COLUMNS,
)
from tariffmatch.sources import feed
from tariffmatch.sources.csv_files import is_csv, read_sheet
from tariffmatch.sources.records import read_declarations, read_regulations
from tariffmatch.sources.tables import read_table, read_tables, require_path
from tariffmatch.sources.tariff_dump import read_numbered_lines

TARIFF_LINES_FILE = "tariff_lines.txt"


def validate_inputs(declarations: DataFrame, regulations: DataFrame) -> None:
    """Raise an error unless both tables have their required columns and unique IDs."""
    checks = [
        lambda: require_table(declarations, REQUIRED_DECLARATION_COLUMNS),
        lambda: require_table(regulations, REQUIRED_REGULATION_COLUMNS),
    ]
    run_concurrently(declarations.sparkSession, checks)


def read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the declarations and regulations tables."""
    return read_tables(spark, data_dir, "declarations", "regulations")


def read_validated_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the declarations and regulations tables and check them with :func:`validate_inputs`."""
    declarations, regulations = read_inputs(spark, data_dir)
    validate_inputs(declarations, regulations)
    return declarations, regulations


def read_jsonl_inputs(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> list[DataFrame]:
    """Read declarations (optionally only the given ``columns``) and regulations from JSON Lines."""
    read_tasks = [
        lambda: read_declarations(spark, data_dir, columns),
        lambda: read_regulations(spark, data_dir),
    ]
    return run_concurrently(spark, read_tasks)


def read_validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``declaration_feed``, raising an error if a required key is missing from every line of a non-empty feed."""
    lines = read_table(spark, data_dir, "declaration_feed")
    if (
        missing_columns := feed.find_missing_required_columns(feed.parse_lines(lines))
    ) and not lines.isEmpty():
        raise ValueError(f"missing columns: {missing_columns} in the feed")
    return lines


def read_csv_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read labels or a sample as CSV if the path ends in ``.csv``, otherwise as Parquet."""
    return (
        read_sheet(spark, path)
        if is_csv(path)
        else spark.read.parquet(require_path(spark, path))
    )


def declaration_texts(declarations: DataFrame) -> DataFrame:
    return build_texts(declarations, "declaration_id", DECLARATION_TEXT_COLUMNS)


def regulation_descriptions(regulations: DataFrame) -> DataFrame:
    return build_texts(regulations, "regulation_id", ["description"])


def resolve_encoder(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> Encoder:
    """Return ``encoder``, or build one from the ``encoder_words`` table. Raises an error if neither is available."""
    return encoder or WordVectorEncoder(read_table(spark, data_dir, "encoder_words"))


def read_label_slice(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the labels in the ``dev``, ``dev_high`` or ``holdout`` slice."""
    return read_table(spark, data_dir, "label_sheet").filter(in_slice(name))


def read_tariff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tariff schedule from the ``tariff_lines`` table, falling back to ``tariff_lines.txt``."""
    if exists(spark, f"{data_dir}/tariff_lines.parquet"):
        return read_table(spark, data_dir, "tariff_lines")
    return read_numbered_lines(spark, f"{data_dir}/{TARIFF_LINES_FILE}")


def read_vectors(spark: SparkSession, data_dir: str, entity: str) -> ValidationResult:
    """Read stored ``declaration`` or ``regulation`` embeddings, rejecting any that are not finite, nonzero vectors."""
    vectors = read_table(spark, data_dir, f"{entity}_vectors")
    is_valid = is_finite_nonzero_vector(F.col("embedding"), DIMENSIONS)
    invalid_ids = vectors.filter(~is_valid).select(
        F.col(f"{entity}_id").alias("record_id")
    )
    return ValidationResult(
        vectors.filter(is_valid),
        invalid_ids.withColumn("reason", F.lit(f"unusable_{entity}_vector")),
    )
