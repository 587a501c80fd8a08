"""Parquet inputs and outputs."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from tariffmatch.operators.reports import ValidationResult
from tariffmatch.runtime.session import run_concurrently
from tariffmatch.runtime.workspace import exists


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``FileNotFoundError``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(require_path(spark, f"{data_dir}/{name}.parquet"))


def read_committed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table written by :func:`write_table`. Raise ``ValueError`` if its ``_SUCCESS`` marker is missing."""
    path = require_path(spark, f"{data_dir}/{name}.parquet")
    if not exists(spark, f"{path}/_SUCCESS"):
        raise ValueError(f"{path} is incomplete")
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, (functools.partial(read_table, spark, data_dir, name) for name in names)
    )


def write_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite ``<out_dir>/<name>.parquet`` with ``df`` and return a DataFrame that reads it back."""
    path = f"{out_dir}/{name}.parquet"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path, mode="overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine(
    validation: ValidationResult, out_dir: str, strict: bool = False
) -> DataFrame:
    """Return the valid rows. Rejected rows are written to the ``quarantine`` table, or raise an error if ``strict``."""
    if strict:
        return validation.strict()
    write_table(validation.rejected, out_dir, "quarantine")
    return validation.kept
