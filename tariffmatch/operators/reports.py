"""Reporting helpers: labelled unions, Cartesian grids, and validation results with rejected rows."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of offending ids shown in an error message or report.
EXAMPLE_COUNT = 5


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def union_sections(name: str, sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column ``name`` that holds each row's section key."""
    return union_all(
        df.select(F.lit(key).alias(name), "*") for key, df in sections.items()
    )


def explode_names(names: Iterable[str]) -> Column:
    """Explode a short list of literal names into one row per name."""
    return F.explode(F.lit(list(names)).cast("array<string>"))


def cartesian_grid(spark: SparkSession, **axes: Iterable[str]) -> DataFrame:
    """Build the Cartesian product of small ``axes``, so that a report also includes groups with no data."""
    grid = spark.range(1, numPartitions=1)
    for axis, names in axes.items():
        grid = grid.withColumn(axis, explode_names(names))
    return grid.drop("id")


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike with ``createDataFrame``, reading it needs no Python worker."""
    structs = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )


def one_row_each(
    frame: DataFrame, aggregates: Mapping[str, Column], name: str, value: str
) -> DataFrame:
    """Compute several aggregates of the same type in a single pass and unpivot them into key-value rows."""
    structs = (
        F.struct(F.lit(key).alias(name), aggregate.alias(value))
        for key, aggregate in aggregates.items()
    )
    return frame.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def sample_distinct_values(frame: DataFrame, column: str) -> list:
    """Return up to ``EXAMPLE_COUNT`` of a column's smallest distinct values, for use in error messages."""
    return [
        row[0]
        for row in frame.select(column).distinct().orderBy(column).take(EXAMPLE_COUNT)
    ]


class ValidationResult(NamedTuple):
    """The valid output and the rejected input rows, each with a rejection ``reason``."""

    kept: DataFrame
    rejected: DataFrame

    @classmethod
    def by(cls, frame: DataFrame, reason: Column) -> ValidationResult:
        """Keep the rows where ``reason`` is null and reject the rest."""
        annotated = frame.withColumn("reason", reason)
        is_valid = F.col("reason").isNull()
        return cls(
            annotated.filter(is_valid).drop("reason"), annotated.filter(~is_valid)
        )

    def strict(self) -> DataFrame:
        """Return the valid output if nothing was rejected; otherwise raise ``ValueError``."""
        rejections = (
            self.rejected.groupBy("reason")
            .agg(F.count("*"), F.min("declaration_id"))
            .orderBy("reason")
            .collect()
        )
        if rejections:
            summary = "; ".join(
                f"{reason}: {n}, such as declaration {example!r}"
                for reason, n, example in rejections
            )
            raise ValueError(f"unusable input ({summary})")
        return self.kept
