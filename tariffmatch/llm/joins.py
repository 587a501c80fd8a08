"""Skew-aware joins between a large DataFrame and a per-key lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.runtime.sizing import is_small
from tariffmatch.runtime.skew import join_skewed


class LookupTable:
    """A materialized table keyed by its first column. Joins broadcast it if small and split hot keys otherwise."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self._is_small = is_small(table)

    def join(self, df: DataFrame, *column_names: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table on its key. ``column_names``, if given, rename the table's columns first."""
        table = self.table.toDF(*(column_names or self.table.columns))
        join_keys = table.columns[:1]
        return (
            df.join(F.broadcast(table), join_keys, how)
            if self._is_small
            else join_skewed(df, table, join_keys, how)
        )
