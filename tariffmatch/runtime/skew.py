"""Skew-aware joins and window operations.

Rows are first counted per key. Non-skewed keys use a regular join or window, while the rows of hot keys stay
distributed across the cluster and produce the same result. Neither path drops rows, and every hot key is split.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmatch.runtime.sizing import (
    GROUP_ROWS,
    fits_broadcast,
    is_auto_broadcast,
    scanned_bytes,
    shuffle_partitions,
    repartition_if_small,
)
from tariffmatch.runtime.workspace import materialize

STORED_ROW_BYTES = 32
KEY_BUCKETS = 1 << 16


class HotKeyTable:
    """A materialized table with one row per hot key that can be joined without sending a key's rows to one task.

    The table is broadcast if its measured size allows. Otherwise the join is salted: the table is replicated once
    per shuffle partition, and rows on the other side get a hash-based salt. Join keys are compared null-safely.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(table)
        self.keys = list(keys)

    @functools.cached_property
    def _fits(self) -> bool:
        return fits_broadcast(self.table)

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        table, keys = F.broadcast(self.table), self.keys
        if not self._fits:
            num_salts, keys = shuffle_partitions(rows.sparkSession), [*keys, "_salt"]
            table = self.table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(1), F.lit(num_salts)))
            )
            rows = rows.withColumn(
                "_salt",
                F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts))
                + 1,
            )
        aliases = {key: f"_right_{key}" for key in keys}
        condition = functools.reduce(
            operator.and_,
            (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
        )
        return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
            "_salt", *aliases.values()
        )


def find_hot_keys(frame: DataFrame, keys: Sequence[str]) -> HotKeyTable | None:
    """Return all keys whose row count exceeds the per-task limit, or None if there are none.

    Counting is skipped if the whole input is no larger than one group at that limit. Otherwise rows are first counted
    in a fixed number of hash buckets, so that no task needs a counter for every key it reads. A hot key always falls
    in a hot bucket, so exact counts are computed only for the keys in those buckets.
    """
    max_rows = GROUP_ROWS.get(frame.sparkSession)
    if scanned_bytes(frame) <= max_rows * STORED_ROW_BYTES:
        return None
    bucketed = frame.select(
        *keys, F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).alias("_bucket")
    )
    hot_buckets = _find_keys_over_threshold(bucketed, ["_bucket"], max_rows)
    return (
        None
        if hot_buckets is None
        else _find_keys_over_threshold(
            hot_buckets.join(bucketed, "left_semi"), keys, max_rows
        )
    )


def _find_keys_over_threshold(
    frame: DataFrame, keys: Sequence[str], most: int
) -> HotKeyTable | None:
    key_counts = frame.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = HotKeyTable(key_counts.filter(F.col("_rows") > most).drop("_rows"), keys)
    return None if hot_keys.table.isEmpty() else hot_keys


def join_skewed(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``table`` of any size that has one row per key."""
    keys = list(keys)
    hot_keys = None if is_auto_broadcast(table) else find_hot_keys(facts, keys)
    if hot_keys is None:
        return facts.join(table, keys, how)
    hot_lookup = HotKeyTable(
        hot_keys.join(table.dropna(subset=keys), "left_semi"), keys
    )
    non_skewed = hot_keys.join(facts, "left_anti").join(table, keys, how)
    return non_skewed.unionByName(
        hot_lookup.join(hot_keys.join(facts, "left_semi"), how)
    )


def join_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a typically small ``table``, broadcasting it if it fits and otherwise using :func:`join_skewed`."""
    if not is_auto_broadcast(table) and fits_broadcast(table):
        return facts.join(F.broadcast(table), list(keys), how)
    return join_skewed(facts, table, keys, how)


@dataclass(frozen=True)
class WindowOps:
    """Window operations over groups that each fit in one task."""

    keys: tuple[str, ...]

    def annotate(self, frame: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the group-level ``aggregates`` to every row."""
        window = Window.partitionBy(*self.keys)
        return frame.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def running_total(
        self, frame: DataFrame, name: str, amount: Column, order: Sequence[Column]
    ) -> DataFrame:
        """Add the cumulative sum of ``amount`` within each group, including the current row."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return frame.withColumn(name, F.sum(amount).over(window))

    def number(self, frame: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_total(frame, name, F.lit(1), order)


class SkewedWindowOps(WindowOps):
    """Window operations for skewed groups that avoid shuffling a whole group to one task."""

    def annotate(self, frame: DataFrame, **aggregates: Column) -> DataFrame:
        rows = materialize(frame)
        aggregated = rows.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return HotKeyTable(aggregated, self.keys).join(rows, "inner")

    def running_total(
        self, frame: DataFrame, name: str, amount: Column, order: Sequence[Column]
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
        partitioned = frame.repartitionByRange(*self.keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        materialized = materialize(partitioned)
        offset_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            materialized.groupBy(*self.keys, "_slice")
            .agg(F.sum(amount).alias("_amount"))
            .withColumns(
                {
                    "_amount": F.sum("_amount").over(offset_window),
                    "_is_row": F.lit(False),
                }
            )
        )
        # Within each partition, a group starts with an offset row holding its total from the preceding partitions.
        rows = materialized.withColumns({"_amount": amount, "_is_row": F.lit(True)})
        running_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            "_is_row", *order
        )
        return (
            rows.unionByName(offsets, allowMissingColumns=True)
            .withColumn(
                name,
                F.sum("_amount").over(
                    running_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .filter("_is_row")
            .drop("_slice", "_amount", "_is_row")
        )


def apply_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame, WindowOps], DataFrame],
) -> DataFrame:
    """Apply ``func`` to the groups of ``frame``, passing it the window operations suited to their size.

    Non-skewed groups are partitioned by key up front, so all operations on them share one shuffle.
    """
    keys = tuple(keys)
    hot_keys = find_hot_keys(frame, keys)
    if hot_keys is None:
        return func(repartition_if_small(frame, *keys), WindowOps(keys))
    non_skewed = func(
        repartition_if_small(hot_keys.join(frame, "left_anti"), *keys), WindowOps(keys)
    )
    return non_skewed.unionByName(
        func(hot_keys.join(frame, "left_semi"), SkewedWindowOps(keys))
    )


def first_rows(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in the column ``name``.

    Spark limits every group to ``n`` rows before the shuffle, so skewed groups cost nothing extra. That optimization
    is disabled above a threshold, so larger limits are first applied within each input partition.
    """
    if n > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = F.row_number().over(
            Window.partitionBy(*keys, "_source").orderBy(*order)
        )
        frame = frame.withColumn("_source", F.spark_partition_id()).withColumn(
            "_place", local_rank
        )
        frame = frame.filter(F.col("_place") <= n).drop("_source", "_place")
    ranked = frame.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= n)
