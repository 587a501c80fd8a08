"""Consecutive row numbering within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmatch.runtime.sizing import shuffle_partitions


def number_rows(
    frame: DataFrame, group: Column, key_columns: Sequence[str]
) -> DataFrame:
    """Number the rows of each non-null ``group`` from 0, ordered by a hash of ``key_columns``.

    Returns ``group``, ``number`` and the input as the struct ``row``. Each group is bucketed by the leading bits of
    the hash. Buckets are numbered independently and offset by the row count of the preceding buckets, so the result
    does not depend on partitioning. Rows with equal keys get consecutive numbers.
    """
    bucket_bits = shuffle_partitions(frame.sparkSession).bit_length() + 1
    sort_hash = F.xxhash64(F.lit("order"), *key_columns)
    rows = frame.select(
        group.alias("group"),
        F.shiftright(sort_hash, 64 - bucket_bits).alias("bucket"),
        sort_hash.alias("luck"),
        F.struct("*").alias("row"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("bucket")
    )
    offsets = (
        rows.groupBy("group", "bucket")
        .count()
        .withColumn("offset", cumulative_count - F.col("count"))
    )
    bucket_window = Window.partitionBy("group", "bucket").orderBy(
        "luck", *(F.col("row")[name] for name in key_columns)
    )
    row_number = F.col("offset") + F.row_number().over(bucket_window) - 1
    return rows.join(offsets, ["group", "bucket"], "left").select(
        "group", row_number.alias("number"), "row"
    )


def unpack_rows(frame: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the struct ``row`` and append ``extra_columns``, which replace fields of the same name."""
    fields = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    row_columns = (F.col("row")[name].alias(name) for name in fields)
    return frame.select(
        *row_columns, *(column.alias(name) for name, column in extra_columns.items())
    )
