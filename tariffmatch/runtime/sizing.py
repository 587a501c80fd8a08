"""Size limits and DataFrame size estimates used to decide when to broadcast, collect or repartition."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

MIB = 1 << 20
ROW_OVERHEAD_BYTES = 64
ROW_GROUP_BYTES = 128 * MIB
UNKNOWN_BYTES = (1 << 63) - 1
# Arrow batches default to 64 MB, and both the JVM and the Python worker keep off-heap copies.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * MIB


@dataclass(frozen=True)
class ConfigurableLimit:
    """A positive integer limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive")
        return value


BROADCAST_BYTES = ConfigurableLimit("spark.tariffmatch.maxBroadcastBytes", 256 * MIB)
JOIN_BROADCAST_BYTES = ConfigurableLimit(
    "spark.tariffmatch.maxJoinBroadcastBytes", 32 * MIB
)
BLOCK_BYTES = ConfigurableLimit("spark.tariffmatch.blockBytes", 128 * MIB)
GROUP_ROWS = ConfigurableLimit("spark.tariffmatch.maxGroupRows", 200_000)
TASK_BYTES = ConfigurableLimit("spark.tariffmatch.minTaskBytes", 72 * 1024)
PARTITION_BYTES = ConfigurableLimit("spark.tariffmatch.partitionBytes", 2 * MIB)
NAME_COUNT = ConfigurableLimit("spark.tariffmatch.maxNames", 10_000)


class Size(NamedTuple):
    rows: int
    bytes: int


def estimated_bytes(frame: DataFrame) -> int:
    """Return Catalyst's size estimate without triggering a job. The estimate is only reliable for plain scans."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(frame: DataFrame, files_only: bool = False) -> int:
    """Return the total stored size of the sources that ``frame`` reads, without triggering a job.

    The size of non-file sources may be greatly overestimated; set ``files_only`` to exclude them.
    """
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    included_scans = (
        scan for scan in scans if not files_only or scan.nodeName() == "LogicalRelation"
    )
    sizes = (int(str(scan.stats().sizeInBytes())) for scan in included_scans)
    return sum(size for size in sizes if not files_only or size < UNKNOWN_BYTES)


def is_auto_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of ``frame`` is within Spark's auto-broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(
        kind.elementType, (StringType, StructType, ArrayType)
    ):
        data_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, ArrayType):
        data_bytes = F.array_size(value) * 8
    else:
        data_bytes = F.lit(0)
    return F.coalesce(data_bytes, F.lit(0)).cast("long") + 8


def column_bytes(frame: DataFrame, columns: Iterable[str]) -> Column:
    """Return an expression estimating the in-memory size of ``columns`` for each row, in bytes."""
    return sum(
        _value_bytes(F.col(name), frame.schema[name].dataType) for name in columns
    )


def measure(frame: DataFrame, row_bytes: Column | None = None) -> Size:
    """Compute the row count and in-memory size of ``frame``, using ``row_bytes`` as the per-row data size if given."""
    row_bytes = column_bytes(frame, frame.columns) if row_bytes is None else row_bytes
    row_count, total_bytes = frame.agg(F.count("*"), F.sum(row_bytes)).first()
    return Size(row_count, (total_bytes or 0) + row_count * ROW_OVERHEAD_BYTES)


def fits_broadcast(frame: DataFrame) -> bool:
    """Measure ``frame`` and return whether it is within the broadcast limit."""
    return measure(frame).bytes <= BROADCAST_BYTES.get(frame.sparkSession)


def is_small(frame: DataFrame) -> bool:
    """Like :func:`fits_broadcast`, but apply the stricter limit for join inputs that grow with the data."""
    spark = frame.sparkSession
    return measure(frame).bytes <= min(
        BROADCAST_BYTES.get(spark), JOIN_BROADCAST_BYTES.get(spark)
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``frame`` is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(frame) if is_small(frame) else frame


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to long texts and vectors, unless one is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def distinct_names(frame: DataFrame, column: str) -> list[str]:
    """Collect the sorted, distinct non-null values of a low-cardinality report column, such as the run name."""
    limit = NAME_COUNT.get(frame.sparkSession)
    rows = (
        frame.select(column)
        .filter(F.col(column).isNotNull())
        .distinct()
        .take(limit + 1)
    )
    if len(rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} values; raise {NAME_COUNT.setting} to report on them all"
        )
    return sorted(row[0] for row in rows)


def repartition_by_size(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by ``keys``, scaling the partition count to its size. Return a small one unchanged.

    Spark sizes partitions by compressed bytes and caps the partition count. Rows can expand to 100 times their
    stored size in a task's hash tables and sort buffers.
    """
    spark = frame.sparkSession
    num_partitions = math.ceil(
        scanned_bytes(frame, files_only=True) / PARTITION_BYTES.get(spark)
    )
    return (
        frame.repartition(num_partitions, *keys)
        if num_partitions > spark.sparkContext.defaultParallelism
        else frame
    )


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Parallelism would otherwise be limited by the number of Parquet row groups. An input that is large or has many
    files already has enough splits, so it is shuffled only when partition ``keys`` are given. The partition count
    then depends on the input size.
    """
    if keys and (repartitioned := repartition_by_size(frame, *keys)) is not frame:
        return repartitioned
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    input_bytes = scanned_bytes(frame)
    num_partitions = min(
        num_cores, math.ceil(input_bytes / TASK_BYTES.get(frame.sparkSession))
    )
    if (
        num_partitions > 1
        and input_bytes < num_cores / 2 * ROW_GROUP_BYTES
        and len(frame.inputFiles()) < num_partitions
    ):
        return frame.repartition(num_partitions, *keys)
    return frame.repartition(*keys) if keys else frame
