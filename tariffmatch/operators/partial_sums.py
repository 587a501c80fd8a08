"""Distributed summation of fixed-length vectors over a table, used for iterative model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_rows(
    frame: DataFrame, sum_batch: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum ``sum_batch(batch)``, a vector of ``length`` values, over all batches of the table.

    Each task pre-aggregates its batches and Spark merges the partial sums, so the driver collects at most
    ``length`` values.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(sum_batch, batches), np.zeros(length))
        positions = np.flatnonzero(total)
        yield pa.record_batch({"position": positions, "value": total[positions]})

    partial_sums = frame.mapInArrow(sum_partition, "position bigint, value double")
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(length)
    result[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return result
