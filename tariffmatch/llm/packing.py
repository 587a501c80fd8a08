"""Corpus-wide best-fit decreasing bin packing: each piece, longest first, goes to the fullest sequence it fits in.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity, so the algorithm runs on
counts. Spark counts the pieces of each length, the driver plans where the n-th piece of each length goes, and Spark
numbers the pieces and joins them to the plan. The plan's size depends only on the capacity, and the packing is as
tight as with a sequential implementation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.numbering import number_rows, unpack_rows
from tariffmatch.runtime.workspace import store


class CapacitySegmentTree:
    """A segment tree over the remaining capacities of open sequences. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, is_open: bool) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if is_open else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None. Runs in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves


class Placement(NamedTuple):
    """Assigns pieces of ``length`` numbered in ``[first, end)`` to consecutive sequences, ``each`` per sequence."""

    length: int
    first: int
    end: int
    each: int
    first_sequence: int
    first_offset: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``counts[length]`` pieces of each length.

    The best-fit sequence remains the best fit while pieces of the same length still fit, so it is filled in one
    step, together with its run of identically filled sequences. Each length splits at most two such runs.
    """
    tree = CapacitySegmentTree(capacity)
    open_runs: dict[int, list[range]] = defaultdict(list)
    empty_sequences = range(sum(counts.values()))

    def add_open_run(sequences: range, free_space: int) -> None:
        if sequences and free_space:
            open_runs[free_space].append(sequences)
            tree.mark(free_space, True)

    add_open_run(empty_sequences, capacity)
    for length in sorted(counts, reverse=True):
        placed = 0
        while remaining := counts[length] - placed:
            free_space = tree.tightest(length)
            sequences = open_runs[free_space].pop()
            tree.mark(free_space, bool(open_runs[free_space]))
            per_sequence = min(free_space // length, remaining)
            filled = min(len(sequences), remaining // per_sequence)
            yield Placement(
                length,
                placed,
                placed + filled * per_sequence,
                per_sequence,
                sequences.start,
                capacity - free_space,
            )
            placed += filled * per_sequence
            add_open_run(sequences[:filled], free_space - per_sequence * length)
            add_open_run(sequences[filled:], free_space)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both gapless from 0, to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, so the result does not depend on
    partitioning. Rows with null ids and duplicate rows are each packed separately, and empty input yields no
    sequences. Existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a length is null
    or outside 1 to ``capacity``.
    """
    pieces = store(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    placements = np.array(
        list(best_fit_decreasing(counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=Placement._fields)
    )

    row_number = F.col("number")
    join_condition = (
        (F.col("group") == F.col("length"))
        & (row_number >= F.col("first"))
        & (row_number < F.col("end"))
    )
    return unpack_rows(
        number_rows(pieces, F.col("length"), ["doc_id", "piece"]).join(
            F.broadcast(plan), join_condition
        ),
        sequence_id=F.col("first_sequence") + F.expr("(number - `first`) div each"),
        offset=F.col("first_offset")
        + (row_number - F.col("first")) % F.col("each") * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces by sequence, returning ``sequence_id, ids, doc_ids, offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
