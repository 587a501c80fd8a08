"""Tables whose rows are vectorized lazily, inside the task that consumes them.

Vectors are many times larger than their source texts. Computing them in the scoring task avoids shuffling
them and saves a round trip between the JVM and Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffmatch.operators.search.matrices import (
    Matrix,
    from_arrow,
    slice_by_budget,
    to_arrow,
)
from tariffmatch.runtime.sizing import (
    MIB,
    Size,
    column_bytes,
    limit_arrow_batches,
    measure,
    repartition_if_small,
)
from tariffmatch.runtime.workspace import store

DENSE_VECTOR = "array<double>"
SPARSE_VECTOR = "struct<terms: array<bigint>, weights: array<double>>"
SPARSE_ENTRY_BYTES = 16
# Approximate limit on the size of the streamed vectors that a task keeps in memory at once.
BATCH_BYTES = 32 * MIB

Vectorizer = Callable[[pa.Array], Matrix]


class Channel(NamedTuple):
    """A vector representation. ``start()`` runs once per task and returns the vectorizer for ``source`` batches."""

    source: Column
    start: Callable[[], Vectorizer]
    vector_type: str
    max_bytes: Column
    joined: DataFrame | None = None

    @classmethod
    def of_column(
        cls, vector: Column, vector_type: str, read: Vectorizer = from_arrow
    ) -> Channel:
        """Create a channel from a column of precomputed vectors."""
        max_bytes = (
            F.size(vector) * 8
            if vector_type == DENSE_VECTOR
            else F.size(vector["terms"]) * SPARSE_ENTRY_BYTES
        )
        return cls(vector, lambda: read, vector_type, max_bytes)

    @classmethod
    def of_table(
        cls,
        vectors: DataFrame,
        vector_type: str,
        default: Column,
        read: Vectorizer = from_arrow,
    ) -> Channel:
        """Create a channel from a lookup table of ``id`` and ``vector``. Unmatched rows get ``default``."""
        stored = store(vectors)
        return cls.of_column(
            F.coalesce(stored["vector"], default), vector_type, read
        )._replace(joined=stored)


class Block(NamedTuple):
    """A batch of rows within a task: their ``id`` and passthrough columns, plus one matrix per channel."""

    rows: pa.RecordBatch
    matrices: dict[str, Matrix]


@dataclass(frozen=True)
class VectorTable:
    """A DataFrame with an ``id`` column, the channels derived from it, and its passthrough (``carried``) columns."""

    frame: DataFrame
    channels: Mapping[str, Channel]
    carried: tuple[str, ...] = ()
    is_stored: bool = False

    def carrying(self, extra_df: DataFrame) -> VectorTable:
        """Join ``extra_df``, which must have one row per ``id``, and add its columns as passthrough columns."""
        extra_columns = tuple(name for name in extra_df.columns if name != "id")
        return replace(
            self,
            frame=self.frame.join(extra_df, "id"),
            carried=self.carried + extra_columns,
        )

    @cached_property
    def size(self) -> Size:
        """The row count and an upper bound on the total vector size, obtained without computing vectors."""
        return measure(self._inputs(self.frame), F.col("row_bytes"))

    def map_blocks(
        self,
        func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``func`` to each partition, passed as an iterator of blocks of bounded size."""
        limit_arrow_batches(self.frame.sparkSession)
        passthrough = ["id", *self.carried]
        factories = {name: channel.start for name, channel in self.channels.items()}

        def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
            vectorizers = None
            for batch in split_batches_by_bytes(batches):
                vectorizers = vectorizers or {
                    name: factory() for name, factory in factories.items()
                }
                yield Block(
                    batch.select(passthrough),
                    {
                        name: vectorize(batch[name])
                        for name, vectorize in vectorizers.items()
                    },
                )

        return self._inputs(repartition_if_small(self.frame)).mapInArrow(
            lambda batches: func(iter_blocks(batches)), schema
        )

    def to_frame(self) -> DataFrame:
        """Return a DataFrame with ``id``, the passthrough columns and one vector column per channel."""
        placeholders = [
            F.lit(None).cast(channel.vector_type).alias(name)
            for name, channel in self.channels.items()
        ]
        schema = self.frame.select("id", *self.carried, *placeholders).schema
        column_names = schema.names

        def to_record_batches(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for rows, matrices in blocks:
                yield pa.record_batch(
                    [*rows.columns, *map(to_arrow, matrices.values())], column_names
                )

        return self.map_blocks(to_record_batches, schema)

    def stored(self) -> VectorTable:
        """Compute all vectors once and persist them to shared storage."""
        if self.is_stored:
            return self
        channels = {
            name: Channel.of_column(F.col(name), channel.vector_type)
            for name, channel in self.channels.items()
        }
        return replace(
            self, frame=store(self.to_frame()), channels=channels, is_stored=True
        )

    def _inputs(self, df: DataFrame) -> DataFrame:
        # A scorer may appear on both sides of a fusion, so deduplicate the lookup tables to join each only once.
        for lookup_df in {
            id(c.joined): c.joined
            for c in self.channels.values()
            if c.joined is not None
        }.values():
            df = df.join(lookup_df, "id", "left")
        passthrough = ["id", *self.carried]
        sources = [
            channel.source.alias(name) for name, channel in self.channels.items()
        ]
        row_bytes = column_bytes(df, passthrough) + sum(
            channel.max_bytes.cast("long") for channel in self.channels.values()
        )
        return df.select(*passthrough, *sources, row_bytes.alias("row_bytes"))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches by their ``row_bytes`` column so that long texts cannot exhaust a task's memory."""
    for batch in batches:
        for row_slice in slice_by_budget(batch["row_bytes"].to_numpy(), BATCH_BYTES):
            yield batch[row_slice]
