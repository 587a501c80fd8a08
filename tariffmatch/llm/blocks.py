"""Shuffle large numbers of small integer records as compressed blocks.

Each Spark row costs about twenty shuffle bytes and a microsecond, which is too expensive at one record per corpus word.
Instead, each task sends one block per shard, which reduces a record to three or four bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.arrays import mix64, run_boundaries

BLOCKS = "shard int, kind tinyint, block binary"
RECORDS_IN_MEMORY = 1 << 20

# An int64 matrix with one column per record. The first row holds the keys.
Records = np.ndarray


def compress_records(records: Records) -> bytes:
    """Delta-encode the keys, split the records into byte planes, and compress them with zstd."""
    fields = records.astype("<i8", order="C")
    fields[0] = np.diff(fields[0], prepend=0)
    planes = fields.view(np.uint8).reshape(*fields.shape, 8).transpose(0, 2, 1)
    return np.array(fields.shape, "<i4").tobytes() + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress_block(block: bytes) -> Records:
    width, count = np.frombuffer(block, "<i4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(block[8:], 8 * width * count, "zstd"), np.uint8
    ).reshape(width, 8, count)
    records = np.stack([planes[:, plane] for plane in range(8)], axis=-1).view("<i8")[
        ..., 0
    ]
    np.cumsum(records[0], out=records[0])
    return records


def decompress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    return (
        decompress_block(block.as_py()) for batch in batches for block in batch["block"]
    )


def coalesce_records(chunks: Iterable[Records]) -> Iterator[Records]:
    """Buffer and concatenate small chunks of records until they are large enough to shuffle efficiently."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= RECORDS_IN_MEMORY:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def sum_by_key(records: Records) -> Records:
    """Group records by key and sum the other fields. The result is in ascending key order."""
    sorted_records = records.take(np.argsort(records[0]), axis=1)
    group_starts = run_boundaries(sorted_records[0])[:-1]
    return np.vstack(
        [
            sorted_records[0, group_starts],
            np.add.reduceat(sorted_records[1:], group_starts, axis=1),
        ]
    )


def total(chunks: Iterable[Records], width: int) -> Records:
    """Apply :func:`sum_by_key` to a stream, using memory roughly proportional to the number of distinct keys."""
    sums = np.zeros((width, 0), np.int64)
    for chunk in coalesce_records(chunks):
        sums = sum_by_key(np.hstack([sums, chunk]))
    return sums


def to_block_batch(
    records_by_shard: dict[int, Records], kind: int = 0
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(list(records_by_shard), pa.int32()),
            "kind": pa.array([kind] * len(records_by_shard), pa.int8()),
            "block": pa.array(
                [compress_records(records) for records in records_by_shard.values()],
                pa.binary(),
            ),
        }
    )


def hash_partition(records: Records, num_shards: int, kind: int = 0) -> pa.RecordBatch:
    """Hash-partition records by key into one block per non-empty shard, preserving order within each block."""
    shard = (mix64(records[0].view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard, kind="stable")
    shard, records = shard[order], records.take(order, axis=1)
    return to_block_batch(
        {
            int(shard[a]): records[:, a:b]
            for a, b in itertools.pairwise(run_boundaries(shard))
        },
        kind,
    )


def map_shards(
    blocks: DataFrame, num_shards: int, func: Callable, schema: str
) -> DataFrame:
    """Repartition blocks by shard and stream each partition, sorted by ``kind``, through one call of ``func``."""
    return (
        blocks.repartitionById(num_shards, F.col("shard"))
        .sortWithinPartitions("kind")
        .mapInArrow(func, schema)
    )
