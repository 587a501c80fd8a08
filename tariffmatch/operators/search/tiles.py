"""Three strategies for scoring every query against every document without materializing a cross join.

A *tile* holds the scores of a subset of queries against a subset of documents. It exists only inside a task, which
immediately reduces it to a few rows per query. The strategies differ in how they colocate the two sides:

* :func:`score_with_broadcast_corpus` broadcasts the corpus and streams the queries, with no shuffle;
* :func:`score_with_broadcast_queries` broadcasts the queries and streams the corpus, which is not shuffled;
* :func:`score_block_pairs` partitions both sides into blocks of bounded size when neither can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffmatch.operators.search.matrices import (
    Matrix,
    from_arrow,
    make_dot_product_fn,
    slice_rows,
)
from tariffmatch.operators.search.vectors import Block, Vectorizer, VectorTable
from tariffmatch.runtime.sizing import BLOCK_BYTES, BROADCAST_BYTES

# Small enough for a tile's matrices to fit in the CPU cache.
TILE_CELLS = 1 << 17
MIN_TILE_ROWS = 32
# A streamed corpus uses wide tiles so that each reduction keeps only a small fraction of its documents.
WIDE_TILE_CELLS = 1 << 23
# Large sets of broadcast queries are processed in groups to keep the tiles wide.
QUERY_GROUP_ROWS = 1 << 10
# Caps the work per block pair, even when the vectors are small.
BLOCK_ROWS = 1 << 14


class Tile(NamedTuple):
    """One query-by-document score matrix per channel, with documents sorted by ascending id."""

    queries: pa.RecordBatch
    doc_ids: pa.Array
    scores: list[np.ndarray]


TileReducer = Callable[[Tile], pa.RecordBatch]
# Takes the in-memory side's matrices and returns a function that scores streamed matrices against them.
ScoringFactory = Callable[
    [Sequence[Matrix]], Callable[[Sequence[Matrix]], list[np.ndarray]]
]


def exact_scoring(
    in_memory: Sequence[Matrix],
) -> Callable[[Sequence[Matrix]], list[np.ndarray]]:
    dot_product_fns = [make_dot_product_fn(matrix) for matrix in in_memory]
    return lambda streamed: [
        dot_product(matrix) for dot_product, matrix in zip(dot_product_fns, streamed)
    ]


class _InMemorySide:
    """The side that a task keeps in memory and scores the streamed side against."""

    def __init__(
        self,
        table: pa.Table,
        channels: Mapping[str, Vectorizer],
        scoring: ScoringFactory = exact_scoring,
    ) -> None:
        self.rows, matrices = _to_block(table.sort_by("id"), channels)
        self.score = scoring(list(matrices.values()))

    def products(
        self, blocks: Iterable[Block]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Yield batches of streamed rows with their scores against all in-memory rows."""
        batch_size = max(MIN_TILE_ROWS, TILE_CELLS // len(self.rows))
        for rows, matrices in blocks:
            for start in range(0, len(rows), batch_size):
                scores = self.score(
                    [
                        slice_rows(matrix, start, start + batch_size)
                        for matrix in matrices.values()
                    ]
                )
                if not all(np.isfinite(matrix).all() for matrix in scores):
                    raise ValueError("scores must contain only finite values")
                yield rows[start : start + batch_size], scores

    def tiles(self, queries: Iterable[Block]) -> Iterator[Tile]:
        return (
            Tile(rows, self.rows["id"], scores)
            for rows, scores in self.products(queries)
        )


def _to_block(table: pa.Table, channels: Mapping[str, Vectorizer]) -> Block:
    (batch,) = table.combine_chunks().to_batches()
    return Block(
        batch.drop_columns(list(channels)),
        {name: vectorize(batch[name]) for name, vectorize in channels.items()},
    )


def can_broadcast(table: VectorTable) -> bool:
    """Check an upper bound on the table's vector size against the broadcast limit, without computing vectors."""
    return table.size.bytes <= BROADCAST_BYTES.get(table.frame.sparkSession)


def held(table: VectorTable) -> Broadcast:
    """Broadcast the vectors of a table that is known to be small enough."""
    return table.frame.sparkSession.sparkContext.broadcast(table.to_frame().toArrow())


def score_with_broadcast_corpus(
    queries: VectorTable,
    corpus: Broadcast,
    reducer: TileReducer,
    schema: StructType,
    scoring: ScoringFactory = exact_scoring,
) -> DataFrame:
    """Score the queries against a broadcast corpus and reduce the tiles, each of which spans the whole corpus."""
    channels = dict.fromkeys(queries.channels, from_arrow)

    def score_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        return map(
            reducer, _InMemorySide(corpus.value, channels, scoring).tiles(blocks)
        )

    return queries.map_blocks(score_partition, schema)


def score_with_broadcast_queries(
    queries: Broadcast, corpus: VectorTable, reducer: TileReducer, schema: StructType
) -> DataFrame:
    """Score broadcast queries against the corpus and reduce the tiles.

    Each tile spans part of one corpus partition. Corpus vectors are computed only once.
    """
    channels = dict.fromkeys(corpus.channels, from_arrow)
    block_bytes = BLOCK_BYTES.get(corpus.frame.sparkSession)

    def iter_wide_tiles(
        query_group: _InMemorySide, blocks: Iterable[Block]
    ) -> Iterator[Tile]:
        # Copy the ids, because a slice would keep the whole batch of texts or vectors in memory.
        scored = (
            (rows["id"].take(np.arange(len(rows))), scores)
            for rows, scores in query_group.products(blocks)
        )
        for buffer in _batch_by_size(
            scored,
            lambda batch: len(batch[0]),
            WIDE_TILE_CELLS // len(query_group.rows),
        ):
            doc_ids = pa.concat_arrays([batch_ids for batch_ids, _ in buffer])
            order = pc.sort_indices(doc_ids).to_numpy()
            doc_ids, batch_size = doc_ids.take(order), max(
                1, TILE_CELLS // len(doc_ids)
            )
            for start in range(0, len(query_group.rows), batch_size):
                score_slices = (
                    [matrix[:, start : start + batch_size] for matrix in scores]
                    for _, scores in buffer
                )
                tile_scores = [
                    np.ascontiguousarray(np.concatenate(parts)[order].T)
                    for parts in zip(*score_slices)
                ]
                yield Tile(
                    query_group.rows[start : start + batch_size], doc_ids, tile_scores
                )
            buffer.clear()

    def score_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        offsets = range(0, len(queries.value), QUERY_GROUP_ROWS)
        query_groups = [
            _InMemorySide(queries.value.slice(offset, QUERY_GROUP_ROWS), channels)
            for offset in offsets
        ]
        for block_batch in (
            _batch_by_size(blocks, _block_bytes, block_bytes)
            if len(query_groups) > 1
            else [blocks]
        ):
            for query_group in query_groups:
                yield from map(reducer, iter_wide_tiles(query_group, block_batch))

    return corpus.map_blocks(score_partition, schema)


def _block_bytes(block: Block) -> int:
    return sum(
        m.nbytes if isinstance(m, np.ndarray) else sum(a.nbytes for a in m)
        for m in block.matrices.values()
    )


def _batch_by_size(items: Iterable, size_fn: Callable, wanted: int) -> Iterator[list]:
    """Batch consecutive items until their total size reaches ``wanted``. The last batch may be smaller."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= wanted:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def score_block_pairs(
    queries: DataFrame,
    corpus: DataFrame,
    channels: Mapping[str, Vectorizer],
    reducer: TileReducer,
    schema: StructType,
) -> DataFrame:
    """Score each query block against each corpus block in the same ``cell`` and reduce the tiles.

    Both DataFrames must have the vector columns that ``channels`` maps to vectorizers, plus ``query_blocks`` and
    ``corpus_blocks``, the block counts for the two sides of the row's cell. Rows are assigned to blocks by
    hashing their non-vector columns, so duplicate vectors do not cause skew.
    """

    def assign_blocks(frame: DataFrame, side: str, other_side: str) -> DataFrame:
        row_hash = F.xxhash64(*(name for name in frame.columns if name not in channels))
        replicated = (
            frame.withColumn(
                f"{side}_block", F.pmod(row_hash, F.col(f"{side}_blocks")) + 1
            )
            .withColumn(
                f"{other_side}_block",
                F.explode(
                    F.sequence(F.lit(1), F.col(f"{other_side}_blocks").cast("long"))
                ),
            )
            .drop("query_blocks", "corpus_blocks")
        )
        # Renaming assigns new expression IDs, which cogroup needs when both sides derive from the same DataFrame.
        return replicated.toDF(*replicated.columns)

    empty_result = to_arrow_schema(schema).empty_table()

    def score_pair(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(corpus_block):
            return empty_result
        tiles = _InMemorySide(corpus_block, channels).tiles(
            [_to_block(query_block, channels)]
        )
        return pa.Table.from_batches(map(reducer, tiles)).cast(empty_result.schema)

    keys = ("cell", "query_block", "corpus_block")
    pairs = (
        assign_blocks(queries, "query", "corpus")
        .groupBy(*keys)
        .cogroup(assign_blocks(corpus, "corpus", "query").groupBy(*keys))
    )
    return pairs.applyInArrow(score_pair, schema)


def block_count(rows: Column, size_in_bytes: Column, frame: DataFrame) -> Column:
    """Return the number of blocks needed to stay within the per-block row and byte limits."""
    return F.greatest(
        F.ceil(size_in_bytes / BLOCK_BYTES.get(frame.sparkSession)),
        F.ceil(rows / BLOCK_ROWS),
        F.lit(1),
    )


def score_sharded_corpus(
    queries: VectorTable, corpus: VectorTable, reducer: TileReducer, schema: StructType
) -> DataFrame:
    """Score a corpus of any size and reduce the tiles, each of which spans part of the corpus.

    Broadcasts the queries if they fit, since that is cheaper, and falls back to block pairs otherwise.
    """
    if can_broadcast(queries):
        return score_with_broadcast_queries(held(queries), corpus, reducer, schema)
    queries = queries.stored()
    corpus = corpus.stored()
    block_columns = {
        "cell": F.lit(0),
        "query_blocks": block_count(*map(F.lit, queries.size), queries.frame),
        "corpus_blocks": block_count(*map(F.lit, corpus.size), corpus.frame),
    }
    sides = queries.frame.withColumns(block_columns), corpus.frame.withColumns(
        block_columns
    )
    return score_block_pairs(
        *sides, dict.fromkeys(corpus.channels, from_arrow), reducer, schema
    )


def pair_schema(queries: DataFrame, corpus: DataFrame, values: str) -> StructType:
    """Build the schema of reduced tiles: ``query_id`` and ``doc_id`` with the input id types, then ``values``."""
    query_type, doc_type = (
        frame.schema["id"].dataType.simpleString() for frame in (queries, corpus)
    )
    return StructType.fromDDL(f"query_id {query_type}, doc_id {doc_type}, {values}")
