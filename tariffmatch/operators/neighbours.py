"""Approximate nearest neighbour search that scales with both the query and candidate tables.

The n candidates are assigned to about 2 sqrt(n) k-means cells, and each query probes only its nearest cells
(an inverted file index; Jégou, Douze and Schmid, 2011). A second pass probes cells likely to improve its results.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tariffmatch.functions.binding import evaluate_once
from tariffmatch.operators.clustering import (
    MAX_MATRIX_ELEMENTS,
    sample_by_distance,
    lloyd_pass,
    max_centres,
    nearest_centres_column,
)
from tariffmatch.operators.embedding import DIMENSIONS
from tariffmatch.operators.partial_sums import sum_over_rows
from tariffmatch.operators.reports import union_all
from tariffmatch.operators.search.matrices import (
    quantize_scores,
    take_columns_per_row,
    normalize_rows,
    unit_vectors,
)
from tariffmatch.operators.search.rankers import ranking_value_schema, merge_top_k
from tariffmatch.operators.search.reducers import list_nearest
from tariffmatch.operators.search.tiles import (
    MIN_TILE_ROWS,
    TILE_CELLS,
    Tile,
    pair_schema,
)
from tariffmatch.runtime.session import broadcast_with_classes
from tariffmatch.runtime.sizing import (
    BLOCK_BYTES,
    limit_arrow_batches,
    repartition_if_small,
)
from tariffmatch.runtime.skew import first_rows
from tariffmatch.runtime.workspace import (
    materialize,
    store,
    store_and_release,
    materialize_partitions,
)
from tariffmatch.schema import TOP_K, require_positive

TRAINING_PASSES = 3
TRAINING_ROWS_PER_TASK = 4096
EFFORT = 2.0
# Maximum expected fraction of a query's true neighbours in unprobed cells.
MISSED_SHARE = 0.05
TASKS_PER_CORE = 2
# Minimum number of queries per task that justifies replicating the candidates.
MIN_TASK_QUERIES = 4096


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    top_k: int = TOP_K,
    effort: float = EFFORT,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return ``top_k`` candidates per query, or all if there are fewer, with their exact cosine similarities.

    Both tables need ``id`` and a valid ``embedding``. The result has ``query_id``, ``doc_id``, ``rank`` and
    ``score``. The cells are trained on all candidates. Given c cells, a query probes the nearest ``effort`` times
    sqrt(c), or enough to cover several times ``top_k`` candidates. It then probes more until the remaining cells
    are expected to contain at most ``MISSED_SHARE`` of its true neighbours. This is an estimate, not a recall
    guarantee. Clustered vectors need few extra probes; unstructured vectors require probing most cells.
    """
    require_positive(top_k=top_k)
    spark = queries.sparkSession
    schema = pair_schema(queries, candidates, ranking_value_schema())
    limit_arrow_batches(spark)
    # Ties are broken by ascending id, so only the first top_k duplicates of a vector can appear in the results.
    hashed = candidates.withColumn("fingerprint", F.xxhash64("embedding"))
    first_copies = first_rows(
        hashed, ["fingerprint", "embedding"], ["id"], top_k, "copy"
    )
    candidates = materialize(first_copies.select("id", "embedding"))
    if not (candidate_count := candidates.count()):
        return spark.createDataFrame([], schema)
    top_k = min(top_k, candidate_count)

    # Coalesce because each task emits partial sums the size of the centres or covariance, regardless of row count.
    training = candidates.coalesce(math.ceil(candidate_count / TRAINING_ROWS_PER_TASK))
    centres = _train_cell_centres(
        training,
        min(2 * math.isqrt(candidate_count), max_centres(candidates, dimensions)),
    )
    indexed = materialize(
        candidates.withColumn("cell", nearest_centres_column(candidates, centres, 1)[0])
    )
    base_probes = effort * max(
        math.sqrt(len(centres)), 2 * top_k * len(centres) / candidate_count
    )
    sizes = _cell_sizes(indexed, len(centres))
    n_probes = max(math.ceil(base_probes), _min_probes_for_top_k(sizes, top_k))
    blocks = _CandidateBlocks.of(indexed, sizes, dimensions)
    routed = store(
        repartition_if_small(queries).withColumn(
            "cells", nearest_centres_column(queries, centres, n_probes)
        )
    )
    first_pass = store_and_release(_search_in_batches(routed, blocks, top_k))

    kth_scores = first_pass.where(F.col("rank") == top_k).select(
        F.col("query_id").alias("id"), "score"
    )
    extra_cells = _extra_probe_cells_column(
        queries, _compute_cell_stats(training, centres), MISSED_SHARE * top_k
    )
    rerouted = routed.join(kth_scores, "id").select(
        "id", "embedding", extra_cells.alias("cells")
    )
    rerouted = store_and_release(rerouted.where(F.size("cells") > 0))
    return merge_top_k(
        first_pass.unionByName(_search_in_batches(rerouted, blocks, top_k)), top_k
    )


class _CandidateBlocks(NamedTuple):
    """Indexed candidates, each assigned to a ``block`` of about ``rows`` rows.

    A cell's shard is its index modulo the shard count, and ``shards`` maps each block to its shard. A shard with
    a skewed cell is split into several blocks to spread its work across tasks.
    """

    candidates: DataFrame
    shards: list[int]
    rows: int

    @classmethod
    def of(
        cls, indexed: DataFrame, cell_sizes: np.ndarray, dimensions: int
    ) -> _CandidateBlocks:
        block_rows = max(1, BLOCK_BYTES.get(indexed.sparkSession) // (dimensions * 8))
        shard_count = min(len(cell_sizes), math.ceil(cell_sizes.sum() / block_rows))
        counts = [
            max(1, round(cell_sizes[shard::shard_count].sum() / block_rows))
            for shard in range(shard_count)
        ]
        shard = (F.col("cell") % shard_count).cast("int")
        block = F.lit([0, *itertools.accumulate(counts)])[shard] + F.pmod(
            F.xxhash64("id"), F.lit(counts)[shard]
        )
        return cls(
            indexed.withColumn("block", block),
            np.repeat(np.arange(shard_count), counts).tolist(),
            block_rows,
        )


def _search_in_batches(
    routed: DataFrame, blocks: _CandidateBlocks, top_k: int
) -> DataFrame:
    """Find each query's ``top_k`` nearest candidates within its ``cells``.

    Queries run in sequential batches, each sized to use every core. A batch's shuffle files are released before
    the next batch starts, so the replicated queries are never all on disk at once.
    """
    n_cores = routed.sparkSession.sparkContext.defaultParallelism
    n_queries = routed.count()
    n_query_blocks = max(
        1,
        min(
            TASKS_PER_CORE * n_cores // len(blocks.shards),
            n_queries // MIN_TASK_QUERIES,
        ),
    )
    n_batches = max(
        1, math.ceil(n_queries / (n_query_blocks * max(blocks.rows, MIN_TASK_QUERIES)))
    )
    batches = materialize_partitions(
        routed, F.pmod(F.xxhash64(F.lit("turn"), "id"), F.lit(n_batches)), n_batches
    )
    *earlier, last = (
        merge_top_k(_search_block_pairs(batch, n_query_blocks, blocks, top_k), top_k)
        for batch in batches
    )
    return union_all([*map(store_and_release, earlier), last])


def _search_block_pairs(
    routed: DataFrame, n_query_blocks: int, blocks: _CandidateBlocks, top_k: int
) -> DataFrame:
    """Partition the queries into ``n_query_blocks`` blocks and run one task per (query block, candidate block) pair.

    A query vector is shuffled to a candidate block only once, however many of the block's cells it probes.
    """
    task = (
        (F.col("block") * n_query_blocks + F.col("query_block"))
        .cast("int")
        .alias("task")
    )
    shard_cells = F.filter(
        "cells", lambda cell: cell % (blocks.shards[-1] + 1) == F.col("shard")
    )
    probes = (
        routed.withColumn(
            "query_block", F.pmod(F.xxhash64("id"), F.lit(n_query_blocks))
        )
        .select("*", F.posexplode(F.lit(blocks.shards)).alias("block", "shard"))
        .select(task, "id", "embedding", evaluate_once(shard_cells).alias("cells"))
        .where(F.size("cells") > 0)
    )
    replicated_candidates = blocks.candidates.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )
    schema = pair_schema(routed, replicated_candidates, ranking_value_schema())
    empty_result = to_arrow_schema(schema).empty_table()

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return empty_result
        return _search_cells(queries, candidates.sort_by("id"), top_k).cast(
            empty_result.schema
        )

    left, right = (
        side.repartitionById(
            n_query_blocks * len(blocks.shards), F.col("task")
        ).groupBy("task")
        for side in (
            probes,
            replicated_candidates.select(task, "id", "embedding", "cell"),
        )
    )
    return left.cogroup(right).applyInArrow(search, schema)


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


def _normalize_embeddings(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Normalize a block of embeddings to unit length, in chunks to avoid an intermediate copy of the whole block."""
    vectors = np.empty((len(embeddings), len(embeddings[0])))
    chunk_size = max(1, TILE_CELLS // vectors.shape[1])
    for start in range(0, len(vectors), chunk_size):
        vectors[start : start + chunk_size] = unit_vectors(
            embeddings[start : start + chunk_size].combine_chunks()
        )
    return vectors


def _search_cells(queries: pa.Table, candidates: pa.Table, top_k: int) -> pa.Table:
    """Return each query's ``top_k`` nearest candidates within its ``cells``. ``candidates`` must be sorted by id."""
    query_vectors = _normalize_embeddings(queries["embedding"])
    embeddings = candidates["embedding"]
    probes = queries["cells"].combine_chunks()
    queries_by_cell = _group_by_cell(
        pc.list_parent_indices(probes).to_numpy(), probes.flatten().to_numpy()
    )
    docs_by_cell = _group_by_cell(
        np.arange(len(candidates)), candidates["cell"].to_numpy()
    )
    top_scores = np.full((len(queries), top_k), -np.inf)
    top_docs = np.full((len(queries), top_k), -1)

    for cell in sorted(queries_by_cell.keys() & docs_by_cell.keys()):
        doc_vectors = unit_vectors(embeddings.take(docs_by_cell[cell]).combine_chunks())
        doc_ids = pa.array(docs_by_cell[cell])
        chunk_size = max(MIN_TILE_ROWS, TILE_CELLS // len(doc_vectors))
        for rows in np.split(
            queries_by_cell[cell],
            range(chunk_size, len(queries_by_cell[cell]), chunk_size),
        ):
            cosines = query_vectors[rows] @ doc_vectors.T
            if not np.isfinite(cosines).all():
                raise ValueError("scores must contain only finite values")
            nearest = list_nearest(
                Tile(pa.record_batch({"id": rows}), doc_ids, [cosines]), top_k
            )
            scores, docs = (
                nearest[name].to_numpy().reshape(len(rows), -1)
                for name in ("score", "doc_id")
            )
            can_improve = quantize_scores(scores[:, 0]) >= quantize_scores(
                top_scores[rows, -1]
            )
            to_update = rows[can_improve]
            scores = np.hstack([top_scores[to_update], scores[can_improve]])
            docs = np.hstack([top_docs[to_update], docs[can_improve]])
            order = np.lexsort((docs, -quantize_scores(scores)))[:, :top_k]
            top_scores[to_update], top_docs[to_update] = take_columns_per_row(
                scores, order
            ), take_columns_per_row(docs, order)

    rows, positions = np.nonzero(top_docs >= 0)
    ids = {
        "query_id": queries["id"].take(rows),
        "doc_id": candidates["id"].take(top_docs[rows, positions]),
    }
    return pa.table(
        {**ids, "rank": positions + 1, "score": top_scores[rows, positions]}
    )


class _CellStats(NamedTuple):
    """Per-cell means and sizes, and the pooled within-cell covariance scaled to unit trace."""

    means: np.ndarray
    sizes: np.ndarray
    covariance: np.ndarray

    def expected_above(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Estimate how many candidates per cell exceed each vector's score, assuming normally distributed cosines."""
        cell_variances = 1 - (self.means * self.means).sum(axis=1)
        variances = np.outer(
            ((vectors @ self.covariance) * vectors).sum(axis=1), cell_variances
        )
        z_scores = (scores[:, None] - vectors @ self.means.T) / np.sqrt(
            np.maximum(variances, 1e-18)
        )
        z_grid = np.linspace(-8, 8, 321)
        return self.sizes * np.interp(
            z_scores, z_grid, [math.erfc(z / math.sqrt(2)) / 2 for z in z_grid]
        )


def _compute_cell_stats(candidates: DataFrame, centres: np.ndarray) -> _CellStats:
    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        vectors = unit_vectors(batch["embedding"])
        return (vectors.T @ vectors).ravel()

    (means, sizes, _), dim = lloyd_pass(candidates, centres), centres.shape[1]
    gram_matrix = sum_over_rows(
        candidates.select("embedding"), sum_outer_products, dim * dim
    ).reshape(dim, dim)
    within_cell_scatter = gram_matrix - (means.T * sizes) @ means
    return _CellStats(
        means, sizes, within_cell_scatter / max(np.trace(within_cell_scatter), 1e-9)
    )


def _extra_probe_cells_column(
    frame: DataFrame, cell_stats: _CellStats, allowed_misses: float
) -> Column:
    """Select extra cells to probe for each query, given its probed ``cells`` and their k-th best ``score``."""
    broadcast_stats = broadcast_with_classes(frame.sparkSession, cell_stats)
    chunk_size = max(1, MAX_MATRIX_ELEMENTS // len(cell_stats.means))

    def select_cells(
        embeddings: pa.Array, probed: pa.Array, scores: pa.Array
    ) -> pa.Array:
        expected = broadcast_stats.value.expected_above(
            unit_vectors(embeddings), scores.to_numpy()
        )
        np.put_along_axis(
            expected, probed.flatten().to_numpy().reshape(len(probed), -1), 0, axis=1
        )
        order = np.argsort(expected, axis=1, kind="stable")
        needed = (
            np.take_along_axis(expected, order, axis=1).cumsum(axis=1) > allowed_misses
        )
        return pa.ListArray.from_arrays(
            np.append(0, needed.sum(axis=1).cumsum()).astype(np.int32), order[needed]
        )

    def select_cells_in_chunks(
        embeddings: pa.Array, probed: pa.Array, scores: pa.Array
    ) -> pa.Array:
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(scores), chunk_size)
        )
        return pa.concat_arrays(
            [
                select_cells(embeddings[chunk], probed[chunk], scores[chunk])
                for chunk in chunks
            ]
        )

    return F.arrow_udf(select_cells_in_chunks, "array<bigint>")(
        "embedding", "cells", "score"
    )


def _train_cell_centres(candidates: DataFrame, n_cells: int) -> np.ndarray:
    centres = sample_by_distance(candidates, None, n_cells, seed=0)
    for _ in range(TRAINING_PASSES):
        means, sizes, _ = lloyd_pass(candidates, centres)
        centres = normalize_rows(means[sizes > 0])
    return centres


def _cell_sizes(indexed: DataFrame, n_cells: int) -> np.ndarray:
    counts = indexed.groupBy("cell").count().toArrow()
    return np.bincount(counts["cell"].to_numpy(), counts["count"].to_numpy(), n_cells)


def _min_probes_for_top_k(cell_sizes: np.ndarray, top_k: int) -> int:
    """Return the number of probes needed to cover ``top_k`` candidates even if the smallest cells are probed."""
    return int(np.searchsorted(np.cumsum(np.sort(cell_sizes)), top_k)) + 1
