"""Reducers that turn a tile of scores into output rows within a task. :mod:`.rankers` uses them in Spark plans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tariffmatch.functions.numbers import TIE_TOLERANCE
from tariffmatch.operators.fusion import SIDES, reciprocal_rank_score
from tariffmatch.operators.search.matrices import (
    top_k_columns,
    quantize_scores,
    ordered_columns,
    take_columns_per_row,
    order_to_ranks,
)
from tariffmatch.operators.search.tiles import Tile


def _build_pair_batch(
    tile: Tile, columns: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Build one row per query and document index in ``columns``. ``values`` must broadcast to that array's shape."""
    query_ids = tile.queries["id"].take(
        np.repeat(np.arange(len(columns)), columns.shape[1])
    )
    flat_values = {
        name: np.broadcast_to(value, columns.shape).ravel()
        for name, value in values.items()
    }
    return pa.record_batch(
        {
            "query_id": query_ids,
            "doc_id": tile.doc_ids.take(columns.ravel()),
            **flat_values,
        }
    )


def _build_ranking_batch(
    tile: Tile, columns: np.ndarray, score: np.ndarray, **details: np.ndarray
) -> pa.RecordBatch:
    # Scores that tie at nine decimals may differ in their low-order bits, but ranked scores must be non-increasing.
    running_min = np.minimum.accumulate(score, axis=1)
    if (score - running_min).max(initial=0) > TIE_TOLERANCE:
        raise ValueError("a list is out of order by more than a tie")
    ranks = np.arange(1, columns.shape[1] + 1, dtype=np.int32)
    return _build_pair_batch(tile, columns, rank=ranks, score=running_min, **details)


def _select_side_scores(tile: Tile, columns: np.ndarray) -> dict[str, np.ndarray]:
    return {
        f"{side}_score": take_columns_per_row(scores, columns)
        for side, scores in zip(SIDES, tile.scores)
    }


def list_nearest(tile: Tile, top_k: int) -> pa.RecordBatch:
    """Return each query's top-k documents from a tile with a single score matrix."""
    (scores,) = tile.scores
    columns = ordered_columns(scores, top_k)
    return _build_ranking_batch(tile, columns, take_columns_per_row(scores, columns))


def list_blended(
    tile: Tile, top_k: int, weights: tuple[float, float]
) -> pa.RecordBatch:
    """Return each query's top-k documents by a weighted sum of two max-normalized scores.

    The maxima come from the query's ``peak_*`` columns if present, otherwise from the tile.
    """
    blended = 0.0
    for i, (scores, weight) in enumerate(zip(tile.scores, weights)):
        max_column = f"peak_{i}"
        max_scores = (
            tile.queries[max_column].to_numpy()
            if max_column in tile.queries.column_names
            else scores.max(axis=1)
        )
        blended = blended + weight * (
            scores / np.where(max_scores > 0, max_scores, 1.0)[:, None]
        )
    first_scores, second_scores = tile.scores
    columns = top_k_columns(
        quantize_scores(blended),
        top_k,
        ties=order_to_ranks(ordered_columns(first_scores), first_scores.shape[1]),
    )
    details = {
        "first_score": take_columns_per_row(first_scores, columns),
        "second_score": take_columns_per_row(second_scores, columns),
    }
    return _build_ranking_batch(
        tile, columns, take_columns_per_row(blended, columns), **details
    )


def list_fused(
    tile: Tile, top_k: int, constant: int, depth: int, beyond: int | None = None
) -> pa.RecordBatch:
    """Return each query's top-k documents by rank fusion, from the top ``depth`` candidates of either ranking.

    If ``beyond`` is set, the rankings are sorted only to ``depth`` and all remaining documents get rank ``beyond``.
    """
    orders = [
        ordered_columns(scores, depth if beyond else None) for scores in tile.scores
    ]
    candidates = np.hstack([order[:, :depth] for order in orders])
    lexical_ranks, semantic_ranks = (
        take_columns_per_row(
            order_to_ranks(order, len(tile.doc_ids), beyond or 0), candidates
        )
        for order in orders
    )
    fused = reciprocal_rank_score(lexical_ranks, semantic_ranks, constant)
    # Deduplicate candidates that appear in both rankings by zeroing the score of the second entry.
    is_semantic_candidate = np.arange(candidates.shape[1]) >= candidates.shape[1] // 2
    fused[is_semantic_candidate & (lexical_ranks <= depth)] = 0

    top_indices = top_k_columns(fused, top_k, ties=lexical_ranks)
    columns = take_columns_per_row(candidates, top_indices)
    ranks = {
        "lexical_rank": take_columns_per_row(lexical_ranks, top_indices),
        "semantic_rank": take_columns_per_row(semantic_ranks, top_indices),
    }
    return _build_ranking_batch(
        tile,
        columns,
        take_columns_per_row(fused, top_indices),
        **ranks,
        **_select_side_scores(tile, columns),
    )


def locate_fused(tile: Tile, constant: int) -> pa.RecordBatch:
    """Return each query's top result by rank fusion and its ``target``, with their ranks over the whole tile."""
    lexical_ranks, semantic_ranks = (
        order_to_ranks(ordered_columns(scores), len(tile.doc_ids))
        for scores in tile.scores
    )
    fused = reciprocal_rank_score(lexical_ranks, semantic_ranks, constant)
    target_indices = pc.index_in(tile.queries["target"], tile.doc_ids).to_numpy()[
        :, None
    ]
    outranks_target = (fused > take_columns_per_row(fused, target_indices)) | (
        (fused == take_columns_per_row(fused, target_indices))
        & (lexical_ranks < take_columns_per_row(lexical_ranks, target_indices))
    )

    columns = np.hstack([top_k_columns(fused, 1, ties=lexical_ranks), target_indices])
    ranks = outranks_target.sum(axis=1, keepdims=True) * [0, 1] + 1
    values = {
        "score": fused,
        "lexical_rank": lexical_ranks,
        "semantic_rank": semantic_ranks,
    }
    selected_values = {
        name: take_columns_per_row(matrix, columns) for name, matrix in values.items()
    }
    batch = _build_pair_batch(
        tile,
        columns,
        rank=ranks.astype(np.int32),
        **selected_values,
        **_select_side_scores(tile, columns),
    )
    # Drop the duplicate row when the target is also the top result.
    return batch.filter(((ranks > 1) | [True, False]).ravel())


def leaders(tile: Tile, depth: int) -> pa.RecordBatch:
    """Return the tile's top ``depth`` documents per query for each of its two scores, identified by ``side``."""
    columns = np.hstack([ordered_columns(scores, depth) for scores in tile.scores])
    return _build_pair_batch(
        tile,
        columns,
        **_select_side_scores(tile, columns),
        side=np.repeat([0, 1], columns.shape[1] // 2),
    )


def target_scores(tile: Tile) -> pa.RecordBatch:
    """Return both scores for each query's ``target``, if that document is in this tile."""
    target_indices = pc.index_in(tile.queries["target"], tile.doc_ids)
    columns = target_indices.fill_null(0).to_numpy()[:, None]
    return _build_pair_batch(
        tile, columns, **_select_side_scores(tile, columns)
    ).filter(target_indices.is_valid())


def rivals(tile: Tile) -> pa.RecordBatch:
    """Like :func:`leaders`, but with a per-query limit read from the ``depth`` column."""
    depths = np.minimum(tile.queries["depth"].to_numpy(), len(tile.doc_ids))
    is_within_depth = np.tile(np.arange(depths.max()), 2) < depths[:, None]
    return leaders(tile, int(depths.max())).filter(is_within_depth.ravel())


def count_ahead(tile: Tile) -> pa.RecordBatch:
    """For each of a query's ``candidates``, count the tile's documents that outrank it in each ranking."""
    candidate_lists = tile.queries["candidates"]
    query_indices = np.repeat(
        np.arange(len(candidate_lists)),
        pc.list_value_length(candidate_lists).to_numpy(),
    )
    batch = pa.RecordBatch.from_struct_array(candidate_lists.flatten())
    id_positions = np.searchsorted(
        *(ids.to_numpy(zero_copy_only=False) for ids in (tile.doc_ids, batch["doc_id"]))
    )

    for side, scores in zip(SIDES, tile.scores):
        # Complex numbers sort by real part, then imaginary part, which gives a composite (score, id) sort key.
        doc_keys = np.sort(
            -quantize_scores(scores) + 1j * np.arange(scores.shape[1]), axis=1
        )
        candidate_keys = (
            -quantize_scores(batch[f"{side}_score"].to_numpy()) + 1j * id_positions
        )
        keys_per_query = np.split(
            candidate_keys,
            np.searchsorted(query_indices, np.arange(1, len(candidate_lists))),
        )
        ahead_counts = np.concatenate(
            list(map(np.searchsorted, doc_keys, keys_per_query))
        )
        batch = batch.append_column(f"{side}_ahead", pa.array(ahead_counts))
    return batch.add_column(0, "query_id", tile.queries["id"].take(query_indices))
