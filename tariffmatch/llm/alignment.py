"""Bit-parallel banded edit distance, with one bit per diagonal of the band (Myers, 1999; Hyyrö, 2003)."""

from __future__ import annotations

import numpy as np


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``."""
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    columns, rows = sorted((left.tolist(), right.tolist()), key=len)
    distance = len(rows) - len(columns)
    if distance > max_distance:
        return False

    # Map each symbol to its first row and a bitmask of its occurrences relative to that row.
    symbol_masks: dict[int, tuple[int, int]] = {}
    for row, symbol in enumerate(rows):
        first_row, mask = symbol_masks.get(symbol, (row, 0))
        symbol_masks[symbol] = first_row, mask | 1 << (row - first_row)

    # Any path more than this margin outside the diagonals between the two corners costs more than max_distance.
    margin = (max_distance - distance) // 2
    band_mask = (1 << (distance + 2 * margin + 1)) - 1
    last_diagonal = 1 << (distance + margin)
    vert_pos = band_mask >> margin << margin
    vert_neg = 0
    for top_row, symbol in enumerate(columns, start=-margin):
        first_row, mask = symbol_masks.get(symbol, (top_row, 0))
        matches = (
            mask << (first_row - top_row)
            if first_row >= top_row
            else mask >> (top_row - first_row)
        ) & band_mask
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > max_distance:
                return False
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        vert_pos = diag_zero & vert_pos | band_mask ^ (diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
