"""Word-level suffix sampling, and the suffix subtree that each task builds from its group of suffixes.

Every window of words has an *anchor*: its minimizer, the n-gram with the smallest hash. Identical windows have the
same anchor at the same offset, so the suffixes that start at anchors are enough to find every repeat. This samples
about one suffix in twenty, and each carries only the words of the windows that selected it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tariffmatch.llm.arrays import (
    GOLDEN_RATIO,
    MIX_MULTIPLIERS,
    to_list_array,
    counts_to_offsets,
    mix64,
    concat_ranges,
    run_boundaries,
)
from tariffmatch.llm.words import TokenizedTexts, split_bytes

# A suffix's fingerprint has one hash byte for each of its first words, so a word prefix maps to its leading bits.
ANCHOR_WORDS = 8


def _span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64
) -> np.ndarray:
    """Compute the polynomial hash of each word span ``[starts[i], ends[i])``."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(base), -1, 1 << 64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _anchor_candidate_count(window: int) -> int:
    return max(window - ANCHOR_WORDS, 0) + 1


@dataclass(frozen=True)
class Suffixes:
    """The anchored suffixes of a batch of texts, deduplicated by context within each text.

    ``spelling`` is the anchor's fingerprint. A context spans ``[first_word, end_word)`` of ``words`` and has ``lead``
    words before its anchor. ``starts`` lists the word offsets at which it occurs in its own text.
    """

    words: TokenizedTexts
    text: np.ndarray
    spelling: np.ndarray
    first_word: np.ndarray
    end_word: np.ndarray
    lead: np.ndarray
    starts: pa.ListArray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> Suffixes:
        words = TokenizedTexts.split(texts)
        hashes = words.hashes()
        hash_bytes = (hashes >> 56).astype(np.uint8).tobytes() + bytes(ANCHOR_WORDS)
        pad_bits = 8 * max(ANCHOR_WORDS - window, 0)
        fingerprints = (
            np.ndarray(len(hashes), ">u8", hash_bytes, strides=1).astype(np.uint64)
            >> pad_bits
            << pad_bits
        )

        rolling_min = mix64(fingerprints + GOLDEN_RATIO) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, _anchor_candidate_count(window) - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        anchors = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
        anchor_bounds = run_boundaries(anchors)
        first = window_starts[anchor_bounds[:-1]]
        anchors = anchors[anchor_bounds[:-1]]
        end = first + np.diff(anchor_bounds) + window - 1
        text_idx = np.searchsorted(words.bounds, first, "right") - 1

        dedup_keys = _span_hashes(hashes, first, end, GOLDEN_RATIO) + text_idx.view(
            np.uint64
        )
        order = np.lexsort([dedup_keys, text_idx])
        key_bounds = run_boundaries(dedup_keys[order])
        unique = order[key_bounds[:-1]]
        starts = to_list_array(
            (first - words.bounds[text_idx])[order].astype(np.int32),
            np.diff(key_bounds),
        )
        fingerprints = fingerprints[anchors[unique]].view(np.int64)
        lead = (anchors - first)[unique].astype(np.int32)
        return cls(
            words,
            text_idx[unique],
            fingerprints,
            first[unique],
            end[unique],
            lead,
            starts,
        )

    def contexts(self, indices: np.ndarray) -> pa.Array:
        offsets = self.words.starts[self.first_word[indices]]
        sizes = self.words.ends[self.end_word[indices] - 1] - offsets
        data = pa.LargeListViewArray.from_arrays(
            offsets, sizes, np.frombuffer(self.words.data, np.uint8)
        ).flatten()
        return split_bytes(data.to_numpy().tobytes(), counts_to_offsets(sizes)).cast(
            pa.binary()
        )


class Subtree:
    """A compacted trie of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    An internal node is an interval of leaves bounded by two smaller LCP values (Abouelhoda et al., 2004).
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
    ) -> None:
        """Insert the ``lengths[i]`` symbols at each ``starts[i]``, truncated to ``depth``. Symbols must be positive."""
        paths = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, (0, depth + 1)), depth + 1
        )[starts]
        paths[np.arange(depth + 1) >= np.minimum(lengths, depth)[:, None]] = 0
        order = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        ordered = paths[order]
        self._partings = np.append(
            -1, ((ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)).argmax(axis=1)
        )
        self._leaves = np.argsort(order)

    def nodes(self, depth: int, sequence_idx: np.ndarray) -> np.ndarray:
        """Return the id of the first node at least ``depth`` deep on each given sequence's path."""
        return np.cumsum(self._partings < depth)[self._leaves[sequence_idx]]


def repeated_windows(
    contexts: TokenizedTexts, lead: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask where ``[i, j]`` is set if window ``j`` of context ``i`` also occurs under a smaller document id.

    A deep node of the suffix subtree is a right-maximal repeat. Its leaves that also share a node in the trie of the
    reversed preceding words extend it as far left as possible. Where the two depths add up to ``window``, that
    maximal repeat contains the window.
    """
    symbols = contexts.strings().dictionary_encode().indices.to_numpy() + 1
    anchors = contexts.bounds[:-1] + lead
    n_candidates = _anchor_candidate_count(window)
    forward_trie = Subtree(symbols, anchors, contexts.counts - lead, window)
    reverse_trie = Subtree(
        symbols[::-1], len(symbols) - anchors, lead, n_candidates - 1
    )

    is_repeated = np.zeros((len(lead), n_candidates), bool)
    min_offset = lead - (contexts.counts - window)
    for anchor_offset in range(n_candidates):
        rows = np.flatnonzero((min_offset <= anchor_offset) & (anchor_offset <= lead))
        node_pairs = forward_trie.nodes(
            window - anchor_offset, rows
        ) << 32 | reverse_trie.nodes(anchor_offset, rows)
        unique_pairs, pair_idx = np.unique(node_pairs, return_inverse=True)
        min_doc_ids = np.full(len(unique_pairs), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, pair_idx, doc_ids[rows])
        is_repeated[rows, lead[rows] - anchor_offset] = (
            doc_ids[rows] > min_doc_ids[pair_idx]
        )
    return is_repeated


def window_digests(
    contexts: TokenizedTexts, rows: np.ndarray, offsets: np.ndarray, window: int
) -> pa.Array:
    """Compute 128-bit digests of the windows that start ``offsets`` words into the contexts at ``rows``."""
    hashes = contexts.hashes()
    starts = contexts.bounds[rows] + offsets
    halves = [
        _span_hashes(mix64(hashes + base), starts, starts + window, base)
        for base in (GOLDEN_RATIO, MIX_MULTIPLIERS[1])
    ]
    return split_bytes(
        np.column_stack(halves).tobytes(), 16 * np.arange(len(rows) + 1)
    ).cast(pa.binary())
