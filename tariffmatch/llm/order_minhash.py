"""Order MinHash (Marçais et al., 2019) over word shingles, with exact edit-distance verification of candidates."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tariffmatch.llm.alignment import within_edit_distance
from tariffmatch.llm.arrays import (
    GOLDEN_RATIO,
    counts_to_offsets,
    list_sums,
    mix64,
    owners,
    concat_ranges,
    run_boundaries,
)
from tariffmatch.llm.words import TokenizedTexts

HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


def _occurrence_numbers(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys)
    run_lengths = np.diff(run_boundaries(keys[order]))
    duplicates = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])
    run_lengths = run_lengths[run_lengths > 1]
    occurrences = np.zeros(len(keys), np.uint64)
    occurrences[duplicates[np.argsort(keys[duplicates], kind="stable")]] = (
        concat_ranges(np.zeros_like(run_lengths), run_lengths)
    )
    return occurrences


def allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    return np.floor((1 - min_similarity) * lengths + 1e-9).astype(np.int64)


class Shingles(NamedTuple):
    """Shingle hashes for a batch of texts, in text order. ``labelled`` gives repeats within a text distinct hashes."""

    plain: np.ndarray
    labelled: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Shingles:
        """Hash the word shingles of each text. A text with fewer than ``size`` words, or none, yields one shingle."""
        words = TokenizedTexts.folded(texts)
        padded = np.zeros(len(words.starts) + size * len(texts), np.uint64)
        starts = words.bounds[:-1] + size * np.arange(len(texts))
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        rolling_hashes = padded[: len(padded) - size + 1].copy()
        for offset in range(1, size):
            rolling_hashes *= GOLDEN_RATIO
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        counts = np.maximum(words.counts - size + 1, 1)
        hashes = mix64(rolling_hashes[concat_ranges(starts, counts)])
        occurrences = _occurrence_numbers(
            hashes + owners(counts).view(np.uint64) * GOLDEN_RATIO
        )
        return cls(hashes, mix64(hashes + (occurrences + 1) * GOLDEN_RATIO), counts)

    def sketch(self, sketches: int, picks: int) -> np.ndarray:
        """For each text and permutation, combine the ``picks`` smallest labelled shingles into a hash in text order."""
        starts = counts_to_offsets(self.counts)[:-1]
        positions = np.arange(len(self.labelled), dtype=np.uint64)
        permutations = mix64(
            np.arange(1, sketches + 1, dtype=np.uint64) * GOLDEN_RATIO
        ) | np.uint64(1)
        min_positions = np.zeros((picks, len(starts), sketches), np.int64)
        for sketch_index, multiplier in enumerate(permutations):
            ranks = self.labelled * multiplier
            ranks &= HIGH_32_MASK
            ranks |= positions
            for selected in min_positions:
                selected[:, sketch_index] = (
                    np.minimum.reduceat(ranks, starts) & ~HIGH_32_MASK
                )
                ranks[selected[:, sketch_index]] |= HIGH_32_MASK
        signatures = permutations
        for selected in np.sort(min_positions, axis=0):
            signatures = mix64(signatures + self.labelled[selected])
        return signatures.view(np.int64)

    def merge_classes(
        self, cluster_ids: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Merge clusters that contain similar texts and return the smallest id in each text's merged cluster.

        The number of shingles found only in the longer text is a lower bound on a pair's edit distance. Pairs are
        aligned only if that bound is within the limit and their clusters are not yet merged. Texts in the largest
        cluster are not used as queries, because every cross-cluster pair has a text outside it.
        """
        unique_ids, labels = np.unique(cluster_ids, return_inverse=True)
        bounds = counts_to_offsets(self.counts)
        order = np.argsort(self.labelled)
        posting_offsets = run_boundaries(self.labelled[order])
        postings = owners(self.counts)[order]
        doc_freqs = np.diff(posting_offsets)
        shingle_ids = np.empty_like(order)
        shingle_ids[order] = owners(doc_freqs)
        singleton_counts = list_sums(
            (doc_freqs[shingle_ids] == 1).astype(np.int64), bounds
        )
        is_pending = singleton_counts <= allowed_edits(self.counts, min_similarity)

        while len(
            remaining := np.flatnonzero(
                is_pending & (labels != np.bincount(labels).argmax())
            )
        ):
            query = remaining[0]
            is_pending[query] = False
            span = slice(bounds[query], bounds[query + 1])
            overlaps = np.bincount(
                postings[
                    concat_ranges(
                        posting_offsets[shingle_ids[span]], doc_freqs[shingle_ids[span]]
                    )
                ],
                minlength=len(labels),
            )
            max_lengths = np.maximum(self.counts, self.counts[query])
            max_edits = allowed_edits(max_lengths, min_similarity)
            candidates = np.flatnonzero(
                is_pending
                & (max_lengths - overlaps <= max_edits)
                & (labels != labels[query])
            )
            is_merged = np.arange(len(unique_ids)) == labels[query]
            for candidate in candidates[
                np.argsort((max_lengths - overlaps)[candidates])
            ].tolist():
                if not is_merged[labels[candidate]]:
                    candidate_hashes = self.plain[
                        bounds[candidate] : bounds[candidate + 1]
                    ]
                    is_merged[labels[candidate]] = within_edit_distance(
                        self.plain[span], candidate_hashes, int(max_edits[candidate])
                    )
            labels[is_merged[labels]] = is_merged.argmax()
        return unique_ids[labels]
