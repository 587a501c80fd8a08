"""Tests that compare the array helpers with plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tariffmatch.llm import blocks
from tariffmatch.llm.alignment import within_edit_distance
from tariffmatch.llm.arrays import HashIndex
from tariffmatch.llm.words import TokenizedTexts, slice_batches

TEXTS = st.lists(
    st.none()
    | st.text("ab \n\t\x00é😀.", max_size=120)
    | st.just("a" * 70 + " " + "a" * 69 + "b")
)
INTEGERS = st.integers(-(2**63), 2**63 - 1)


def edit_distance(left, right) -> int:
    row = np.arange(len(right) + 1)
    for i, symbol in enumerate(left, start=1):
        substitution_costs = np.array([symbol != other for other in right], int)
        costs = np.append(i, np.minimum(row[1:] + 1, row[:-1] + substitution_costs))
        row = np.minimum.accumulate(costs - np.arange(len(costs))) + np.arange(
            len(costs)
        )
    return int(row[-1])


@settings(deadline=None)
@given(TEXTS)
def test_splits_on_whitespace_and_hashes_match_only_for_equal_tokens(texts):
    tokenized = TokenizedTexts.split(pa.array([None, *texts], pa.string())[1:])
    expected = [re.findall(rb"\S+", (text or "").encode()) for text in texts]
    all_tokens = [token for tokens in expected for token in tokens]
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    assert tokenized.strings().to_pylist() == all_tokens
    assert (
        len({*zip(all_tokens, tokenized.hashes())})
        == len({*all_tokens})
        == len({*tokenized.hashes()})
    )


def test_slice_batches_preserves_rows_without_splitting_texts():
    texts = ["a" * 60, None, "b" * 500, "", "c" * 60, "d" * 60]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes=100)
    ]
    assert len(batches) > 1 and [text for batch in batches for text in batch] == texts


@given(st.sets(st.integers(0, 2**64 - 2)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_only_indexed_keys(keys, probe_keys):
    keys = list(keys)
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(INTEGERS, st.integers(0, 9))))
def test_hash_partitioned_blocks_preserve_sums_per_key(pairs):
    records = np.array(pairs * 2, np.int64).reshape(-1, 2).T
    sums = blocks.total(
        blocks.decompress_batches([blocks.hash_partition(records, 3)]), 2
    )
    assert dict(sums.T.tolist()) == {
        key: 2 * sum(n for other_key, n in pairs if other_key == key)
        for key, _ in pairs
    }


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_banded_edit_distance_matches_reference(left, right):
    distance = edit_distance(left, right)
    for limit in {0, max(distance - 1, 0), distance, distance + 1, distance + 70}:
        assert within_edit_distance(np.array(left), np.array(right), limit) == (
            distance <= limit
        )
