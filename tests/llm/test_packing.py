"""Test tokenization against the underlying tokenizer, and packing against a reference best-fit algorithm."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tariffmatch.llm import tokens
from tariffmatch.llm.packing import best_fit_decreasing, pack_pieces, assemble_sequences
from tests.llm.corpora import documents, make_edge_case_records, generate_text, table
from tests.support import rows

FRAGMENTS = st.sampled_from(
    [*"ab1 \n\t.'<|é  😀я", "'s", "'ll", "  ", "\r\n", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER).read_text(
        "utf-8"
    )


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return tokens.Encoder(definition, by_fragments=True)


def reference_best_fit(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in bin_sizes if size + length <= capacity]
        if candidates:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(FRAGMENTS, max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_fragment_encoding_matches_whole_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_packing_plan_matches_reference_best_fit(lengths):
    sizes = Counter()
    for step in best_fit_decreasing(Counter(lengths), 20):
        for sequence in range(
            step.first_sequence,
            step.first_sequence + (step.end - step.first) // step.each,
        ):
            assert sizes[sequence] == step.first_offset
            sizes[sequence] += step.each * step.length
    assert sorted(sizes) == list(range(len(sizes))) and sorted(
        sizes.values()
    ) == reference_best_fit(lengths, 20)


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(
            [
                *best_fit_decreasing(
                    {n: rng.randrange(10**10) for n in range(1, 1025)}, 1024
                )
            ]
        )
        < 20_000
    )


def test_documents_round_trip_through_packed_sequences(spark, encode):
    rng, capacity = random.Random(3), 64
    texts = [generate_text(rng, rng.randint(0, 70)) for _ in range(150)] + [
        generate_text(rng, 20_000),
        "a" + " a" * 62,
        " a" * 64,
    ]
    records = [*enumerate(texts), *make_edge_case_records(1000)]
    packed = pack_pieces(
        tokens.tokenize_and_chunk(documents(spark, records), capacity), capacity
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    pieces = packed.collect()
    assert sorted(map(len, sequences.values())) == reference_best_fit(
        [piece.length for piece in pieces], capacity
    )

    expected = Counter()
    for doc_id, text in records:
        ids = [*encode(text), 2]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        expected.update(
            (doc_id, n, start, *ids[start:end])
            for n, (start, end) in enumerate(zip([0, *ends], ends))
        )
    assert (
        Counter(
            (*row[:3], *sequences[row.sequence_id][row.offset :][: row.length])
            for row in pieces
        )
        == expected
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert rows(pack_pieces(tokens.tokenize_and_chunk(documents(spark, [])))) == []
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(
            table(
                spark,
                [(1, 0, 9), (2, 0, None)],
                doc_id=pa.int64(),
                piece=pa.int32(),
                length=pa.int64(),
            ),
            8,
        )
