"""Term counting for a single Arrow batch of tokenized texts.

A text has about three character n-grams per character, but words repeat across texts. Extracting n-grams once per
distinct token in a batch is several times cheaper than allocating a string for every n-gram of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tariffmatch.functions.analyzers import Analyzer
from tariffmatch.operators.search.matrices import SparseRows, concatenated_ranges


def _character_ngrams(
    tokens: pa.Array, analyzer: Analyzer
) -> tuple[np.ndarray, pa.Array]:
    """Return the n-grams of all tokens, each with the index of its source token."""
    pad = " " if analyzer.pads_tokens else ""
    tokens = pc.binary_join_element_wise(pad, tokens, pad, "")
    lengths = pc.utf8_length(tokens).to_numpy()
    data = tokens.buffers()[2]
    utf8_bytes = np.frombuffer(
        data, np.uint8, pc.binary_length(tokens).to_numpy().sum()
    )
    # In UTF-8 every byte starts a code point, except continuation bytes (10xxxxxx).
    char_offsets = np.append(
        np.flatnonzero(utf8_bytes >> 6 != 0b10), len(utf8_bytes)
    ).astype(np.int32)
    char_to_token = np.repeat(np.arange(len(tokens)), lengths)

    short_token_ids = np.flatnonzero((lengths < analyzer.min_n) & analyzer.pads_tokens)
    source_token_ids = [short_token_ids]
    ngrams = [tokens.take(short_token_ids)]
    for size in analyzer.sizes:
        for shift in range(min(size, len(char_to_token))):
            # Taking every size-th offset slices the shared buffer into non-overlapping, zero-copy n-grams.
            offsets = np.ascontiguousarray(char_offsets[shift::size])
            slices = pa.StringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), data
            )
            start_token = char_to_token[shift::size][: len(slices)]
            end_token = char_to_token[shift + size - 1 :: size]
            source_token_ids.append(start_token[start_token == end_token])
            ngrams.append(slices.filter(start_token == end_token))
    return np.concatenate(source_token_ids), pa.concat_arrays(ngrams)


def _lookup_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each of the distinct ``terms``, or -1 if it is out of vocabulary."""
    # Arrow rehashes the value set on every call, so use the batch's terms as the value set, not the vocabulary.
    batch_indices = pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()
    vocab_indices = np.full(len(terms), -1, np.int32)
    vocab_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
        batch_indices >= 0
    )
    return vocab_indices


def count_terms(
    token_lists: pa.Array, analyzer: Analyzer, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return each row's term counts, indexed by position in ``vocabulary``, along with the vocabulary.

    Out-of-vocabulary terms are dropped. If no vocabulary is given, it is built from all terms in the batch.
    """
    tokens = token_lists.flatten().cast(pa.string()).dictionary_encode()
    source_token_ids = np.arange(len(tokens.dictionary))
    terms = tokens.dictionary
    if analyzer.cuts_characters and len(terms):
        source_token_ids, terms = _character_ngrams(terms, analyzer)
    terms = terms.dictionary_encode()
    term_ids = terms.indices.to_numpy()
    if vocabulary is None:
        vocabulary = terms.dictionary
    else:
        term_ids = _lookup_term_indices(terms.dictionary, vocabulary)[term_ids]

    source_token_ids = source_token_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(source_token_ids, kind="stable")]
    terms_per_token = np.bincount(source_token_ids, minlength=len(tokens.dictionary))
    token_ids = tokens.indices.to_numpy()
    occurrences = term_ids[
        concatenated_ranges(
            (np.cumsum(terms_per_token) - terms_per_token)[token_ids],
            terms_per_token[token_ids],
        )
    ]

    term_bits = len(vocabulary).bit_length()
    row_starts = np.arange(len(token_lists) + 1) << term_bits
    token_rows = np.repeat(
        row_starts[:-1], pc.list_value_length(token_lists).to_numpy()
    )
    packed_keys, counts = np.unique(
        np.repeat(token_rows, terms_per_token[token_ids]) | occurrences,
        return_counts=True,
    )
    term_counts = SparseRows(
        np.searchsorted(packed_keys, row_starts),
        packed_keys & ((1 << term_bits) - 1),
        counts.astype(np.float64),
    )
    return term_counts, vocabulary
