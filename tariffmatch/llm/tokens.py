"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import codecs
import json
import os
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tariffmatch.llm.arrays import counts_to_offsets, owners, concat_ranges
from tariffmatch.llm.words import joined, split_bytes, slice_batches, select_texts
from tariffmatch.runtime.session import broadcast_with_classes
from tariffmatch.runtime.sizing import MIB, repartition_if_small

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 2 * MIB
CACHE_BYTES = 8 * MIB
FRAGMENTS_PER_CALL = 2048
# Latin or Cyrillic letters with an optional leading space, which the byte-level regex never splits.
SINGLE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"


def _is_plain_byte_level(tokenizer_json: str) -> bool:
    """Return whether the tokenizer pre-tokenizes with the standard byte-level regex, with no earlier processing."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_added_words = any(
        not token["special"] for token in config.get("added_tokens", [])
    )
    return is_byte_level and not (
        pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or has_added_words
    )


def _safe_split_points(data: bytes) -> np.ndarray:
    """Mark where the byte-level regex always splits: from a word to punctuation, and from either to whitespace."""
    class_table = bytearray(256)
    for char_class, chars in enumerate(
        [" \n", string.punctuation, string.ascii_letters + string.digits], start=1
    ):
        for code in chars.encode():
            class_table[code] = char_class
    char_class = np.frombuffer(data.translate(class_table), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (char_class[1:] > 0) & (char_class[1:] < char_class[:-1])
    # No character from U+00C0 to U+07FF is whitespace, so whitespace after one of them starts a new fragment.
    lead_bytes = np.frombuffer(data, np.uint8)[:-2]
    is_split[2:-1] |= (
        (char_class[2:] == 1) & (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
    )
    return is_split


class Encoder:
    """Encodes batches of texts, caching token ids to avoid tokenizing the same word again."""

    def __init__(self, tokenizer_json: str, by_fragments: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._by_fragments = by_fragments
        # A byte-level model maps printable bytes to themselves, and other bytes to the rest of its alphabet.
        alphabet = sorted(ByteLevel.alphabet())
        substitutes = (char for char in alphabet if ord(char) >= 256)
        self._spelling = "".join(
            char if char in alphabet else next(substitutes)
            for char in map(chr, range(256))
        )
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Tokenize fragments. Single words go directly to the model, which is 3x as fast as the full pipeline."""
        texts = fragments.cast(pa.large_string())
        is_word = (
            pc.match_substring_regex(texts, SINGLE_WORD).to_numpy(zero_copy_only=False)
            & self._by_fragments
        )
        words = b",".join(fragments.filter(is_word).to_numpy(zero_copy_only=False))
        mapped_words = (
            codecs.charmap_decode(words, "strict", self._spelling)[0].split(",")
            if words
            else []
        )
        encodings = self._tokenizer.encode_batch_fast(
            texts.filter(~is_word).to_pylist(), add_special_tokens=False
        )
        word_tokens = map(self._tokenizer.model.tokenize, mapped_words)
        ids = [[token.id for token in tokens] for tokens in word_tokens] + [
            encoding.ids for encoding in encodings
        ]
        return pa.array(ids, self._known_ids.type).take(
            np.argsort(np.argsort(~is_word, kind="stable"))
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        if self._known.nbytes > CACHE_BYTES:
            self._forget()
        dict_encoded = fragments.dictionary_encode()
        dict_idx = (
            pc.index_in(self._known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        ids = (
            self._tokenize(misses.slice(i, FRAGMENTS_PER_CALL))
            for i in range(0, len(misses), FRAGMENTS_PER_CALL)
        )
        self._known, self._known_ids = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays([self._known_ids, *ids])
        return self._known_ids.take(cache_idx).take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, offsets = joined(texts, b"")
        is_split = (
            _safe_split_points(data)
            if self._by_fragments
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        ids = self._ids_of(split_bytes(data, split_points))
        pa.default_memory_pool().release_unused()
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )


def tokenize_and_chunk(
    documents: DataFrame,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split sequences longer than ``capacity`` into chunks.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first chunk can be partial. A null or empty text yields one
    chunk containing only ``eos_id``, and special token strings in a text are encoded as plain text. Rows with null
    ids and duplicate rows are encoded like any other row.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library, by default one in ``$TOKENIZER_DIR``. It is
    read once and broadcast, so executors do not need a local copy.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config_bc = broadcast_with_classes(
        documents.sparkSession, (tokenizer_json, _is_plain_byte_level(tokenizer_json))
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Default to single-threaded tokenization, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in slice_batches(batches, SLICE_BYTES):
            encoder = encoder or Encoder(*config_bc.value)
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id)
            n_tokens = np.diff(bounds) + 1
            n_chunks = -(-n_tokens // capacity)
            text_idx = owners(n_chunks)
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            end = n_tokens[text_idx] - (n_chunks[text_idx] - 1 - chunk_idx) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": split_bytes(
                        ids.astype("<u4").tobytes(), 4 * counts_to_offsets(end - start)
                    ).cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return repartition_if_small(select_texts(documents)).mapInArrow(
        encode_batches, schema
    )
