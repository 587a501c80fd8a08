"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python overhead."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.arrays import GOLDEN_RATIO, mix64, owners
from tariffmatch.runtime.sizing import limit_arrow_batches

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 13
LONG_WORD_BYTES = 64


def sanitized_text(documents: DataFrame) -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD.

    Also sets an Arrow batch limit suited to long texts, unless the session already has one configured.
    """
    limit_arrow_batches(documents.sparkSession)
    return F.make_valid_utf8(F.col("text").cast("string"))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the :func:`sanitized_text` column and any ``extra_cols``."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitized_text(documents).alias("text"),
        *extra_cols,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of up to ``max_bytes`` of ``text``, plus at most one extra row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + max_bytes // SLICE_ROWS
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def joined(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``terminator``, and their offsets. Nulls are treated as empty."""
    dtype = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(dtype).fill_null(b""),
        pa.scalar(b"", dtype),
        pa.scalar(terminator, dtype),
    )
    if not len(terminated):
        return b"", np.zeros(1, np.int64)
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_bytes(data: bytes, boundaries: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``boundaries``, which must be ascending."""
    offsets = pa.py_buffer(np.ascontiguousarray(boundaries, np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, [None, offsets, pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``offsets[t]`` and word index ``bounds[t]``, and has one trailing space appended.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
        """Tokenize on the bytes in ``separators``, without normalization."""
        data, offsets = joined(texts, b" ")
        is_word_byte = bytes(code not in separators for code in range(256))
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
        )
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase the texts and tokenize on non-alphanumeric ASCII characters."""
        return cls.split(pc.utf8_lower(texts), NOT_ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.counts)

    def shifted(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one word within each text, using ``fill_value`` for the first word."""
        lagged = np.roll(values, 1)
        lagged[self.bounds[:-1][self.counts > 0]] = fill_value
        return lagged

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return split_bytes(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        sizes = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & masks.take(sizes, mode="clip"))
            + sizes.view(np.uint64) * GOLDEN_RATIO
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    blocks[self.starts[pending] + offset]
                    & masks.take(remaining, mode="clip")
                )
            )
            pending = pending[remaining > 8]
        for index in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[index] : self.ends[index]], digest_size=8
            )
            hashes[index] = int.from_bytes(digest.digest())
        return hashes
