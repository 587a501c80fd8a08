"""Corpus vocabularies: a bounded set of frequent words, and a full vocabulary of all repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm import blocks
from tariffmatch.llm.arrays import HashIndex, to_list_array
from tariffmatch.llm.numbering import number_rows
from tariffmatch.llm.words import TokenizedTexts, slice_batches
from tariffmatch.runtime.session import broadcast_with_classes
from tariffmatch.runtime.sizing import shuffle_partitions
from tariffmatch.runtime.workspace import scratch_folder, store

# Word IDs for out-of-vocabulary words, the start-of-text marker, and the most frequent word.
UNKNOWN, START, FIRST_WORD = range(3)
MIN_WORD_COUNT = 2


def _count_words(
    texts: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts]
) -> DataFrame:
    num_shards = shuffle_partitions(texts.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            tokenize(batch["text"]).hashes().view(np.int64)[None]
            for batch in slice_batches(batches)
        )
        counts = (
            np.array(np.unique(chunk, return_counts=True))
            for chunk in blocks.coalesce_records(hashes)
        )
        return (
            blocks.hash_partition(blocks.sum_by_key(records), num_shards)
            for records in blocks.coalesce_records(counts)
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(blocks.total(blocks.decompress_batches(batches), 2)), ["word", "uses"]
        )

    partial_counts = texts.select("text").mapInArrow(count_partition, blocks.BLOCKS)
    return blocks.map_shards(
        partial_counts, num_shards, merge_counts, "word bigint, uses bigint"
    )


def _split_by_frequency(
    counts: DataFrame, min_share: float
) -> tuple[np.ndarray, DataFrame]:
    """Return the frequent word hashes by descending count, and a DataFrame of the remaining repeated words."""
    min_count = max(
        MIN_WORD_COUNT, min_share * (counts.agg(F.sum("uses")).first()[0] or 0)
    )
    frequent = (
        counts.filter(F.col("uses") >= min_count)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    rare = counts.filter(
        (F.col("uses") >= MIN_WORD_COUNT) & (F.col("uses") < min_count)
    )
    return frequent["word"].to_numpy().view(np.uint64), rare.select("word")


def _validate_min_share(min_share: float) -> None:
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")


def frequent_words(
    texts: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts], min_share: float
) -> np.ndarray:
    """Return the hashes of words that occur at least twice and account for at least ``min_share`` of all tokens.

    The result is sorted by descending count and has at most ``1 / min_share`` entries.
    """
    _validate_min_share(min_share)
    with scratch_folder(texts.sparkSession) as scratch_dir:
        return _split_by_frequency(
            store(_count_words(texts, tokenize), scratch_dir), min_share
        )[0]


@dataclass(frozen=True)
class Vocabulary:
    """Maps every repeated word, lowercased and without ASCII punctuation, to an ID below ``size``.

    The ``frequent`` hashes get the lowest word IDs and are broadcast. The ``rare`` DataFrame holds the rest.
    """

    frequent: np.ndarray
    rare: DataFrame
    size: int

    @classmethod
    def fit(cls, texts: DataFrame, min_share: float) -> Vocabulary:
        """Build the vocabulary. ``min_share`` sets the frequent/rare split and does not affect which words are kept."""
        _validate_min_share(min_share)
        with scratch_folder(texts.sparkSession) as scratch_dir:
            frequent, rare_words = _split_by_frequency(
                store(_count_words(texts, TokenizedTexts.folded), scratch_dir),
                min_share,
            )
            word_id = F.col("number") + FIRST_WORD + len(frequent)
            rare = store(
                number_rows(rare_words, F.lit(0), ["word"]).select(
                    "row.word", word_id.alias("number")
                )
            )
        size = FIRST_WORD + len(frequent) + rare.count()
        if size > 1 << 31:
            raise ValueError(
                f"{size} repeated words are too many to number with 31 bits"
            )
        return cls(frequent, rare, size)

    @property
    def first_rare(self) -> int:
        return FIRST_WORD + len(self.frequent)

    def numbered(self, texts: DataFrame, scratch_dir: str) -> DataFrame:
        """Encode ``doc_id`` and ``text`` rows as word IDs, one row per slice. Readable only while ``scratch_dir`` exists.

        Each row has ``doc_ids``, ``n_words`` and a ``block`` with one (text index, word ID) record per word.
        Rare words are deduplicated within each slice before the lookup to avoid join skew.
        """
        broadcast_index = broadcast_with_classes(
            texts.sparkSession, HashIndex(self.frequent)
        )
        first_rare = self.first_rare
        columns = ["doc_ids", "n_words", "block"]
        schema = "doc_ids array<bigint>, n_words bigint, block binary"

        def encode_frequent(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                words = TokenizedTexts.folded(batch["text"])
                hashes = words.hashes()
                word_ids = (
                    broadcast_index.value.find(hashes).astype(np.int64) + FIRST_WORD
                )
                missing = np.flatnonzero(word_ids < FIRST_WORD)
                lookup_keys, key_indices = np.unique(
                    hashes[missing].view(np.int64), return_inverse=True
                )
                word_ids[missing] = first_rare + key_indices
                doc_ids = to_list_array(batch["doc_id"], [len(batch)])
                block = blocks.compress_records(np.array([words.texts, word_ids]))
                yield pa.record_batch(
                    [
                        doc_ids,
                        [len(word_ids)],
                        [block],
                        to_list_array(lookup_keys, [len(lookup_keys)]),
                    ],
                    [*columns, "asked"],
                )

        def encode_rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                encoded_blocks = []
                for records, slice_matches in zip(
                    blocks.decompress_batches([batch]), batch["found"]
                ):
                    word_ids = records[1]
                    packed = slice_matches.values.to_numpy()
                    missing = np.flatnonzero(word_ids >= first_rare)
                    resolved_ids = np.full(len(missing), UNKNOWN)
                    resolved_ids[packed >> 32] = packed & 0xFFFFFFFF
                    word_ids[missing] = resolved_ids[word_ids[missing] - first_rare]
                    encoded_blocks.append(blocks.compress_records(records))
                yield pa.record_batch(
                    [
                        batch["doc_ids"],
                        batch["n_words"],
                        pa.array(encoded_blocks, pa.binary()),
                    ],
                    columns,
                )

        pending = texts.mapInArrow(encode_frequent, f"{schema}, asked array<bigint>")
        pending = store(
            pending.withColumn("slice", F.monotonically_increasing_id()), scratch_dir
        )
        matches = pending.select(
            "slice", F.posexplode("asked").alias("place", "word")
        ).join(self.rare, "word")
        packed_match = F.shiftleft(F.col("place").cast("long"), 32) + F.col("number")
        matches_by_slice = matches.groupBy("slice").agg(
            F.collect_list(packed_match).alias("found")
        )
        joined = pending.join(matches_by_slice, "slice", "left").select(
            *columns, F.coalesce("found", F.array()).alias("found")
        )
        return joined.mapInArrow(encode_rare, schema)
