"""Substring deduplication across documents, using prefix-partitioned suffix trees.

1. Fingerprint the sampled suffixes of all texts in one pass. A fingerprint unique to one document cannot start a
   repeat. Exact duplicates of an earlier text are removed whole and hold no first occurrence, so they skip the search.
2. Partition the remaining fingerprints by prefix, extending each prefix until its suffixes fit in memory, and assign
   the prefixes to groups (Mansour et al., 2011). A hot passage that no prefix can split is salted across groups.
3. Build each group's subtree from the actual words in one task, and read the repeats from its deep nodes.
4. For salted passages, compare the first occurrences from each salt bucket by digest.
5. Join the repeated spans back to their documents and remove the words they cover.

The texts are shuffled once, by id; Spark reuses that exchange for both suffix extraction and span removal.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffmatch.llm.arrays import HashIndex, to_list_array, counts_to_offsets, mix64
from tariffmatch.llm.joins import LookupTable
from tariffmatch.llm.numbering import unpack_rows
from tariffmatch.llm.suffix_trees import (
    ANCHOR_WORDS,
    Suffixes,
    repeated_windows,
    window_digests,
)
from tariffmatch.llm.words import (
    TokenizedTexts,
    split_bytes,
    slice_batches,
    select_texts,
)
from tariffmatch.runtime.sizing import (
    broadcast_if_small,
    shuffle_partitions,
    repartition_if_small,
)
from tariffmatch.runtime.workspace import scratch_folder, store

PREFIX_WORDS = (1, 2, 4, ANCHOR_WORDS)
# Maximum fraction of a group that one prefix may fill, so that hash-assigned groups stay roughly balanced.
PREFIX_SHARE = 0.25
SPELLED = (
    "doc_id bigint, version int, digest binary, n_words int, spellings array<bigint>"
)
SUFFIXES = "part int, is_share boolean, doc_id bigint, version int, starts array<int>, lead int, context binary"
FINDINGS = (
    "doc_id bigint, version int, starts array<int>, first int, end int, digest binary"
)
OUTCOME = "text string, n_words bigint, n_removed bigint, removed array<struct<first:int,end:int>>"


def _anchor_fingerprints(texts: DataFrame, window: int) -> DataFrame:
    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            suffixes = Suffixes.of(batch["text"], window)
            hashes = to_list_array(
                suffixes.spelling, np.bincount(suffixes.text, minlength=len(batch))
            )
            keys = {name: batch[name] for name in ("doc_id", "version", "digest")}
            yield pa.record_batch(
                {
                    **keys,
                    "n_words": suffixes.words.counts.astype(np.int32),
                    "spellings": hashes,
                }
            )

    valid_texts = repartition_if_small(
        texts.select("doc_id", "version", "text").dropna(subset=["doc_id", "text"])
    )
    hashed = valid_texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        compute_fingerprints, SPELLED
    )
    return hashed.filter(F.col("n_words") >= window)


def _split_exact_duplicates(
    fingerprints: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with the smallest id for each text, and a full-text word span for each exact duplicate."""
    id_ranges = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    duplicate_digests = LookupTable(
        store(id_ranges.filter("earliest < latest").drop("latest"), scratch_dir)
    )
    joined = duplicate_digests.join(fingerprints, how="left")
    is_dup = F.col("doc_id") > F.coalesce("earliest", "doc_id")
    dup_spans = joined.filter(is_dup).select(
        "doc_id", "version", F.lit(0).alias("first"), F.col("n_words").alias("end")
    )
    return joined.filter(~is_dup), store(dup_spans)


def _prefix_hash(words: int) -> Column:
    return F.xxhash64(
        F.lit(words), F.shiftrightunsigned("spelling", 8 * (ANCHOR_WORDS - words))
    )


def _partition_by_prefix(
    counts: DataFrame, capacity: int, scratch_dir: str
) -> DataFrame:
    """Assign each fingerprint its shortest ``prefix`` with at most ``capacity`` suffixes.

    Fingerprints that still exceed ``capacity`` are split into ``shares`` salt buckets.
    """
    prefixes = counts.select(
        F.explode(F.array(*map(_prefix_hash, PREFIX_WORDS[:-1]))).alias("crowded"),
        "suffixes",
    )
    sizes = prefixes.groupBy("crowded").agg(F.sum("suffixes").alias("suffixes"))
    hot_prefixes = broadcast_if_small(
        store(sizes.filter(F.col("suffixes") > capacity).select("crowded"), scratch_dir)
    )
    assigned = counts.withColumn("prefix", _prefix_hash(PREFIX_WORDS[0]))
    for n_words in PREFIX_WORDS[1:]:
        next_prefix = F.when(F.col("crowded").isNull(), F.col("prefix")).otherwise(
            _prefix_hash(n_words)
        )
        assigned = assigned.join(
            hot_prefixes, F.col("prefix") == F.col("crowded"), "left"
        )
        assigned = assigned.withColumn("prefix", next_prefix).drop("crowded")
    return assigned.withColumn(
        "shares", F.ceil(F.col("suffixes") / capacity).cast("int")
    )


def _assign_suffix_groups(
    fingerprints: DataFrame, group_suffixes: int, scratch_dir: str
) -> tuple[DataFrame, int]:
    """Return each document's group assignments for its shared fingerprints, and the number of groups."""
    exploded = fingerprints.select("doc_id", F.explode("spellings").alias("spelling"))
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    counts = exploded.groupBy("spelling").agg(F.count("*").alias("suffixes"), is_shared)
    shared_counts = store(
        counts.filter("is_shared").select("spelling", "suffixes"), scratch_dir
    )
    n_suffixes = shared_counts.agg(F.sum("suffixes")).first()[0] or 0
    n_groups = max(
        shuffle_partitions(fingerprints.sparkSession),
        math.ceil(n_suffixes / group_suffixes),
    )
    assigned = _partition_by_prefix(
        shared_counts, math.ceil(group_suffixes * PREFIX_SHARE), scratch_dir
    )
    assigned = assigned.select(
        "spelling",
        F.pmod("prefix", F.lit(n_groups)).cast("int").alias("part"),
        "shares",
    )
    routes = F.collect_set(F.struct("spelling", "part", "shares")).alias("routes")
    return (
        store(exploded.join(assigned, "spelling").groupBy("doc_id").agg(routes)),
        n_groups,
    )


def _emit_suffixes(routed_texts: DataFrame, window: int, groups: int) -> DataFrame:
    def route_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            batch = batch.filter(batch["routes"].is_valid())
            suffixes = Suffixes.of(batch["text"], window)
            fingerprints, group_ids, n_salts = (
                field.to_numpy() for field in batch["routes"].flatten().flatten()
            )
            route_idx = HashIndex(mix64(fingerprints.view(np.uint64))).find(
                mix64(suffixes.spelling.view(np.uint64))
            )
            matched = np.flatnonzero(route_idx >= 0)
            route_idx = route_idx[matched]
            text_idx = suffixes.text[matched]
            doc_ids = batch["doc_id"].to_numpy()[text_idx]
            offsets = suffixes.first_word[matched] - suffixes.words.bounds[text_idx]
            salt = (
                mix64(mix64(doc_ids.view(np.uint64)) + offsets.view(np.uint64)).view(
                    np.int64
                )
                % n_salts[route_idx]
            )
            yield pa.record_batch(
                {
                    "part": ((group_ids[route_idx] + salt) % groups).astype(np.int32),
                    "is_share": n_salts[route_idx] > 1,
                    "doc_id": doc_ids,
                    "version": batch["version"].take(text_idx),
                    "starts": suffixes.starts.take(matched),
                    "lead": suffixes.lead[matched],
                    "context": suffixes.contexts(matched),
                }
            )

    return routed_texts.mapInArrow(route_suffixes, SUFFIXES)


def _find_repeats(suffixes: DataFrame, window: int) -> DataFrame:
    """Return the repeated word spans, unordered and possibly overlapping."""

    def search_group(group: pa.Table) -> pa.Table:
        contexts = TokenizedTexts.split(group["context"].combine_chunks())
        is_repeated = repeated_windows(
            contexts, group["lead"].to_numpy(), group["doc_id"].to_numpy(), window
        )
        rows, edges = np.nonzero(np.diff(is_repeated, prepend=False, append=False))
        rows, first, last = rows[0::2], edges[0::2], edges[1::2] - 1
        digests = pa.nulls(len(rows), pa.binary())

        if pc.any(group["is_share"]).as_py():
            in_bounds = (
                np.arange(is_repeated.shape[1]) <= (contexts.counts - window)[:, None]
            )
            unresolved_rows, offsets = np.nonzero(
                in_bounds & ~is_repeated & group["is_share"].to_numpy()[:, None]
            )
            digests = pa.concat_arrays(
                [digests, window_digests(contexts, unresolved_rows, offsets, window)]
            )
            rows, first, last = (
                np.append(rows, unresolved_rows),
                np.append(first, offsets),
                np.append(last, offsets),
            )
        passthrough_cols = {
            name: group[name].take(rows) for name in ("doc_id", "version", "starts")
        }
        span_cols = {
            "first": first.astype(np.int32),
            "end": (last + window).astype(np.int32),
        }
        return pa.table({**passthrough_cols, **span_cols, "digest": digests})

    partitioned = suffixes.repartitionById(
        shuffle_partitions(suffixes.sparkSession), F.col("part")
    )
    candidates = partitioned.groupBy("part").applyInArrow(search_group, FINDINGS)
    is_confirmed = F.col("digest").isNull()
    min_doc_id = F.min("doc_id").over(
        Window.partitionBy("digest", F.when(is_confirmed, F.col("doc_id")))
    )
    repeats = candidates.withColumn("earliest", min_doc_id).filter(
        is_confirmed | (F.col("doc_id") > F.col("earliest"))
    )
    span_cols = (
        (F.col("start") + F.col(name)).alias(name) for name in ("first", "end")
    )
    return repeats.withColumn("start", F.explode("starts")).select(
        "doc_id", "version", *span_cols
    )


def _merge_spans(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their text indices, start words and end words, in order."""
    text_idx = pc.list_parent_indices(part["spans"]).to_numpy()
    version, start, end = (
        field.to_numpy() for field in part["spans"].flatten().flatten()
    )
    same_version = version == part["version"].to_numpy()[text_idx]
    starts = np.sort((text_idx << 32 | start)[same_version])
    ends = np.sort((text_idx << 32 | end)[same_version])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _remove_spans(part: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.split(part["text"])
    text_idx, start, end = _merge_spans(part)
    text_ends = words.offsets[1:] - 1
    byte_starts = words.starts[words.bounds[text_idx] + start]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[words.bounds[text_idx] + end],
        text_ends[text_idx],
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep[text_ends] = False
    sizes = (
        np.diff(words.offsets)
        - 1
        - np.bincount(text_idx, byte_ends - byte_starts, len(part)).astype(np.int64)
    )
    deduped = split_bytes(
        np.frombuffer(words.data, np.uint8)[keep].tobytes(), counts_to_offsets(sizes)
    ).cast(pa.string())
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), end.astype(np.int32)], ["first", "end"]
    )
    return pa.record_batch(
        {
            "text": pc.if_else(part["text"].is_valid(), deduped, None),
            "n_words": words.counts,
            "n_removed": np.bincount(text_idx, end - start, len(part)).astype(np.int64),
            "removed": to_list_array(spans, np.bincount(text_idx, minlength=len(part))),
            "row": part["row"],
        }
    )


def remove_repeats(
    documents: DataFrame, window: int = 50, group_suffixes: int = 10_000
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the input, so
    the first document keeps a passage even if it contains it more than once. ``group_suffixes`` is the approximate
    number of suffixes per subtree and does not affect the result.

    Returns every row with its other columns, the remaining ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed`` (word spans ``[first, end)``); input columns with those names are overwritten. Each span is removed
    with its trailing whitespace, and the rest of the text is unchanged. A null text stays null and has no words.
    Rows with a null id are excluded from matching, and rows with the same id are not deduplicated against each other.
    Texts are searched in full regardless of length, and empty input produces empty output.
    """
    if window < 1 or group_suffixes < 1:
        raise ValueError("window and group_suffixes must be positive")
    passthrough_cols = F.struct("*").dropFields("text").alias("row")
    texts = select_texts(documents, F.hash("text").alias("version"), passthrough_cols)
    with scratch_folder(documents.sparkSession) as scratch_dir:
        originals, dup_spans = _split_exact_duplicates(
            store(_anchor_fingerprints(texts, window), scratch_dir), scratch_dir
        )
        routes, n_groups = _assign_suffix_groups(originals, group_suffixes, scratch_dir)
    repeats = _find_repeats(
        _emit_suffixes(texts.join(routes, "doc_id", "left"), window, n_groups), window
    )
    spans_agg = F.collect_set(F.struct("version", "first", "end")).alias("spans")
    spans = repeats.unionByName(dup_spans).groupBy("doc_id").agg(spans_agg)

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, slice_batches(batches))

    schema = StructType.fromDDL(OUTCOME)
    result = texts.join(spans, "doc_id", "left").mapInArrow(
        deduplicate, StructType([*schema, texts.schema["row"]])
    )
    return unpack_rows(result, **{name: F.col(name) for name in schema.names})
