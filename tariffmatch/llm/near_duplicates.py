"""Cluster near-duplicate documents, using Order MinHash to find candidates and banded alignment to verify them.

1. Deduplicate exact copies, keeping the one with the minimum id.
2. Bucket texts by sketch value. Buckets with the same minimum id form a candidate group (the ``circle`` column), so
   each text is shuffled to a few groups rather than to every one of its buckets.
3. Find all matches within each group in one task, emitting only a spanning tree per cluster rather than all pairs.
4. Split groups too large for one task into blocks, connected by replicating a few texts to every block. Texts left
   outside the group's largest cluster (outliers, flagged ``is_stray``) are then compared against every block, unless
   their shared shingle count rules out a match.
5. Compute the connected components of the match graph to get the clusters (the ``class_id`` column).
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmatch.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    counts_to_offsets,
    run_boundaries,
)
from tariffmatch.llm.components import connected_components
from tariffmatch.llm.joins import LookupTable
from tariffmatch.llm.numbering import unpack_rows
from tariffmatch.llm.order_minhash import Shingles, allowed_edits
from tariffmatch.llm.words import slice_batches, select_texts
from tariffmatch.runtime.sizing import (
    MIB,
    broadcast_if_small,
    shuffle_partitions,
    repartition_if_small,
)
from tariffmatch.runtime.workspace import scratch_folder, store

VISITORS = 16
# Fixed per-text overhead, added to the text's byte length when sizing tasks.
TEXT_OVERHEAD = 200


def _block_id(blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks)


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)


def _with_class_ids(rows: DataFrame, id_mappings: Iterable[LookupTable]) -> DataFrame:
    """Add ``class_id`` by applying ``id_mappings`` to ``doc_id`` in order. Each maps ids to smaller root ids."""
    rows = rows.withColumn("class_id", F.col("doc_id"))
    for mapping in id_mappings:
        rows = mapping.join(rows, "class_id", "root", how="left")
        rows = rows.withColumn("class_id", F.coalesce("root", "class_id")).drop("root")
    return rows


@dataclass(frozen=True)
class NearDuplicates:
    """Matches texts whose shingle sequences have an edit similarity of at least ``similarity``.

    Edit similarity is ``1 - edit_distance / max_length``. Case and ASCII punctuation are ignored. Each sketch keeps
    ``picks`` shingles in document order, so texts with reordered passages rarely share a bucket. With the defaults,
    the false negative rate is about 1 in 70,000 pairs for long texts exactly at the threshold, and far lower for
    more similar pairs. Each task holds about ``block_bytes`` of text; this setting does not affect the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    sketches: int = 32
    picks: int = 3
    block_bytes: int = 2 * MIB

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.sketches, self.picks, self.block_bytes) < 1
        ):
            raise ValueError(
                "similarity must be above 0 and at most 1, and the other settings positive"
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (the minimum id in its cluster) and ``is_duplicate`` for every row.

        Texts that are null or have no words form one cluster. Duplicate rows get the same result, and an id with
        several texts gets the matches of all of them. Rows with a null id are not compared: their ``class_id`` is
        null and ``is_duplicate`` is false. Long texts are aligned without truncation, extra columns are ignored,
        and empty input gives empty output.
        """
        texts = select_texts(documents).fillna({"text": ""})
        with scratch_folder(documents.sparkSession) as scratch_dir:
            sketches = store(self._sketch(repartition_if_small(texts)), scratch_dir)
            digest_groups = sketches.groupBy("digest").agg(
                F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
            )
            exact_duplicates = LookupTable(
                store(digest_groups.filter("original < last").drop("last"), scratch_dir)
            )
            rows = exact_duplicates.join(sketches, how="left").withColumn(
                "original", F.coalesce("original", "doc_id")
            )
            id_mappings = self._merges(
                texts,
                self._circles(rows.filter("doc_id = original"), scratch_dir),
                scratch_dir,
            )

            rows = _with_class_ids(
                store(
                    rows.select("doc_id", "original").toDF("copy", "doc_id"),
                    scratch_dir,
                ),
                id_mappings,
            )
            class_id = F.when(F.col("copy").isNotNull(), F.col("class_id"))
            assignments = rows.select(
                "copy", class_id, ~class_id.eqNullSafe(F.col("copy"))
            )
            return store(assignments.toDF("doc_id", "class_id", "is_duplicate"))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row with the minimum id per cluster, plus all rows with a null id, preserving all columns."""
        duplicate_ids = self.classes(documents).filter("is_duplicate").select("doc_id")
        rows = documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
        )
        canonical_rows = rows.filter(F.col("doc_id").isNotNull()).join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
        )
        deduplicated = (
            canonical_rows.withColumn("copy", row_number)
            .filter(F.col("copy") == 1)
            .drop("copy")
        )
        return unpack_rows(
            deduplicated.unionByName(rows.filter(F.col("doc_id").isNull()))
        )

    def _sketch(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        n_sketches = self.sketches
        shingles_per_sketch = self.picks

        def compute_sketches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in slice_batches(batches):
                sketches = Shingles.of(chunk["text"], shingle_words).sketch(
                    n_sketches, shingles_per_sketch
                )
                yield chunk.drop_columns("text").append_column(
                    "sketch", matrix_to_list_array(sketches)
                )

        metadata_columns = {
            "digest": F.unhex(F.sha2("text", 256)),
            "size": F.octet_length("text").cast("long") + TEXT_OVERHEAD,
        }
        schema = "doc_id bigint, digest binary, size bigint, sketch array<bigint>"
        return texts.withColumns(metadata_columns).mapInArrow(compute_sketches, schema)

    def _circles(self, sketches: DataFrame, scratch_dir: str) -> DataFrame:
        """Return one row per candidate group (``circle``) and member, with the member's ``size``."""
        entries = sketches.select("doc_id", "size", F.explode("sketch").alias("bucket"))
        buckets = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        shared_buckets = LookupTable(
            store(
                buckets.filter(F.col("first") < F.col("last")).drop("last"), scratch_dir
            )
        )
        # Each text has one bucket per sketch, which bounds the size of the collected set.
        bucket_min_ids = store(
            shared_buckets.join(entries)
            .groupBy("doc_id", "size")
            .agg(F.collect_set("first").alias("firsts")),
            scratch_dir,
        )
        group_lookup = LookupTable(
            bucket_min_ids.select(
                F.col("doc_id").alias("first"), F.array_min("firsts").alias("circle")
            )
        )
        members = group_lookup.join(
            bucket_min_ids.select("doc_id", "size", F.explode("firsts").alias("first"))
        )
        return store(members.select("circle", "doc_id", "size").distinct(), scratch_dir)

    def _blocks(self, size: Column | str = "size") -> Column:
        return F.ceil(F.sum(size) / self.block_bytes)

    def _merges(
        self, texts: DataFrame, groups: DataFrame, scratch_dir: str
    ) -> list[LookupTable]:
        """Return connected component mappings for edges within blocks, then across blocks if any group was split."""
        group_sizes = groups.groupBy("circle").agg(
            F.count("*").alias("members"), self._blocks().alias("blocks")
        )
        oversized_groups = LookupTable(
            store(group_sizes.filter(F.col("blocks") > 1), scratch_dir)
        )
        members = store(texts.join(broadcast_if_small(groups), "doc_id"), scratch_dir)
        candidates = (
            oversized_groups.join(members, how="left")
            .fillna({"blocks": 1})
            .withColumn("class_id", F.col("doc_id"))
        )
        is_replicated = (
            F.pmod(F.xxhash64("circle", "doc_id"), F.col("members")) < VISITORS
        )
        block_ids = F.when(is_replicated, _all_block_ids("blocks")).otherwise(
            F.array(_block_id("blocks"))
        )
        id_mappings = [
            connected_components(
                self._links(
                    candidates.withColumn("block", F.explode(block_ids)), "block"
                ),
                scratch_dir,
            )
        ]
        if oversized_groups.table.isEmpty():
            return id_mappings
        oversized_group_members = store(
            _with_class_ids(
                oversized_groups.join(members, how="left_semi"), id_mappings
            ),
            scratch_dir,
        )
        return [
            *id_mappings,
            connected_components(
                self._links_across_blocks(oversized_group_members, scratch_dir),
                scratch_dir,
            ),
        ]

    def _links(self, candidates: DataFrame, *block: str) -> DataFrame:
        """Merge clusters within each block of each group, and emit an edge from each to the minimum merged id."""
        shingle_words = self.shingle_words
        similarity = self.similarity

        def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for chunk in slice_batches(batches):
                shingles = Shingles.of(chunk["text"], shingle_words)
                offsets = counts_to_offsets(shingles.counts)[1:-1]
                keys = zip(*(chunk[name].to_pylist() for name in ("circle", *block)))
                shingle_arrays = np.split(shingles.plain, offsets), np.split(
                    shingles.labelled, offsets
                )
                yield from zip(keys, chunk["class_id"].to_pylist(), *shingle_arrays)

        def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def iter_edges() -> Iterator[tuple[int, int]]:
                for _, rows in itertools.groupby(
                    iter_members(batches), operator.itemgetter(0)
                ):
                    _, class_ids, plain, labelled = zip(*rows)
                    block_shingles = Shingles(
                        np.concatenate(plain),
                        np.concatenate(labelled),
                        np.array([*map(len, plain)]),
                    )
                    merged_ids = block_shingles.merge_classes(
                        np.array(class_ids), similarity
                    ).tolist()
                    yield from {
                        (old_id, new_id)
                        for old_id, new_id in zip(class_ids, merged_ids)
                        if old_id != new_id
                    }

            for edge_batch in itertools.batched(iter_edges(), 1 << 16):
                yield pa.record_batch(
                    list(np.array(edge_batch, np.int64).T), ["node", "root"]
                )

        rows = candidates.select("circle", *block, "class_id", "text")
        rows = rows.repartition(shuffle_partitions(rows.sparkSession), "circle", *block)
        return rows.sortWithinPartitions("circle", *block).mapInArrow(
            find_edges, "node bigint, root bigint"
        )

    def _links_across_blocks(
        self, group_members: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Compare each oversized group's outliers (texts outside its largest cluster) with all possible matches."""
        cluster_sizes = group_members.groupBy("circle", "class_id").count()
        largest_clusters = cluster_sizes.groupBy("circle").agg(
            F.max_by("class_id", F.struct("count", "class_id")).alias("largest")
        )
        members = (
            LookupTable(store(largest_clusters, scratch_dir))
            .join(group_members)
            .withColumn("is_stray", F.expr("class_id != largest"))
        )
        outliers = LookupTable(self._hopeful_strays(members, scratch_dir)).join(
            members.filter("is_stray"), how="left_semi"
        )
        candidates = members.filter(~F.col("is_stray")).unionByName(outliers)

        n_outlier_blocks = self._blocks(F.when(F.col("is_stray"), F.col("size"))).alias(
            "stray_blocks"
        )
        block_counts = (
            candidates.groupBy("circle")
            .agg(n_outlier_blocks, self._blocks().alias("host_blocks"))
            .dropna()
        )
        candidates = store(
            LookupTable(store(block_counts, scratch_dir)).join(candidates), scratch_dir
        )
        outliers = candidates.filter("is_stray").withColumn(
            "stray_block", _block_id("stray_blocks")
        )
        candidates = candidates.withColumn("host_block", _block_id("host_blocks"))
        outliers = outliers.withColumn(
            "host_block", F.explode(_all_block_ids("host_blocks"))
        )
        candidates = candidates.withColumn(
            "stray_block", F.explode(_all_block_ids("stray_blocks"))
        )
        is_included_as_outlier = F.col("is_stray") & (
            F.col("stray_block") == _block_id("stray_blocks")
        )
        return self._links(
            outliers.unionByName(candidates.filter(~is_included_as_outlier)),
            "stray_block",
            "host_block",
        )

    def _hopeful_strays(self, members: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the ids of outliers that share enough shingles with other clusters for a match to be possible."""
        shingle_words = self.shingle_words
        similarity = self.similarity

        def compute_class_id_ranges(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in slice_batches(batches):
                shingles = Shingles.of(chunk["text"], shingle_words)
                order = np.argsort(shingles.labelled)
                hashes = shingles.labelled[order]
                class_ids = np.repeat(chunk["class_id"], shingles.counts)[order]
                run_starts = run_boundaries(hashes)[:-1]
                min_ids = np.minimum.reduceat(class_ids, run_starts)
                max_ids = np.maximum.reduceat(class_ids, run_starts)
                yield pa.record_batch(
                    {
                        "shingle": hashes[run_starts].view(np.int64),
                        "lowest": min_ids,
                        "highest": max_ids,
                    }
                )

        def compute_required_overlap(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in slice_batches(batches):
                _, labelled, counts = Shingles.of(chunk["text"], shingle_words)
                min_overlap = counts - allowed_edits(counts, similarity)
                shingles = to_list_array(labelled.view(np.int64), counts)
                yield chunk.drop_columns("text").append_column(
                    "needed", pa.array(min_overlap)
                ).append_column("shingles", shingles)

        sorted_members = members.select("class_id", "text").sortWithinPartitions(
            "class_id"
        )
        class_id_ranges = sorted_members.mapInArrow(
            compute_class_id_ranges, "shingle bigint, lowest bigint, highest bigint"
        )
        shared_shingles = (
            class_id_ranges.groupBy("shingle")
            .agg((F.min("lowest") < F.max("highest")).alias("common"))
            .filter("common")
        )
        outliers = members.filter("is_stray").select("circle", "doc_id", "text")
        outlier_shingles = outliers.mapInArrow(
            compute_required_overlap,
            "circle bigint, doc_id bigint, needed bigint, shingles array<bigint>",
        )
        key_columns = ["circle", "doc_id", "needed"]
        outlier_shingles = outlier_shingles.select(
            *key_columns, F.explode("shingles").alias("shingle")
        )
        overlap_counts = (
            LookupTable(store(shared_shingles.select("shingle"), scratch_dir))
            .join(outlier_shingles)
            .groupBy(*key_columns)
            .count()
        )
        return store(
            overlap_counts.filter(F.col("count") >= F.col("needed")).select("doc_id"),
            scratch_dir,
        )
