"""Tests for jump consistent hashing and shard assignment, using the published algorithm as a reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tariffmatch.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpora import documents, make_edge_case_records, table
from tests.support import LARGE_SCALE_CONF, physical_plan, rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(shard_slots):
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 16, 1000, 2**31 - 1)
    keys = sorted(
        [
            0,
            1,
            -1,
            2**63 - 1,
            -(2**63),
            2**32 - 1,
            *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
        ]
    )
    df = table(spark, zip(keys), key=pa.int64()).select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    assert rows(df) == [
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    ]


def test_adding_shard_moves_proportional_share_to_new_shard_only(
    spark, settings, tmp_path
):
    docs_df = documents(
        spark, [(n, "kari") for n in range(3400)] + make_edge_case_records(5000)
    )
    sharded_df = assign_shards(docs_df.withColumn("shard", F.lit("old")), 16)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot", "grown_shard"]
    assert not any(
        node in physical_plan(sharded_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    assignments = rows(sharded_df, "shard", "slot", "grown_shard", "doc_id")
    assert_contiguous_slots([row[:2] for row in assignments])
    move_targets = [
        new_shard for shard, _, new_shard, _ in assignments if new_shard != shard
    ]
    assert set(move_targets) == {16} and 150 < len(move_targets) < 250

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=1000)
    assert (
        rows(
            spark.read.parquet(str(tmp_path / "shards")),
            "shard",
            "slot",
            "grown_shard",
            "doc_id",
        )
        == assignments
    )
    settings(LARGE_SCALE_CONF)
    assert (
        rows(
            assign_shards(docs_df.repartition(5), 16),
            "shard",
            "slot",
            "grown_shard",
            "doc_id",
        )
        == assignments
    )


def test_hot_key_maps_to_one_shard_across_multiple_partitions(spark, settings):
    settings(LARGE_SCALE_CONF)
    sharded_df = assign_shards(
        documents(spark, [(n, "same") for n in range(900)]), 4, key="text"
    )
    assignments = rows(sharded_df, "shard", "slot", F.spark_partition_id())
    assert_contiguous_slots([row[:2] for row in assignments])
    assert (
        len({row[0] for row in assignments}) == 1 < len({row[2] for row in assignments})
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert rows(assign_shards(documents(spark, []), 3)) == []
    with pytest.raises(ValueError, match="shards must be"):
        jump_hash(F.lit(1), 0)
