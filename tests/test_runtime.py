"""Tests for skew handling, size limits and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tariffmatch.runtime import bloom, sizing, skew, workspace
from tariffmatch.runtime.session import run_concurrently
from tests.support import LARGE_SCALE_CONF, physical_plan, rows


@pytest.fixture
def skewed(spark, settings):
    """Return a skewed DataFrame where half of the rows share one key and a sixth have a null key."""
    settings(
        LARGE_SCALE_CONF
        | {sizing.GROUP_ROWS.setting: 500, "spark.sql.shuffle.partitions": 16}
    )
    key = F.when(F.col("id") % 2 == 0, -1).when(F.col("id") % 3 != 0, F.col("id") % 401)
    ids_df = spark.range(12_000, numPartitions=8)
    return workspace.store(
        ids_df.select(key.alias("key"), F.xxhash64("id").alias("value"))
    )


def max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_apply_per_group_matches_window_results_without_partition_skew(skewed):
    def transform(df, group_ops):
        ranked_df = group_ops.number(
            group_ops.annotate(df, size=F.count("*")), "place", [F.desc("value")]
        )
        return group_ops.running_total(
            ranked_df, "total", F.col("value") % 5, [F.asc("value")]
        )

    result_df = workspace.materialize(skew.apply_per_group(skewed, ["key"], transform))
    assert rows(result_df) == rows(transform(skewed, skew.WindowOps(("key",))))
    assert max_partition_rows(result_df) < 3000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_regular_join_without_partition_skew(spark, skewed, how):
    lookup_df = spark.range(-1, 200).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = workspace.materialize(skew.join_lookup(skewed, lookup_df, ["key"], how))
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))
    assert max_partition_rows(joined_df) < 3000


def test_join_skewed_falls_back_to_salting_above_broadcast_limit(
    spark, skewed, settings
):
    lookup_df = spark.range(-1, 1).select(
        F.col("id").alias("key"), F.lit("я" * 5000).alias("text")
    )
    for limit, is_salted in (100_000, False), (1000, True):
        settings({sizing.BROADCAST_BYTES.setting: limit})
        joined_df = skew.join_skewed(skewed, lookup_df, ["key"])
        assert ("_salt" in physical_plan(joined_df)) == is_salted
        assert joined_df.count() == skewed.filter("key in (-1, 0)").count()


def test_find_hot_keys_does_not_truncate_results(spark, settings):
    settings({sizing.GROUP_ROWS.setting: 1})
    keys_df = spark.range(240_000).select((F.col("id") % 120_000).alias("key"))
    assert skew.find_hot_keys(keys_df, ["key"]).table.count() == 120_000


def test_scratch_folder_cleanup_preserves_other_tables(spark):
    retained_df = workspace.store(spark.range(2))
    with workspace.scratch_folder(spark) as scratch_dir:
        assert workspace.store(spark.range(3), scratch_dir).count() == 3
    assert not workspace.exists(spark, scratch_dir) and retained_df.count() == 2


def test_lookup_is_broadcast_only_within_size_limit(spark, settings):
    facts_df = spark.range(10)
    lookup_df = spark.range(100).withColumn("text", F.lit("я" * 50))
    size = sizing.measure(lookup_df)
    assert size.rows == 100 and size.bytes > 100 * 100
    for limit, is_broadcast in (size.bytes, True), (size.bytes - 1, False):
        settings(
            {
                sizing.BROADCAST_BYTES.setting: limit,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )
        assert (
            "BroadcastExchange"
            in physical_plan(skew.join_lookup(facts_df, lookup_df, ["id"]))
        ) == is_broadcast


def test_first_rows_applies_group_limit_before_shuffle(skewed):
    assert "3, Partial" in physical_plan(
        skew.first_rows(skewed, ["key"], ["value"], 3, "place")
    )
    large_limit_df = skew.first_rows(skewed, ["key"], ["value"], 1200, "place").filter(
        "key = -1"
    )
    assert (
        rows(large_limit_df, "value") == rows(skewed.filter("key = -1"), "value")[:1200]
    )


@pytest.mark.parametrize(
    ("limit", "most_strangers"), [(1 << 20, 400), (20_000, 8000), (1, 36_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, settings, limit, most_strangers
):
    settings({sizing.BROADCAST_BYTES.setting: limit})
    members_df = spark.range(4000).select(F.col("id").cast("int"))
    flagged_df = bloom.flag_possible_matches(
        spark.range(40_000), members_df, ["id"], "passes"
    )
    assert (
        flagged_df.count() == 40_000
        and flagged_df.filter("passes and id < 4000").count() == 4000
    )
    assert flagged_df.filter("passes and id >= 4000").count() <= most_strangers


def test_distinct_names_raises_instead_of_truncating(spark, settings):
    settings({sizing.NAME_COUNT.setting: 3})
    assert sizing.distinct_names(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3 values"):
        sizing.distinct_names(spark.range(4), "id")


def test_store_writes_to_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in workspace.store(spark.range(1)).inputFiles()[0]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(fake_spark)


def test_run_concurrently_preserves_order_and_raises_first_error(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(KeyError):
        run_concurrently(spark, [lambda: {}[spark.range(1).count()], lambda: 1 / 0])
