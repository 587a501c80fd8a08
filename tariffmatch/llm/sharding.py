"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A key seeds a generator that says to which shard it would jump next as shards are appended. No table is kept, and
going from ``n`` to ``n + 1`` shards moves about one row in ``n + 1``, each of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.numbering import number_rows, unpack_rows

# The multiplier of the published 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
LOW_32_MASK = (1 << 32) - 1
# A key jumps about ln(shards) times. Even among 2**31 shards, more than this has a chance below 1e-30.
MAX_JUMPS = 100


def _next_lcg_state(state: Column) -> Column:
    """``state * MULTIPLIER + 1`` modulo 2**64, from products of halves that cannot overflow in ANSI mode."""
    factor_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    factor_low = LCG_MULTIPLIER - (factor_high << 32)
    high = F.shiftright(state, 32)
    low = state.bitwiseAND(LOW_32_MASK)
    lower = low * factor_low + 1
    upper = high * factor_low + low * factor_high + F.shiftright(lower, 32)
    return F.shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(LOW_32_MASK))


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a 64-bit ``key``. A null key counts as 0."""
    if not 1 <= shards < 1 << 31:
        raise ValueError("shards must be between 1 and 2**31 - 1")

    def landed(state: Column, shard: Column) -> Column:
        stride = F.lit(float(1 << 31)) / (F.shiftrightunsigned(state, 33) + 1)
        target = ((shard + 1) * stride).cast("long")
        return F.struct(
            _next_lcg_state(state).alias("state"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(at: Column, _: Column) -> Column:
        return F.when(
            at["target"] < shards, landed(at["state"], at["target"])
        ).otherwise(at)

    def finish(at: Column) -> Column:
        return F.when(at["target"] >= shards, at["shard"].cast("int")).otherwise(
            F.raise_error("too many jumps")
        )

    start = landed(
        _next_lcg_state(F.coalesce(key.cast("long"), F.lit(0))), F.lit(0).cast("long")
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(shards, MAX_JUMPS)), start, jump, finish
    )


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (the shard if there were one more).

    The ``key`` may be of any type, and it alone decides the shard; null is a key like any other. Slots follow a
    hash of ``row_id``, so even a key that holds most rows is numbered by many tasks. Repeated rows each get a
    slot, an empty table stays empty, and input columns of the three names are replaced.
    """
    numbered = number_rows(
        rows, jump_hash(F.xxhash64(key), shards), list(dict.fromkeys([row_id, key]))
    )
    grown = jump_hash(F.xxhash64(F.col("row")[key]), shards + 1)
    return unpack_rows(
        numbered, shard=F.col("group"), slot=F.col("number"), grown_shard=grown
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of :func:`assign_shards` to a new folder, with one subfolder of Parquet files per shard."""
    stretch = F.floor(F.col("slot") / rows_per_file)
    ordered = assigned.repartition("shard", stretch).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
