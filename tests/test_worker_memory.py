"""Tests for Python worker memory usage while a table is processed in batches. All data is synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from tariffmatch.operators.search import tiles
from tariffmatch.operators.search.vectors import DENSE_VECTOR, Channel, VectorTable
from tariffmatch.runtime.sizing import MIB, TASK_BYTES

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_streamed_corpus_keeps_one_copy_of_one_wide_tile_in_memory(
    spark, settings, monkeypatch
):
    settings({TASK_BYTES.setting: 100 * MIB})
    monkeypatch.setattr(tiles, "WIDE_TILE_CELLS", MIB)
    channels = dict.fromkeys(
        "ab", Channel.of_column(F.array(F.col("id") / 7), DENSE_VECTOR)
    )
    queries, corpus = (
        VectorTable(spark.range(count, numPartitions=1), channels)
        for count in (200, 20_000)
    )

    def measure_peak_memory(tile):
        tracemalloc.start()
        peak_bytes = tracemalloc.get_traced_memory()[1]
        if (tile.queries["id"][-1].as_py(), tile.doc_ids[-1].as_py()) == (199, 19_999):
            tracemalloc.stop()
        return pa.record_batch({"peak": [peak_bytes], "pairs": [tile.scores[0].size]})

    stats = tiles.score_with_broadcast_queries(
        tiles.held(queries), corpus, measure_peak_memory, "peak bigint, pairs bigint"
    )
    peak_bytes, pair_count = stats.agg(F.max("peak"), F.sum("pairs")).first()
    assert pair_count == 200 * 20_000 and peak_bytes < 2 * len(channels) * 8 * MIB


def test_wide_rows_are_sent_to_worker_in_small_arrow_batches(spark, settings):
    settings({ARROW_BATCH_BYTES_KEY: 64 * MIB})
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    channel = Channel.of_column(F.array_repeat(F.col("id") / 7, 1024), DENSE_VECTOR)
    table = VectorTable(spark.range(3000, numPartitions=1), {"vector": channel})

    def measure_sizes(blocks):
        return (
            pa.record_batch({"size": [block.matrices["vector"].nbytes]})
            for block in blocks
        )

    max_bytes, total_bytes = (
        table.map_blocks(measure_sizes, "size bigint")
        .agg(F.max("size"), F.sum("size"))
        .first()
    )
    assert total_bytes == 3000 * 1024 * 8 and max_bytes < 5 * MIB
