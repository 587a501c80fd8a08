"""Streaming jobs that read from directories of incoming Parquet files.

Each call processes the files added since the last call with the same ``out_dir`` and returns the output table.
``source`` is the directory to monitor; it defaults to the job's input table in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffmatch.operators.embedding import Encoder
from tariffmatch.operators.search.index import Index
from tariffmatch.plans import inputs, ranking
from tariffmatch.sources.tables import read_table
from tariffmatch.streaming import (
    FeedAudit,
    FeedRanking,
    LiveMetrics,
    read_feed_stream,
    read_ranking_stream,
)
from tariffmatch.streaming.job import FILES_PER_BATCH


def stream_rank_declarations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Rank declarations as they arrive in the feed and maintain the current top 10 for each."""
    feed = read_feed_stream(
        spark, source or f"{data_dir}/declaration_feed.parquet", files_per_batch
    )
    ranker = ranking.hybrid(inputs.resolve_encoder(spark, data_dir, encoder))
    return FeedRanking(
        Index(read_table(spark, data_dir, "regulations")), ranker, out_dir
    ).catch_up(feed)


def stream_feed_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily counts of feed lines that are blank, malformed, missing an ID, missing text or rankable."""
    feed = read_feed_stream(
        spark, source or f"{data_dir}/declaration_feed.parquet", files_per_batch
    )
    return FeedAudit(spark, out_dir).catch_up(feed)


def stream_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each run's dev metrics as its ranking rows arrive."""
    rankings = read_ranking_stream(
        spark, source or f"{data_dir}/run_rankings.parquet", files_per_batch
    )
    return LiveMetrics(
        inputs.read_label_slice(spark, data_dir, "dev"), out_dir
    ).catch_up(rankings)
