"""Structured Streaming jobs that incrementally update stored tables.

Each job is a class whose ``start`` takes a streaming DataFrame from any source. Micro-batches are written with
idempotent upserts, so resuming from a checkpoint neither loses nor duplicates rows. Late data is never dropped.
"""

from tariffmatch.streaming.feed_audit import FeedAudit
from tariffmatch.streaming.feed_ranking import FeedRanking
from tariffmatch.streaming.job import read_feed_stream, read_ranking_stream
from tariffmatch.streaming.live_metrics import LiveMetrics

__all__ = [
    "FeedAudit",
    "FeedRanking",
    "LiveMetrics",
    "read_feed_stream",
    "read_ranking_stream",
]
