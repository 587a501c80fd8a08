"""Daily data quality counts for the incoming feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.functions.text import is_blank, join_fields
from tariffmatch.schema import DECLARATION_TEXT_COLUMNS
from tariffmatch.sources.feed import REJECTION_REASONS, parse_lines
from tariffmatch.sources.keyed_table import KeyedTable
from tariffmatch.streaming.job import StreamingJob

LINE_KINDS = (*REJECTION_REASONS, "no_text", "rankable")


class FeedAudit(StreamingJob):
    """Counts distinct lines per day by data quality category. Lines without a timestamp are grouped separately.

    Duplicates can arrive arbitrarily late, so there is no watermark and the deduplication state holds every
    ``line_id`` (but no other column). The recommended session settings keep that state off-heap in RocksDB.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.days = KeyedTable(spark, f"{self.out_dir}/daily_counts", ["day_key"])

    def transform(self, stream: DataFrame) -> DataFrame:
        text_status = F.when(
            is_blank(join_fields(DECLARATION_TEXT_COLUMNS)), "no_text"
        ).otherwise("rankable")
        return (
            parse_lines(stream)
            .select(
                "line_id",
                F.to_date("sent_at").alias("sent_day"),
                F.coalesce("fault", text_status).alias("kind"),
            )
            .dropDuplicates(["line_id"])
            .groupBy("sent_day")
            .agg(
                F.count("*").alias("n_lines"),
                *(
                    F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
                    for kind in LINE_KINDS
                ),
            )
        )

    def write(self, batch: DataFrame) -> None:
        self.days.upsert(
            batch.withColumn(
                "day_key",
                F.coalesce(F.col("sent_day").cast("string"), F.lit("unknown")),
            )
        )

    def result(self) -> DataFrame:
        return self.days.read().drop("day_key")
