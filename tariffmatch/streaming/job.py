"""Shared streaming components: file sources with explicit schemas and a checkpointed ``foreachBatch`` sink."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tariffmatch.runtime.workspace import resolve_output_dir
from tariffmatch.sources.csv_files import RANKING_SCHEMA
from tariffmatch.sources.feed import FEED_SCHEMA
from tariffmatch.sources.tables import require_path

FILES_PER_BATCH = 1000


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    # The file source requires a directory or a glob. Converting the path to a glob also supports single files.
    parent, separator, name = require_path(spark, path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream feed lines from Parquet files as they arrive in ``path``."""
    return _read_parquet_stream(spark, path, FEED_SCHEMA, files_per_batch)


def read_ranking_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ranking rows, each with its ``run_name``, from Parquet files as they arrive in ``path``."""
    return _read_parquet_stream(
        spark, path, f"{RANKING_SCHEMA}, run_name string", files_per_batch
    )


class StreamingJob(ABC):
    """Base class for jobs that store tables and a checkpoint in ``out_dir``. Restart with the same directory to resume."""

    def __init__(self, spark: SparkSession, out_dir: str | None) -> None:
        self.out_dir = resolve_output_dir(spark, out_dir, type(self).__name__)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame) -> None:
        """Write one micro-batch of the transformed stream. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's output table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep triggering at the interval ``every``, such as ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: self.write(batch))
            .option("checkpointLocation", f"{self.out_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No data has arrived yet, so write an empty batch to create the tables.
            self.write(
                self.transform(stream.sparkSession.createDataFrame([], stream.schema))
            )
            return self.result()
