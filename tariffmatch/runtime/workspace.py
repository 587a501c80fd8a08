"""Manage checkpoints and default outputs in the directory shared by all executors."""

from __future__ import annotations

import contextlib
import functools
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_release_lock = threading.Lock()


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="tariffmatch-", ignore_cleanup_errors=True
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is used until the process exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = _get_process_temp_dir().name
        fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_dir)
        if not (sc.getCheckpointDir() or "").startswith(
            fs.makeQualified(hadoop_path).toString()
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a new Parquet table under ``base_dir`` (default: the checkpoint directory).

    Prefer this to :func:`materialize` for results far larger than their input, such as rankings: downstream steps
    benefit from column pruning, and Catalyst plans joins using the table's actual size instead of the input's.
    """
    spark = frame.sparkSession
    path = f"{base_dir or get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_partitions(
    frame: DataFrame, partition_id: Column, num_partitions: int
) -> list[DataFrame]:
    """Split ``frame`` into independently readable tables by ``partition_id``, a value in ``[0, num_partitions)``."""
    if num_partitions == 1:
        return [frame]
    spark = frame.sparkSession
    with_partition_id = frame.withColumn("part_number", partition_id)
    path = resolve_output_dir(spark, None, "table")
    with_partition_id.write.partitionBy("part_number").parquet(path)
    stored = spark.read.schema(with_partition_id.schema).parquet(path)
    return [
        stored.filter(stored["part_number"] == i).drop("part_number")
        for i in range(num_partitions)
    ]


def store_and_release(frame: DataFrame) -> DataFrame:
    """Like :func:`store`, but clean up shuffle files immediately instead of at the next garbage collection."""
    conf = frame.sparkSession.conf
    with _release_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, True)
        try:
            return store(frame)
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextlib.contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextlib.contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory for intermediate tables and delete it on exit."""
    scratch_dir = resolve_output_dir(spark, None, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any file system that Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
