"""Upserts into plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffmatch.runtime.sizing import estimated_bytes
from tariffmatch.runtime.workspace import list_child_names, exists

# Compact only when the changes reach this fraction of the base snapshot's size. This bounds write amplification
# to a constant factor regardless of table size.
COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of numbered Parquet commits: a ``full`` snapshot followed by ``changes``.

    An upsert writes only the incoming rows, which replace all existing rows with the same ``keys``. With ``version``
    columns, a lower version never replaces a higher one, regardless of arrival order. A commit becomes visible once
    its ``_SUCCESS`` marker exists, and upserts are idempotent, so an interrupted job can safely be rerun.

    Concurrent writers are not supported. Files are never deleted; commits before the latest full snapshot are no
    longer read and may be expired by the directory's owner.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    commits_between_rewrites: int = 32

    def exists(self) -> bool:
        return any(self._newest_first())

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``. Keys must be non-null, and all rows with the same key must have the same version."""
        if (
            self._commit(df, "changes" if self.exists() else "full")
            % self.commits_between_rewrites
            == 0
        ):
            base, changes = self._scans()
            if changes is not None and estimated_bytes(
                changes
            ) >= COMPACTION_THRESHOLD * estimated_bytes(base):
                self._commit(self.read(), "full")

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later upserts do not affect the returned DataFrame."""
        base, changes = self._scans()
        if changes is None:
            return base
        keys = list(self.keys)
        commit_id = F.regexp_extract("_metadata.file_path", r"(\d+)-changes/[^/]*$", 1)
        matched = base.join(changes, keys, "left_semi").withColumn("_commit", F.lit(""))
        candidates = matched.unionByName(changes.withColumn("_commit", commit_id))
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc_nulls_last, [*self.version, "_commit"])
        )
        latest = candidates.withColumn("_place", F.rank().over(window)).filter(
            "_place = 1"
        )
        return latest.select(*base.columns).unionByName(
            base.join(changes, keys, "left_anti")
        )

    def _scans(self) -> tuple[DataFrame, DataFrame | None]:
        change_paths = []
        for path in self._newest_first():
            if path.endswith("full"):
                base = self.spark.read.parquet(path)
                return base, (
                    self.spark.read.schema(base.schema).parquet(*change_paths)
                    if change_paths
                    else None
                )
            change_paths.append(path)
        raise FileNotFoundError(f"no table has been stored at {self.path}")

    def _names(self) -> list[str]:
        return [
            name
            for name in list_child_names(self.spark, self.path)
            if re.fullmatch(r"\d+-(full|changes)", name)
        ]

    def _newest_first(self) -> Iterator[str]:
        """Return the paths of completed commits, newest first."""
        paths = (f"{self.path}/{name}" for name in reversed(self._names()))
        return (path for path in paths if exists(self.spark, f"{path}/_SUCCESS"))

    def _commit(self, df: DataFrame, commit_type: str) -> int:
        commit_id = (
            max((int(name.split("-")[0]) for name in self._names()), default=0) + 1
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{commit_id:010d}-{commit_type}")
        return commit_id
