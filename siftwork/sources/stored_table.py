"""Versioned Parquet tables with atomic writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwork.sources.storage import (
    escape_glob_path,
    list_matching_paths,
    prepare_output_path,
)
from siftwork.sources.tables import create_small_dataframe

_WHOLE, _ADDED = "whole", "added"
_VERSION_GLOB = f"*-{{{_WHOLE},{_ADDED}}}"


def _parse_version(version_dir: str) -> tuple[int, str]:
    digits, kind = version_dir.rpartition("/")[2].split("-")
    return int(digits), kind


@dataclass(frozen=True)
class VersionedTable:
    """A directory of numbered versions, each holding either a full snapshot or a delta of appended rows.

    A version is committed only once Spark writes its ``_SUCCESS`` marker, and earlier versions are immutable,
    so a failed write leaves the table unchanged and does not affect readers. Concurrent writers are not
    supported. Versions older than the second most recent snapshot are not needed and can be expired.

    With ``combine``, which reduces rows to one per key, an append is a merge-on-read upsert whose cost depends
    only on the new rows. If ``compact_every`` is set, the table is compacted into a snapshot at that version
    interval, which bounds the number of directories that a read has to open.

    With ``cluster_by``, rows are sorted by that column on write, so filters on it benefit from data skipping.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int | None = 32
    cluster_by: str | None = None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``. It is empty until the first write."""
        versions = self._current_versions(before)
        if not versions:
            return create_small_dataframe(self.spark, [], self.schema)
        version_dirs = (
            escape_glob_path(self._folder(*version)) for version in versions
        )
        df = self.spark.read.schema(self.schema).parquet(*version_dirs)
        return self._combined(df) if len(versions) > 1 else df

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        self._write(df, self._next_number(), _WHOLE)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` atomically. Rewriting the latest ``version``, as a replayed batch does, replaces it."""
        target_version = self._next_number() if version is None else version
        self.require_not_past(target_version)
        if self.compact_every and (target_version + 1) % self.compact_every == 0:
            self._write(
                self._combined(self.read(before=target_version).unionByName(df)),
                target_version,
                _WHOLE,
            )
        else:
            self._write(self._combined(df), target_version, _ADDED)

    def require_not_past(self, version: int) -> None:
        """Raise if a later version exists, committed or not, as when a stream restarts from a stale checkpoint."""
        version_dirs = list_matching_paths(self.spark, self.path, _VERSION_GLOB)
        if version_dirs and _parse_version(version_dirs[-1])[0] > version:
            raise ValueError(f"{self.path} is already past version {version}")

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df) if self.combine else df

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        df = df.to(StructType.fromDDL(self.schema))
        if self.cluster_by:
            df = (
                df.orderBy(self.cluster_by)
                if kind == _WHOLE
                else df.sortWithinPartitions(self.cluster_by)
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(prepare_output_path(self.spark, self._folder(version, kind)))

    def _current_versions(self, before: int | None = None) -> list[tuple[int, str]]:
        """Return the latest committed snapshot and the committed deltas after it."""
        versions = []
        for marker in list_matching_paths(
            self.spark, self.path, f"{_VERSION_GLOB}/_SUCCESS"
        ):
            version, kind = _parse_version(marker.removesuffix("/_SUCCESS"))
            if before is None or version < before:
                if kind == _WHOLE:
                    versions.clear()
                versions.append((version, kind))
        return versions

    def _next_number(self) -> int:
        versions = self._current_versions()
        return versions[-1][0] + 1 if versions else 0


def running_totals_table(
    spark: SparkSession, path: str, key_schema: str, sum_columns: Sequence[str]
) -> VersionedTable:
    """Return a table of running totals in which the ``sum_columns`` of appended rows are summed per key."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in sum_columns]
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_columns))

    return VersionedTable(
        spark,
        path,
        ", ".join([key_schema, *(f"{name} bigint" for name in sum_columns)]),
        sum_by_key,
    )
