"""Hadoop file system utilities and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from siftwork.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def input_sizes(df: DataFrame, max_files: int) -> list[int] | None:
    """Return the size in bytes of each input file, or None if there are no files or more than ``max_files``."""
    # Check the file count in the JVM before fetching names; DataFrame.inputFiles would fetch them one by one.
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return None
    resolved_paths = (
        _resolve_hadoop_path(df.sparkSession, unquote(file)) for file in files
    )
    return [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]


def escape_glob_path(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat them as wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob_path(base_dir)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Move any existing data at ``path`` to a sibling ``_replaced`` directory as a backup, and return ``path``.

    Spark's overwrite mode would delete the data before the new output exists, even if the path were a mistake.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        parent = hadoop_path.getParent().toString() or "."
        name = hadoop_path.getName()
        _, backup_path = _resolve_hadoop_path(
            spark,
            f"{parent}/_replaced/{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}/{name}",
        )
        if not (
            fs.mkdirs(backup_path.getParent()) and fs.rename(hadoop_path, backup_path)
        ):
            raise OSError(f"Cannot set aside the earlier output at {path}")
    return path


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="siftwork-")
    fs, hadoop_path = _resolve_hadoop_path(spark, shared_dir)
    if not f"{sc.getCheckpointDir()}/".startswith(f"{fs.makeQualified(hadoop_path)}/"):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so partitions are recomputed after executor loss."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
