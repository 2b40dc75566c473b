"""Read a directory of incoming files as a stream, and run a stream until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from siftwork.session import get_local_settings, apply_missing_settings
from siftwork.sources.storage import list_matching_paths
from siftwork.sources.tables import SCHEMAS

BatchHandler = Callable[[DataFrame, int], None]

# These jobs accept arbitrarily late data, so state is unbounded. Use RocksDB to keep it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark silently skips files over a week older than the newest one, which can drop backfills and copies.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` with the schema of ``table``, oldest first and regardless of age."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    applied_keys = apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_stream_to_completion(
    stream_df: DataFrame, job_dir: str, batch_handler: BatchHandler
) -> None:
    """Pass each micro-batch's new and updated rows to ``batch_handler`` until all available input is processed.

    The checkpoint is stored in ``job_dir`` with the job's outputs, and later calls resume from it. An interrupted
    batch is replayed with the same batch ID, so ``batch_handler`` must be idempotent and overwrite its output for
    that ID. For the same reason, a directory that has outputs but no checkpoint is rejected.
    """
    spark = stream_df.sparkSession
    if not list_matching_paths(spark, job_dir, "checkpoint/offsets/[0-9]*"):
        if list_matching_paths(spark, job_dir, "*/_SUCCESS") or list_matching_paths(
            spark, job_dir, "*/*/_SUCCESS"
        ):
            raise ValueError(
                f"{job_dir} has outputs but no checkpoint; a new stream needs a folder of its own"
            )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(availableNow=True)
    )
    with _temporary_defaults(spark, _STATE_SETTINGS | get_local_settings(spark)):
        query = writer.option("checkpointLocation", f"{job_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
