"""Ingestion of raw tweet dumps, which are published as headerless Latin-1 CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftwork.sources.csv_files import LATIN_1, read_csv, detect_line_ending
from siftwork.sources.outputs import write_report
from siftwork.sources.tables import SCHEMAS

DUMP_COLUMNS = ("target", "tweet_id", "date_text", "flag", "user_name", "text")


def read_dump(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = DUMP_COLUMNS,
    line_end: str | None = None,
    **csv_options,
) -> DataFrame:
    """Read a dump containing ``columns`` in that order, using the types from the ``tweets`` schema.

    ``line_end`` is detected from the first record by default. ``csv_options`` are passed to ``read_csv``;
    ``quoted_line_breaks=False`` makes a large file splittable across tasks.
    """
    table_schema = StructType.fromDDL(SCHEMAS["tweets"])
    dump_schema = StructType([table_schema[name] for name in columns])
    line_end = line_end or detect_line_ending(spark, path)
    dump = read_csv(
        spark,
        path,
        dump_schema,
        header=False,
        encoding=LATIN_1,
        line_end=line_end,
        **csv_options,
    )
    return dump.select(*(name for name in table_schema.names if name in columns))


def ingest_dump(
    spark: SparkSession, path: str, data_dir: str, **dump_options
) -> DataFrame:
    """Write a dump as the ``tweets`` table in ``data_dir`` and return it.

    The table is stored as Parquet so that downstream jobs can split and prune their reads.
    """
    return write_report(
        read_dump(spark, path, **dump_options), f"{data_dir}/tweets.parquet"
    )
