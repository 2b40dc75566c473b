"""Read and write JSON files with one record per line or one array of records per file."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from siftwork.sources.storage import prepare_output_path


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace ``path`` with UTF-8 JSON Lines files. Null fields are written, and non-ASCII text is not escaped."""
    df.write.json(prepare_output_path(df.sparkSession, path), ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_json_arrays(df: DataFrame, path: str, file_bytes: int = 32 << 20) -> None:
    """Replace ``path`` with UTF-8 files that each hold one JSON array, with one record per line.

    Each array is written and read as a unit, so tasks start a new file after about ``file_bytes`` bytes.
    """

    def build_array_batch(records: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"value": ["[\n" + ",\n".join(records) + "\n]"]})

    def iter_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            records += batch[0].to_pylist()
            buffered_bytes += batch.nbytes
            if buffered_bytes >= file_bytes:
                yield build_array_batch(records)
                records, buffered_bytes = [], 0
        if records:
            yield build_array_batch(records)

    lines_df = df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("value")
    )
    arrays_df = lines_df.mapInArrow(iter_json_arrays, "value string")
    arrays_df.write.option("maxRecordsPerFile", 1).text(
        prepare_output_path(df.sparkSession, path)
    )


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files that each hold one JSON array of records, which may span multiple lines."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
