"""CSV readers and writers that round-trip quotes, backslashes, line breaks and surrounding whitespace.

Files with quoted line breaks are not splittable, so read parallelism is limited to the number of files. Empty
and null fields are both read back as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

LATIN_1 = "ISO-8859-1"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MAX_LINES_OF_FIRST_RECORD = 1_000


def csv_writer(df: DataFrame, encoding: str = "UTF-8") -> DataFrameWriter:
    """Return a headerless CSV writer that escapes quotes by doubling them and preserves whitespace."""
    return df.write.format("csv").options(
        encoding=encoding,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def spreadsheet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 CSV writer that starts each file with a byte order mark and a header, as spreadsheets expect.

    Do not partition by the first column, because the byte order mark is prepended to its name.
    """
    first_col, *other_cols = df.columns
    return csv_writer(df.toDF(_BYTE_ORDER_MARK + first_col, *other_cols)).option(
        "header", True
    )


def append_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows as new spreadsheet-compatible CSV files, leaving existing files unchanged."""
    spreadsheet_writer(df).save(path, mode="append", partitionBy=partition_by)


def detect_line_ending(spark: SparkSession, path: str) -> str:
    """Detect the line ending (CRLF or LF) from the first record. All files at ``path`` must use the same one.

    Spark's auto-detection mistakes a line break inside a quoted value for the line ending, then rewrites the others.
    """
    n_quotes = 0
    for (line,) in (
        spark.read.text(path, lineSep="\n")
        .select("value")
        .head(_MAX_LINES_OF_FIRST_RECORD)
    ):
        n_quotes += line.count('"')
        if n_quotes % 2 == 0:
            return "\r\n" if line.endswith("\r") else "\n"
    if n_quotes:
        raise ValueError(
            f"The first record of {path} does not seem to end; name the line end"
        )
    return "\n"


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    encoding: str = "UTF-8",
    line_end: str = "\n",
    quoted_line_breaks: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read CSV files with an explicit schema, or infer the schema in an extra pass if none is given.

    A byte order mark is skipped. ``line_end`` is the record separator; use ``detect_line_ending`` for external
    files. Line breaks within values are preserved. For files with no multiline values, ``quoted_line_breaks=False``
    allows splitting across tasks. If ``strict``, a header or record that violates an explicit schema is an error.
    """
    should_validate = strict and schema is not None
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=header,
        encoding=encoding,
        escape='"',
        multiLine=quoted_line_breaks,
        lineSep=line_end,
        mode="FAILFAST" if should_validate else "PERMISSIVE",
        enforceSchema=not should_validate,
    )


def rename_blank_header(df: DataFrame, new_name: str) -> DataFrame:
    """Rename the first column with a blank header, such as an exported row index, to ``new_name``."""
    unnamed_cols = [
        column
        for index, column in enumerate(df.columns)
        if column.strip() in ("", f"_c{index}")
    ]
    return df.withColumnRenamed(unnamed_cols[0], new_name) if unnamed_cols else df
