"""Helpers for reading corpus tables, materialising intermediate tables, and filtering documents by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, unhex

from siftwork.operators.bounded import checkpoint_for_join
from siftwork.sources import tables
from siftwork.sources.storage import escape_glob_path, scratch_folder

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "documents": tables.SCHEMAS["documents"],
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, repartitioning small inputs to use all cores."""
    return tables.repartition_small_input(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def materialise_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
    path = scratch_folder(df.sparkSession, label)
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def text_key(text: Column | str = "text") -> Column:
    """Return a 16-byte digest to shuffle in place of the full text. Null is hashed as the empty string."""
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)


def filter_by_document_keys(
    documents: DataFrame, doc_keys: DataFrame, how: str, max_broadcast_rows: int
) -> DataFrame:
    """Filter documents with a semi or anti join on ``doc_id`` and ``text_key``.

    The composite join key distinguishes rows with null or duplicate ids, and avoids skew from duplicate texts.
    """
    keys = doc_keys.select(
        col("doc_id").alias("listed_id"), col("text_key").alias("listed_key")
    )
    keys = checkpoint_for_join(keys.distinct(), max_broadcast_rows)
    condition = documents["doc_id"].eqNullSafe(keys["listed_id"]) & (
        text_key(documents["text"]) == keys["listed_key"]
    )
    return documents.join(keys, condition, how)
