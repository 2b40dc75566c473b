"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All stages but the last
preserve their input columns. Run it as ``spark-submit corpus_pipeline.py DATA OUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from siftwork.llm.decontamination import drop_contaminated
from siftwork.llm.language import fit_language_model
from siftwork.llm.near_duplicates import drop_near_duplicates
from siftwork.llm.packing import pack_pieces, tokenize_into_pieces
from siftwork.llm.pii import PiiModel
from siftwork.llm.tables import read_table, materialise_as_parquet
from siftwork.llm.tokenizer import Vocabulary
from siftwork.session import build_session
from siftwork.sources.storage import prepare_output_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the labelled documents."""
    return docs.filter(~fit_language_model(docs).identify("text")["rejected"])


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return (
        PiiModel.fit(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and positions in packed 1,024-token sequences."""
    return pack_pieces(tokenize_into_pieces(docs, Vocabulary.read())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, data_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, redact and pack a corpus for training."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="folder for the packed pieces")
    options = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    run(spark, options.data).write.parquet(prepare_output_path(spark, options.out))


if __name__ == "__main__":
    main()
