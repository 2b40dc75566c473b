"""Entry points that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from siftwork.llm.decontamination import build_contamination_report
from siftwork.llm.html_text import main_text
from siftwork.llm.language import fit_language_model
from siftwork.llm.licence_templates import MARKER_PHRASES
from siftwork.llm.licences import LicenceIndex
from siftwork.llm.near_duplicates import find_near_duplicate_classes
from siftwork.llm.packing import pack_pieces, tokenize_into_pieces
from siftwork.llm.pii import PiiModel
from siftwork.llm.secrets import FIXED_RULES, SecretModel, build_training_samples
from siftwork.llm.tables import read_table
from siftwork.llm.token_counts import token_count
from siftwork.llm.tokenizer import Vocabulary

SEQUENCE_TOKENS = 1024


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), Vocabulary.read(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's marker phrase positions and labels, the labels of all matches, and the best score."""
    documents = read_table(spark, data_dir, "documents")
    scanned = documents.select(
        "doc_id", LicenceIndex.fit(documents).scan("text").alias("scan")
    )
    matches = col("scan.matches")
    markers = F.filter(matches, lambda match: match["template"] < len(MARKER_PHRASES))

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    return scanned.select(
        "doc_id",
        "scan.n_words",
        size(markers).cast("long").alias("n_base"),
        array_min(markers["start"]).alias("first_word"),
        array_max(markers["start"]).alias("last_word"),
        format_labels(markers).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of them are marked ``held_out`` and excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    prediction = fit_language_model(documents.filter("NOT held_out")).identify("text")
    return documents.withColumn("verdict", prediction).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.rejected",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the training sequence length."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count("text", Vocabulary.read()).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def _build_span_report(
    documents: DataFrame, spans: Column, certain_kinds: list[str]
) -> DataFrame:
    """Report each document's ``certain`` span counts by kind, a digest of those spans, and all spans as a string."""

    def format_spans(name: str) -> Column:
        return array_join(
            transform(name, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = documents.select("doc_id", spans.alias("spans"))
    return scanned.withColumn(
        "certain", F.filter("spans", lambda s: s["certain"])
    ).select(
        "doc_id",
        *map(count_spans, certain_kinds),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, using a model fitted on the full corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = PiiModel.fit(documents)
    return _build_span_report(
        documents,
        model.spans("text"),
        [kind.name for kind in model.kinds if kind.is_certain],
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and other random strings in each document."""
    documents = read_table(spark, data_dir, "documents")
    model = SecretModel.fit(build_training_samples(documents))
    return _build_span_report(
        documents, model.spans("text"), [kind for kind, *_ in FIXED_RULES]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, either verbatim or with substituted values."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, identified by the minimum doc_id in that class."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))
