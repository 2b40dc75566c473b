"""Document queries over the tables ``documents`` and ``lexicon``. Null languages form a separate group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwork.functions.text import words
from siftwork.operators.lexicon import ENGLISH_STOP_TAG, filter_forms_by_tag
from siftwork.operators.terms import cloud_term_counts, cloud_weights, term_counts
from siftwork.sources.tables import read_table, repartition_small_input

TERMS_PER_CLOUD = 200


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences per language, without normalizing the words."""
    documents = repartition_small_input(read_table(spark, data_dir, "documents"))
    return term_counts(documents, ["lang"], words("text")).withColumnRenamed(
        "term", "word"
    )


def language_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word cloud terms and weights for each language."""
    documents = repartition_small_input(read_table(spark, data_dir, "documents"))
    stop_words = filter_forms_by_tag(
        read_table(spark, data_dir, "lexicon"), ENGLISH_STOP_TAG
    )
    return cloud_weights(
        cloud_term_counts(documents, ["lang"], "text", stop_words),
        ["lang"],
        TERMS_PER_CLOUD,
    )
