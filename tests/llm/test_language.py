import zlib

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from siftwork.llm import queries
from siftwork.llm.language import fit_language_model
from siftwork.llm.samples import sample_texts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    evaluate_expression,
    with_conflicting_columns,
)
from tests.support import records

# Synthetic languages distinguished by their alphabets. The last one uses two scripts.
LANGUAGE_ALPHABETS = [
    ("aa", "abdeg"),
    ("kk", "kmnou"),
    ("zz", "stuvz"),
    ("zz", "стувз"),
]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (
            n,
            generate_text(n, 5 + n % 90, LANGUAGE_ALPHABETS[n % 4][1]),
            LANGUAGE_ALPHABETS[n % 4][0],
        )
        for n in range(240)
    ]
    return with_conflicting_columns(
        documents(
            spark,
            [*rows, *EDGE_CASE_DOCUMENTS, (300, None, "aa"), (301, "12 34", "digits")],
        )
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, sample_per_language=50)


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = {row.doc_id: row for row in records(sample_dir, "documents")}
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out_rows = [
        row
        for row in rows
        if row.held_out
        and ground_truth[row.doc_id].lang
        and ground_truth[row.doc_id].text
    ]
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id].lang for row in held_out_rows]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.01


def test_each_script_of_a_language_has_its_own_centroid(spark, model):
    texts = [
        generate_text(1000 + size, size, alphabet).upper()
        for _, alphabet in LANGUAGE_ALPHABETS
        for size in (3, 60, 40_000)
    ]
    predictions = evaluate_expression(spark, texts, model.identify("text"))
    assert [prediction.lang for prediction in predictions] == [
        lang for lang, _ in LANGUAGE_ALPHABETS for _ in range(3)
    ]
    assert not any(prediction.rejected for prediction in predictions)
    assert min(prediction.score for prediction in predictions[2::3]) > 0.9


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark, model):
    *non_alphabetic, unknown, greek = evaluate_expression(
        spark,
        [None, "", "12 + 3 😀", generate_text(1, 80, "fhijlpqrwxy"), "γεια σου κόσμε"],
        model.identify("text"),
    )
    assert set(non_alphabetic) == {("und", 0.0, True)}
    assert (
        unknown.rejected
        and greek.rejected
        and {unknown.lang, greek.lang} <= {"aa", "kk", "zz"}
    )


def test_model_is_independent_of_partitioning_and_extra_columns(training, model):
    refitted_model = fit_language_model(
        training.repartition(3).select("lang", "text"), sample_per_language=50
    )
    assert refitted_model.languages == model.languages and np.array_equal(
        refitted_model.centroids, model.centroids
    )


def test_model_fitted_without_labels_rejects_only_non_alphabetic_texts(spark):
    model = fit_language_model(documents(spark, ["some words"]))
    assert evaluate_expression(spark, ["some words", "1"], model.identify("text")) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_fit_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            spark.range(600).selectExpr("string(id) AS lang", "'word' AS text")
        )


def test_sample_is_capped_per_label_and_deduplicated(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 3, 'rare', 'hot') AS label", "string(least(id, 1000)) AS text"
    )
    counts_df = (
        sample_texts(df, 20).groupBy("label").agg(count("*"), count_distinct("text"))
    )
    assert sorted(counts_df.collect()) == [("hot", 20, 20), ("rare", 3, 3)]
