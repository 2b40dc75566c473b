import numpy as np
import pytest

import corpus_pipeline
from siftwork.llm import queries
from siftwork.llm.tables import SCHEMAS, read_table, materialise_as_parquet
from siftwork.llm.tokenizer import Vocabulary
from siftwork.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, edited, generate_text, with_conflicting_columns
from tests.support import assert_rows, settings
from tests.test_lost_work import (
    MULTI_PARTITION_SHUFFLE_CONF,
    drop_shuffle_files_and_caches,
)

QUERIES = [
    queries.packed_pieces,
    queries.personal_data,
    queries.page_texts,
    queries.licence_report,
    queries.benchmark_contamination,
    queries.predicted_languages,
    queries.token_counts,
    queries.leaked_secrets,
    queries.duplicate_classes,
    corpus_pipeline.run,
]


def text(seed, n_words=200):
    return generate_text(seed, n_words, "aeilnrst")


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.packed_pieces, queries.duplicate_classes, queries.benchmark_contamination],
)
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, sample_dir, query):
    with settings(spark, MULTI_PARTITION_SHUFFLE_CONF):
        result_df = query(spark, sample_dir)
        expected = result_df.collect()
        drop_shuffle_files_and_caches(spark)
        assert_rows(result_df, expected)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [(n, text(n), "xx") for n in range(40)] + [
        (None, text(40), None),
        (41, text(41, 20_000), "xx"),
    ]
    # The email address is synthetic.
    with_pii = [(50, f"{text(50)} jo@example.org", "xx")]
    contaminated = [(60, f"{text(60)} {text(99, 30)}", "xx")]
    duplicates = [clean[0], (70, text(1), "xx"), (71, edited(text(2), 1, 1), "xx")]
    unknown_language = [
        (80, None, "xx"),
        (81, "", None),
        (82, "γεια σου κόσμε " * 20, None),
    ]
    create_small_dataframe(
        spark, [(0, text(99, 30))], SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = input_df = with_conflicting_columns(
        documents(
            spark, clean + with_pii + contaminated + duplicates + unknown_language
        )
    )

    expected_by_stage = [
        clean + with_pii + contaminated + duplicates,
        clean + with_pii + contaminated,
        clean + with_pii,
        clean + with_pii,
    ]
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialise_as_parquet(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(docs_df.select("doc_id"), [row[:1] for row in rows])
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .filter("doc_id = 50")
        .orderBy("piece")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert Vocabulary.read().load().decode(token_ids[:-1]) == f"{text(50)} <EMAIL>"


def test_pipeline_retains_most_of_a_realistic_corpus(spark, sample_dir):
    n_retained = corpus_pipeline.run(spark, sample_dir).filter("piece = 0").count()
    assert 0.8 < n_retained / read_table(spark, sample_dir, "documents").count() < 0.95
