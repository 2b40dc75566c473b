import sys
import unicodedata
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, coalesce, col, explode

from siftwork.operators.morphology import kiwi_analyser
from siftwork.plans.reviews import learning, queries
from siftwork.plans.reviews.equivalent_sql import DEDUPLICATED_REVIEWS
from siftwork.plans.reviews.fields import parse_block_reviews
from siftwork.plans.reviews.nouns import with_analysed_nouns, with_nouns
from siftwork.sources.tables import SCHEMAS, create_small_dataframe, read_table
from tests import brute_force
from tests.awkward_rows import REVIEW_DATE_TEXT, stars
from tests.support import assert_rows, duckdb_query, records


@pytest.fixture
def lexicon(spark, awkward_dir):
    return read_table(spark, awkward_dir, "lexicon")


def texts(spark, contents):
    return create_small_dataframe(
        spark, [(content,) for content in contents], "content string"
    )


def test_user_word_takes_precedence_over_component_nouns(spark, lexicon):
    review_df = texts(spark, ["오픈채팅이"])
    assert with_nouns(review_df, lexicon).first().nouns == ["오픈채팅"]
    assert with_nouns(review_df, lexicon.where("tag <> 'USER'")).first().nouns == [
        "오픈",
        "채팅",
    ]


@pytest.mark.parametrize("max_forms", [10_000, 1])
def test_analyser_handles_grammar_and_unknown_words_regardless_of_max_forms(
    spark, lexicon, max_forms
):
    extra_entries = [
        ("PC", "NNG"),
        ("UI", "NNG"),
        ("PC버전", "USER"),
        ("5G", "USER"),
        ("버전", "NNG"),
    ]
    lexicon = lexicon.union(
        create_small_dataframe(spark, extra_entries, SCHEMAS["lexicon"])
    )
    expected = {
        "PC버전이 5G가": ["PC버전", "5G"],
        "PC UI가, PCB 15G화면": ["PC", "UI", "화면"],
        "슈퍼캘리프래질리스틱익스피알리도셔스가": [
            "슈퍼캘리프래질리스틱익스피알리도셔스"
        ],
        "오픈채팅이 좋다": ["오픈채팅"],
        "어플광고가 갑자기": ["광고"],
        "뚱딴지가, 화면!": ["뚱딴지", "화면"],
        unicodedata.normalize("NFD", "광고가"): ["광고"],
        "화면" * 500: ["화면"] * 500,
        "😀 abc": [],
        "": [],
    }
    assert_rows(
        with_analysed_nouns(texts(spark, expected), lexicon, max_forms=max_forms),
        expected.items(),
    )


def test_analyser_uses_lookahead_unlike_longest_match(spark):
    lexicon = create_small_dataframe(
        spark, [("사진", "NNG"), ("사진기", "NNG"), ("기록", "NNG")], SCHEMAS["lexicon"]
    )
    review_df = texts(spark, ["사진기록"])
    assert with_analysed_nouns(review_df, lexicon).first().nouns == ["사진", "기록"]
    assert with_analysed_nouns(review_df, lexicon, max_forms=2).first().nouns == [
        "사진",
        "기록",
    ]
    assert with_nouns(review_df, lexicon).first().nouns == ["사진기"]


@pytest.mark.parametrize("max_forms", [10_000, 0])
def test_supports_custom_analyser(spark, lexicon, max_forms):
    def make_analyser(user_words):
        return lambda text: [
            (word, "NNG" if word in (*user_words, "어플") else "VA")
            for word in text.split()
        ]

    result_df = with_analysed_nouns(
        texts(spark, ["어플 오픈채팅 광고"]), lexicon, make_analyser, max_forms
    )
    assert result_df.first().nouns == ["오픈채팅"]


def test_custom_analyser_is_called_once_per_distinct_text(spark, lexicon):
    call_count = spark.sparkContext.accumulator(0)

    def analyse(text):
        call_count.add(1)
        return [(word, "NNG") for word in text.split()]

    expected = [("화면 광고", ["화면", "광고"])] * 50 + [("광고", ["광고"]), (None, [])]
    reviews_df = texts(spark, [content for content, _ in expected])
    assert_rows(with_analysed_nouns(reviews_df, lexicon, lambda _: analyse), expected)
    assert call_count.value == 3


def test_kiwi_analyser_is_optional_and_registers_user_words(monkeypatch):
    monkeypatch.setitem(sys.modules, "kiwipiepy", None)
    with pytest.raises(ImportError, match="korean"):
        kiwi_analyser([])

    added_words = []
    kiwi_stub = SimpleNamespace(
        add_user_word=lambda form, tag: added_words.append(
            SimpleNamespace(form=form, tag=tag)
        ),
        tokenize=lambda _: added_words,
    )
    monkeypatch.setitem(
        sys.modules, "kiwipiepy", SimpleNamespace(Kiwi=lambda: kiwi_stub)
    )
    assert kiwi_analyser(["오픈채팅"])("any") == [("오픈채팅", "NNG")]


def test_analyser_has_high_recall_on_lexicon_nouns(spark, sample_dir):
    analysed_df = queries.morphology_nouns(spark, sample_dir).select(
        "seq", col("nouns").alias("analysed")
    )
    joined_df = queries.nouns(spark, sample_dir).join(analysed_df, "seq", "left")
    n_missed = F.size(array_except("nouns", coalesce("analysed", array())))
    assert joined_df.agg(F.sum(n_missed) / F.sum(F.size("nouns"))).first()[0] < 0.01
    assert (
        joined_df.select(explode("nouns"))
        .subtract(joined_df.select(explode("analysed")))
        .where("col < '가'")
        .isEmpty()
    )


def test_analyser_returns_only_non_excluded_substrings_for_every_review(
    spark, data_dir
):
    content_by_seq = {
        block.seq: block.content
        for block in records(data_dir, "review_blocks")
        if block.content is not None
    }
    excluded_forms = {
        row.form for row in records(data_dir, "lexicon") if row.tag == "EXCLUDED"
    }
    rows = queries.morphology_nouns(spark, data_dir).collect()
    assert sorted(row.seq for row in rows) == sorted(content_by_seq)
    for seq, nouns, _ in rows:
        nfc_content = unicodedata.normalize("NFC", content_by_seq[seq])
        assert all(noun in nfc_content and noun not in excluded_forms for noun in nouns)


def test_keyword_rank_matches_reference_textrank(spark, data_dir):
    term_lists_by_app = defaultdict(list)
    for block in records(data_dir, "review_blocks"):
        term_lists_by_app[block.app_id].append(
            brute_force.extract_review_terms(data_dir, block.content or "")
        )
    expected = [
        (app_id, *row)
        for app_id, term_lists in term_lists_by_app.items()
        for row in brute_force.text_rank(term_lists)
    ]
    assert_rows(queries.keyword_rank(spark, data_dir), expected)


def test_sentiment_model_is_accurate_on_held_out_reviews(spark, sample_dir, tmp_path):
    blocks_df, lexicon = (
        read_table(spark, sample_dir, name) for name in ("review_blocks", "lexicon")
    )
    results = learning.train_and_predict_sentiment(blocks_df, lexicon, str(tmp_path))
    test_pdf = results.predictions.where("role = 'test'").toPandas()
    recalls = (
        (test_pdf.sentiment == test_pdf.predicted).groupby(test_pdf.sentiment).mean()
    )
    assert recalls.mean() >= 0.75
    assert results.accuracy.first().balanced_accuracy == pytest.approx(recalls.mean())


def test_sentiment_model_scores_every_review_with_content(spark, data_dir):
    content_by_seq = {
        block.seq: block.content
        for block in records(data_dir, "review_blocks")
        if block.content is not None
    }
    rows = queries.sentiment_model(spark, data_dir).collect()
    score_by_content = {}
    assert sorted(row.seq for row in rows) == sorted(content_by_seq)
    for row in rows:
        assert row.role == (
            "unlabelled"
            if row.sentiment is None
            else "train" if row.seq % 5 else "test"
        )
        assert row.predicted == ("positive" if row.score > 0 else "negative")
        assert (
            score_by_content.setdefault(content_by_seq[row.seq], row.score) == row.score
        )


def test_topic_shares_detect_synthetic_topic_shift(spark):
    topic_terms = [["광고", "배너", "팝업", "영상"], ["결제", "환불", "카드", "요금"]]
    lexicon = create_small_dataframe(
        spark,
        [(term, "NNG") for terms in topic_terms for term in terms],
        SCHEMAS["lexicon"],
    )
    blocks = [
        (
            n,
            "app",
            "phone",
            "2026년 2월 1일" if n % 2 else REVIEW_DATE_TEXT,
            stars(1),
            f"{' '.join(topic_terms[n % 2] * 2)} {n}",
        )
        for n in range(400)
    ]
    reviews_df = parse_block_reviews(
        create_small_dataframe(spark, blocks, SCHEMAS["review_blocks"])
    )
    rows = learning.topic_shares(reviews_df, lexicon, n_topics=2).collect()

    trending_topic = max(rows, key=lambda row: row.share_change or 0)
    assert (
        set(trending_topic.top_terms.split()[:4]) == set(topic_terms[1])
        and trending_topic.share_change > 0.7
    )
    assert sum(row.share for row in rows) == pytest.approx(2) and {
        row.n_reviews for row in rows
    } == {200}


def test_topic_shares_sum_to_one_over_deduplicated_reviews_with_terms(spark, data_dir):
    sql = f"SELECT period, coalesce(sentiment, 'neutral'), content FROM ({DEDUPLICATED_REVIEWS}) WHERE period IS NOT NULL"
    reviews = duckdb_query(data_dir, sql).fetchall()
    group_sizes = Counter(
        review[:2]
        for review in reviews
        if brute_force.extract_review_terms(data_dir, review[2])
    )
    totals_df = (
        queries.topics(spark, data_dir)
        .groupBy("period", "sentiment", "n_reviews")
        .sum("share")
    )
    assert_rows(totals_df, [(*group, size, 1.0) for group, size in group_sizes.items()])


def test_topic_shares_count_every_review_with_large_vocabulary(spark):
    nouns = [f"w{i:05d}" for i in range(60_000)]
    lexicon = create_small_dataframe(
        spark, [(noun, "NNG") for noun in nouns], SCHEMAS["lexicon"]
    )
    blocks = [
        (n, "app", "phone", REVIEW_DATE_TEXT, stars(1), " ".join(nouns[n : n + 40]))
        for n in range(0, len(nouns), 40)
    ]
    reviews_df = parse_block_reviews(
        create_small_dataframe(spark, blocks, SCHEMAS["review_blocks"])
    )
    totals_df = (
        learning.topic_shares(reviews_df, lexicon, n_topics=2)
        .groupBy("n_reviews")
        .sum("share")
    )
    assert_rows(totals_df, [(len(blocks), 1.0)])
