"""Tests for PII and secret scanning. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, split, substring_index

from siftwork.llm import queries
from siftwork.llm.pii import PiiModel
from siftwork.llm.secrets import SecretModel, build_training_samples
from siftwork.llm.weak_supervision import (
    LabelModel,
    estimate_reliabilities,
    fit_logistic,
)
from siftwork.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    evaluate_expression,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plan, records, write_rows


def digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
FRAGMENTS = [
    *"..--  @@++()1\n😀é=:'\"",
    "a",
    "b.org",
    "x@y.z",
    "10.0.",
    "255",
    "256",
    "0001",
    "1.2.3.4",
    "4111111111111111",
    "4111 1111 ",
    "+1 (555) 010-",
    "9999",
    "Token",
    "API_KEY = ",
    "passwd:",
    "AKIA",
    "EXAMPLE1",
    "deadbeef",
    "0123abcd",
]


def expected_scan_result(row, rules):
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, row.text or "")
        if is_valid(match)
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(kind == rule_kind for _, _, kind, _ in spans) for rule_kind in rules)
    return (
        row.doc_id,
        *counts,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory, sample_dir):
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("hostile")
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        "1 " * 50_000,
        "7" * 9000,
        "a@b" + ".c" * 50_000,
        "😀 x@y.z 0123456789abcdef " * 8000,
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(texts, 10**6),
        *((row.doc_id, row.text) for row in records(sample_dir, "documents")),
    ]
    write_rows(
        corpus_dir / "documents.parquet",
        "documents",
        [(*row, None, None, None) for row in rows],
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "rules"),
    [(queries.personal_data, PII_RULES), (queries.leaked_secrets, SECRET_RULES)],
)
def test_rule_based_spans_match_reference_regexes(spark, hostile_dir, query, rules):
    report_df = query(spark, hostile_dir)
    assert not re.search("Python|Arrow|Pandas|Join", get_query_plan(report_df))
    rule_spans = F.filter(
        split("spans", ","), lambda span: substring_index(span, ":", 1).isin(*rules)
    )
    expected = [
        expected_scan_result(row, rules) for row in records(hostile_dir, "documents")
    ]
    assert_rows(report_df.withColumn("spans", array_join(rule_spans, ",")), expected)
    assert all(any(row[i] for row in expected) for i in range(1, len(rules) + 1))


REDACTIONS = {
    "Write to jo@example.org or call +1 (555) 010-2000.": "Write to <EMAIL> or call <PHONE>.",
    "\ufeff😀 10.1.2.3\ufeff and 4111-1111-1111-1111": "\ufeff😀 <IP>\ufeff and <CARD>",
    "Overlap: me@10.1.2.3.example.org!": "Overlap: <EMAIL>!",
    "Call me at (555) 010-3000 today.": "Call me at <LOCAL_PHONE> today.",
    "From 2001:db8::8a2e:7334 to 2001:db8:0:0:0:0:2:1.": "From <IPV6> to <IPV6>.",
    "Their SSN is 123-45-6789.": "Their SSN is <SSN>.",
    "Pay to GB82 WEST 1234 5698 7654 32 soon.": "Pay to <IBAN> soon.",
    "I was born on 1980-02-03.": "I was born on <BIRTH_DATE>.",
    "We live at 12 Made Up Street, upstairs.": "We live at <ADDRESS>, upstairs.",
    "Mail jo [at] example [dot] org.": "Mail <HIDDEN_EMAIL>.",
    "Yesterday we met Jane Doe there.": "Yesterday we met <NAME> there.",
    "Hello, my name is Zed Quuxley.": "Hello, my name is <NAME>.",
    "Dear John Quuxley, thanks.": "Dear <NAME>, thanks.",
}
BENIGN_TEXTS = [
    "The release of 2020-02-03 fixed order 555-010-3000 in version 1.2.3.400.",
    "The General Public License was read at Miller University in New York.",
    "At 12:30:45 the call to face::add returned.",
    "It costs 12 500 or 13 000, says the Daily Planet.",
]


@pytest.mark.parametrize("copies", [1, 400])
def test_redaction_is_independent_of_corpus_size(spark, copies):
    model = PiiModel.fit(
        with_conflicting_columns(
            documents(spark, [*REDACTIONS, *BENIGN_TEXTS] * copies + EDGE_CASE_TEXTS)
        )
    )
    df = with_conflicting_columns(
        documents(spark, [*REDACTIONS, *BENIGN_TEXTS, *EDGE_CASE_TEXTS])
    )
    redacted_df = model.redact(df)
    assert redacted_df.columns == df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *REDACTIONS.values(),
        *BENIGN_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    recalls = np.array([0.9, 0.6, 0.7, 0.3])
    false_positive_rates = np.array([0.05, 0.02, 0.1, 0.3])
    true_labels = rng.random(200_000) < 0.2
    vote_matrix = rng.random((len(true_labels), 4)) < np.where(
        true_labels[:, None], recalls, false_positive_rates
    )
    votes, counts = np.unique(vote_matrix.astype(float), axis=0, return_counts=True)
    unknown_labels = np.full(len(votes), np.nan)
    model = estimate_reliabilities(
        LabelModel(0.5, np.full(4, 0.6), np.full(4, 0.2)), votes, counts, unknown_labels
    )
    assert np.allclose(
        [model.share, *model.recalls, *model.false_rates],
        [0.2, *recalls, *false_positive_rates],
        atol=0.01,
    )
    weights = fit_logistic(
        votes, model.labels(votes, unknown_labels), counts, np.zeros(5)
    )
    assert np.allclose(weights, model.weights(), atol=0.05)


IDENTIFIERS = [
    "AbstractSingletonProxyFactoryBean",
    "get_customer_invoice_by_number",
    "MAXIMUM_RETRY_INTERVAL_SECONDS",
    "internationalization",
    "src/main/resources/templates",
    "how-to-bake-sourdough-bread-2024",
    "parseHttpResponseV2",
    "counterrevolutionaries",
    "____________________",
    "2024-01-15-12-30-00",
]


def test_distinguishes_random_keys_from_unseen_identifiers(spark):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters + "+/",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 60)))
        for alphabet in alphabets * 100
    ]
    model = SecretModel.fit(
        build_training_samples(
            with_conflicting_columns(documents(spark, [*BENIGN_TEXTS, None, ""]))
        )
    )
    spans = evaluate_expression(
        spark,
        [f"😀 use {token} here" for token in IDENTIFIERS + keys],
        model.spans("text"),
    )
    assert not any(spans[: len(IDENTIFIERS)])
    key_spans = [
        [(span.kind, span.start, span.end) for span in doc_spans]
        for doc_spans in spans[len(IDENTIFIERS) :]
    ]
    assert (
        np.mean(
            [
                doc_spans == [("random", 6, 6 + len(key))]
                for doc_spans, key in zip(key_spans, keys)
            ]
        )
        > 0.97
    )


def test_redacts_secrets_and_preserves_other_text(spark):
    texts = [
        "😀 set password = made-up-value1 and send q7Xz0Lw9KfB3vJ8yRt2Nc5Hd.",
        *IDENTIFIERS,
        None,
        "",
    ]
    df = with_conflicting_columns(documents(spark, texts))
    redacted_df = SecretModel.fit(build_training_samples(df)).redact(df)
    assert redacted_df.columns == df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        "😀 set <ASSIGN> and send <RANDOM>.",
        *texts[1:],
    ]


def test_markov_chains_learn_from_supplied_labels(spark):
    rows = [
        ("abababab", False),
        ("cdcdcdcd", True),
        ("adadcbcb", True),
        (None, True),
        ("", False),
        ("ab", None),
    ]
    model = SecretModel.fit(
        create_small_dataframe(
            spark, rows * 20 + [("cbcb", False)] * 20, "token string, is_random boolean"
        )
    )
    benign_score, random_score, empty_score = evaluate_expression(
        spark, ["abab", "adad", ""], model.randomness(col("text"))
    )
    assert benign_score < 0 < random_score and empty_score is None
