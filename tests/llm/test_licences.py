import re

import pytest

from siftwork.llm import queries
from siftwork.llm.licence_templates import NOTICE_TEMPLATES
from siftwork.llm.licences import LicenceIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    evaluate_expression,
    with_conflicting_columns,
)
from tests.support import assert_rows, records, write_rows

MARKERS = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}
MIT_GRANT_TEXT = next(
    re.sub("[{}]", "", template)
    for label, template in NOTICE_TEMPLATES
    if label == "mit" and len(template) > 100
)


def marker_facts(row):
    lowercase_text = re.sub("[A-Z]+", lambda match: match[0].lower(), row.text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (i, label)
        for i in range(len(words))
        for label, marker in MARKERS.items()
        if words[i : i + len(marker)] == marker
    ]
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        row.doc_id,
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted({label for _, label in matches})),
    )


def assert_markers(spark, data_dir):
    report_df = queries.licence_report(spark, data_dir)
    assert_rows(
        report_df.drop("labels", "score"),
        map(marker_facts, records(data_dir, "documents")),
    )


def test_markers_match_brute_force_scan(spark, sample_dir):
    assert_markers(spark, sample_dir)


def test_markers_in_edge_case_rows(spark, tmp_path):
    texts = [
        "CC-BY cc cc by_cc\nby",
        "all rights",
        "reserved cc",
        "by",
        "ALL\tRIGHTS...reserved",
        "cc\u00a0by écc by",
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(texts),
        (50, generate_text(1, 9000) + " General Public License" * 700),
    ]
    write_rows(
        tmp_path / "documents.parquet",
        "documents",
        [(*row, None, None, None) for row in rows],
    )
    assert_markers(spark, str(tmp_path))


def get_licence_scores(spark, texts):
    index = LicenceIndex.fit(with_conflicting_columns(documents(spark, texts)))
    scans = evaluate_expression(spark, texts, index.scan("text"))
    return [
        {
            match.label: match.score
            for match in sorted(scan.matches, key=lambda m: m.score)
        }
        for scan in scans
    ]


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 50)}\n# {re.sub('[{}]', '', template)}\n{generate_text(2, 50)}"
        for _, template in NOTICE_TEMPLATES
    ]
    assert [
        scores[label]
        for scores, (label, _) in zip(
            get_licence_scores(spark, texts), NOTICE_TEMPLATES
        )
    ] == pytest.approx([1] * len(texts))


def test_matching_tolerates_rewording_but_requires_key_phrases_and_order(spark):
    reworded, missing_phrase, with_gap, versioned = get_licence_scores(
        spark,
        [
            MIT_GRANT_TEXT.replace("any person obtaining", "anybody who has got"),
            MIT_GRANT_TEXT.replace("free of charge", "for a fee"),
            MIT_GRANT_TEXT.replace(
                "free of charge", f"{generate_text(3, 30)} free of charge"
            ),
            "Licensed under the GNU General Public License, version 2.",
        ],
    )
    assert 0.8 < reworded["mit"] < 1 and not missing_phrase and not with_gap
    assert set(versioned) == {"gpl", "gpl-2.0"}


def test_custom_templates_require_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        LicenceIndex.fit(documents(spark, []), [("mine", "no braces here")])
