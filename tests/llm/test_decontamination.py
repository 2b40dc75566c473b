import re

import pytest

from siftwork.llm import queries
from siftwork.llm.decontamination import (
    MatchRules,
    build_contamination_report,
    drop_contaminated,
)
from siftwork.llm.tables import SCHEMAS
from siftwork.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plan, records

# All questions and personal names are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} every morning. If {} rests and {} then walks {} more {}, how far has {} walked in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 5, "miles", "Mary", "Tom", 12, "miles", "Tom"
)
VARIANT_QUESTION = QUESTION_TEMPLATE.format(
    "Zoë Quill", "1,250.5", "km", "Ivo", "Zoë Quill", "nine", "km", "Zoë Quill"
)
PASSAGE = generate_text(1, 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (None, "Why do cats purr?"),
]
BENCHMARK_ITEMS += [
    (4, "Yes"),
    (5, None),
    (6, "3 + 4 + 5 = 12"),
    (7, "Tom有5个苹果又给了Mary两个请问Tom还剩几个"),
]
MEAN_QUESTION = "Find the mean of 12, 15, 18, 22, 25, 30, 31, 40, 44, 50"
MODE_QUESTION_TEMPLATE = "{}: which value is commonest?"
NUMBER_STRINGS = [str(number) for number in range(101, 141)]
BENCHMARK_ITEMS += [
    (8, MEAN_QUESTION),
    (9, MODE_QUESTION_TEMPLATE.format("7 7 7 7 7 7 7 7 2 3 4 5")),
    (10, f"Sort {' '.join(NUMBER_STRINGS)}"),
]
BENCHMARK_ITEMS += [
    (11, "Who was Orla Maeve Finch?"),
    (12, "who is the warden of the northern isles"),
    (13, "Edda Lune Voss"),
]
BENCHMARK_ITEMS += [
    (14, "Name the River Under Old Stone Bridge"),
    (15, "wie groß ist die straße"),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, True, False),
    "other case and punctuation": (
        ORIGINAL_QUESTION.upper().replace(" ", " | "),
        True,
        False,
    ),
    "other values": (VARIANT_QUESTION, True, True),
    "other values in unspaced text": (
        "Ivo有8个苹果又给了Bea两个请问Ivo还剩几个",
        True,
        True,
    ),
    "inconsistent values": (
        QUESTION_TEMPLATE.format("Ann", 7, "km", "Ivo", "Bea", 9, "liters", "Cid"),
        False,
        False,
    ),
    "same values, other question": (
        "Tom owns 5 miles of fence and Mary paints 12 miles every morning.",
        False,
        False,
    ),
    "edited passage": (edited(PASSAGE, 1, 2), True, False),
    "passage with insertions": (
        re.sub(r"(\w+ ){10}", r"\g<0>indeed ", PASSAGE),
        True,
        False,
    ),
    "long excerpt": (" ".join(PASSAGE.split()[20:35]), True, False),
    "chance overlap": (" ".join(PASSAGE.split()[20:28]), False, False),
    "item shorter than a window": ("why do cats purr", True, False),
    "item too short to tell": ("Yes", False, False),
    "same figures": ("3 + 4 + 5 = 12", True, False),
    "other figures": ("1 2 3 4 5 6 7 8", False, False),
    "list of numbers": (MEAN_QUESTION, True, False),
    "list of other numbers": (
        "Find the mean of 3, 9, 27, 81, 2, 4, 8, 16, 32, 64",
        True,
        True,
    ),
    "list missing": ("Find the mean of 12, 15 and nothing else", False, False),
    "list before its question": (
        MODE_QUESTION_TEMPLATE.format("1 1 1 1 1 1 1 1 6 7 8 9"),
        True,
        True,
    ),
    "list filled inconsistently": (
        MODE_QUESTION_TEMPLATE.format("1 2 3 4 5 6 7 8 9 10 11 12"),
        False,
        False,
    ),
    "list after a single word": (f"Sort {' '.join(NUMBER_STRINGS)}", True, False),
    "list quoted in part": (
        f"1 2 3 {' '.join(NUMBER_STRINGS[15:30])} 4 5 6",
        True,
        False,
    ),
    "list of unrelated figures": (" ".join(reversed(NUMBER_STRINGS)), False, False),
    "short item with a long name": ("Who was Orla Maeve Finch?", True, False),
    "short item with another name": ("Who was Ivo Quill?", False, False),
    "name of too few words": ("Edda Lune Voss", False, False),
    "capitals added": ("Who is the Warden of the Northern Isles?", True, False),
    "capitals moved": ("name The river under Old stone Bridge", True, False),
    "capitals that change the length": ("WIE GROSS IST DIE STRASSE", True, False),
    "capitalised word before a name": (f"Exercise {ORIGINAL_QUESTION}", True, False),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return with_conflicting_columns(
        create_small_dataframe(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    )


@pytest.fixture(
    scope="module",
    params=[MatchRules(), MatchRules(max_broadcast_rows=0)],
    ids=["broadcast", "shuffled"],
)
def verdicts(spark, benchmark_items, request):
    texts = [
        f"{generate_text(2, 30)} {text} {generate_text(3, 30)}"
        for text, *_ in CASES.values()
    ]
    report_df = build_contamination_report(
        documents(spark, texts), benchmark_items, request.param
    )
    return dict(zip(CASES, sorted(report_df.collect()), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_contamination_flags(verdicts, case):
    assert (verdicts[case].contaminated, verdicts[case].reparameterised) == CASES[case][
        1:
    ]


def test_edge_case_rows_are_evaluated_independently(spark, benchmark_items):
    contaminated_rows = [
        (908, ORIGINAL_QUESTION),
        (None, PASSAGE),
        (1, f"{generate_text(4, 40_000)} {ORIGINAL_QUESTION}"),
        *[(2, f"{PASSAGE} " * 300)] * 2,
    ]
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    )
    expected = [(doc_id, False, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (doc_id, True, 1) for doc_id, _ in contaminated_rows
    ]
    assert_rows(
        build_contamination_report(df, benchmark_items).select(
            "doc_id", "contaminated", "n_items"
        ),
        expected,
    )
    clean_df = drop_contaminated(df, benchmark_items)
    assert clean_df.columns == df.columns
    assert_rows(clean_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS)


def test_query_is_consistent_with_brute_force_ngram_search(spark, sample_dir):
    def extract_ngrams(text, size):
        words = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(size))))

    items = records(sample_dir, "benchmark")
    benchmark_ngrams = {
        size: set().union(*(extract_ngrams(item.text, size) for item in items))
        for size in (7, 15)
    }
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    contaminated_by_id = {row.doc_id: row.contaminated for row in result_df.collect()}
    for row in records(sample_dir, "documents"):
        must_flag, may_flag = (
            not benchmark_ngrams[size].isdisjoint(extract_ngrams(row.text, size))
            for size in (15, 7)
        )
        assert must_flag <= contaminated_by_id[row.doc_id] <= may_flag
    assert any(contaminated_by_id.values())
