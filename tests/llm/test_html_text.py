import html
import re

import pytest

from siftwork.llm import queries
from siftwork.llm.html_text import main_text
from tests.llm.corpus import evaluate_expression
from tests.llm.layouts import LAYOUTS, generate_page
from tests.support import assert_rows, get_query_plan, records

FIRST = "The council met on Tuesday, and after a long debate, it agreed to repair the bridge. Work starts in May."
SECOND_PARAGRAPH = "Residents, who have waited for years, welcomed the news. Some, however, fear noise, dust and delays."
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST}\n\n{SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>Well, I think, honestly, that this is wrong. It was wrong before, and it is wrong now, too.</p>"
    * 9
)
MENU_HTML = (
    "<ul>" + "<li><a href='/x'>Some other section of the site</a></li>" * 12 + "</ul>"
)

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "plain text": ("just  words", "just words"),
    "only furniture": (f"<nav>{MENU_HTML}</nav><footer>{FIRST}</footer>", ""),
    "ratios alone": (
        f"<div class='a'>{MENU_HTML}</div><div class='b'>Buy now</div><div class='c'><h2>Bridge</h2>{ARTICLE_HTML}"
        "<ul><li>cost</li><li>time</li></ul></div><div class='d'><p>Imprint 2024.</p></div>",
        f"Bridge\n\n{ARTICLE_TEXT}\n\ncost\n\ntime",
    ),
    "headline set apart": (
        f"<div id='x'><h1>Bridge</h1><div id='y'>{ARTICLE_HTML}</div></div>",
        f"Bridge\n\n{ARTICLE_TEXT}",
    ),
    "layout table": (
        f"<table><tr><td class='l'>{MENU_HTML}<td class='r'>{ARTICLE_HTML}</table>",
        ARTICLE_TEXT,
    ),
    "long comments": (
        f"<article>{ARTICLE_HTML}</article><section id='comments'><article>{COMMENTS_HTML}</article></section>",
        ARTICLE_TEXT,
    ),
    "unnamed comments": (
        f"<article>{ARTICLE_HTML}</article><div class='zz'>{COMMENTS_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "no names at all": (
        f"<div><div>{MENU_HTML}</div><div><p>We use cookies.</p></div><div><h1>Bridge</h1>{ARTICLE_HTML}<ul><li>cost<li>time</ul>"
        f"{MENU_HTML}</div><div>{f'<div><p>Ann</p><p>{SECOND_PARAGRAPH}</p></div>' * 9}</div><div><p>Imprint.<p>Terms.</div></div>",
        f"Bridge\n\n{ARTICLE_TEXT}\n\ncost\n\ntime",
    ),
    "numbered classes": (
        f"<main><div class='c1'><h1>Bridge</h1>{ARTICLE_HTML}</div><div class='c2'>{f'<p>{SECOND_PARAGRAPH}</p>' * 3}</div></main>",
        f"Bridge\n\n{ARTICLE_TEXT}",
    ),
    "a container per paragraph": (
        f"<div><div>{FIRST}</div><div>So.</div><div>{SECOND_PARAGRAPH}</div></div>",
        f"{FIRST}\n\nSo.\n\n{SECOND_PARAGRAPH}",
    ),
    "comments as inner articles": (
        f"<article>{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article></section></article>",
        ARTICLE_TEXT,
    ),
    "furniture within the article": (
        f"<header><h1>Site</h1></header><article><header><h1>Bridge</h1></header><p>{FIRST}</p>"
        f"<div class='adSlot'>{SECOND_PARAGRAPH}</div><aside>{COMMENTS_HTML}</aside><form><p>Sign up.</p></form><p>{SECOND_PARAGRAPH}</p>"
        f"<div class='more'>{MENU_HTML}</div><p hidden>Unseen.</p><footer>Tags</footer></article>",
        f"Bridge\n\n{ARTICLE_TEXT}",
    ),
    "wrappers named like furniture": (
        f"<form><div class='sidebar-left'><h1>Bridge</h1>{ARTICLE_HTML}<div class='sidebar'>Hi.</div></div></form>",
        f"Bridge\n\n{ARTICLE_TEXT}",
    ),
    "a discussion that is no thread": (
        f"<article><p>{FIRST}</p><section id='discussion'><h2>Discussion</h2><p>{SECOND_PARAGRAPH}</p></section></article>",
        f"{FIRST}\n\nDiscussion\n\n{SECOND_PARAGRAPH}",
    ),
    "a chapter named like furniture": (
        f"<article>{ARTICLE_HTML * 20}<section id='related-work'><p>{SECOND_PARAGRAPH}</p><p class='ad'>{FIRST}</p></section></article>",
        "\n\n".join([*[ARTICLE_TEXT] * 20, SECOND_PARAGRAPH]),
    ),
    "a topic named like furniture": (
        f"<main><h1>Bridge</h1><div class='side-effects'>{ARTICLE_HTML}</div><div class='comments'>{COMMENTS_HTML * 50}</div></main>",
        f"Bridge\n\n{ARTICLE_TEXT}",
    ),
    "names taken from headings": (
        f"<article><h2 id='social-cost'>Social cost</h2>{ARTICLE_HTML}"
        "<section id='side-effects'><h2>Side effects</h2><p>None.</p></section></article>",
        f"Social cost\n\n{ARTICLE_TEXT}\n\nSide effects\n\nNone.",
    ),
    "ratios that outweigh any name": (
        f"<article><p>{FIRST}</p><div class='newsletter'><p>{f'{SECOND_PARAGRAPH} ' * 8}</p></div></article>",
        f"{FIRST}\n\n{' '.join([SECOND_PARAGRAPH] * 8)}",
    ),
    "widgets named like topics": (
        f"<article>{ARTICLE_HTML}<div class='share-this'>Share this!</div><div class='cookie-notice'>{FIRST}</div>"
        f"<section class='related'><h2>Related</h2><p>{FIRST}</p>{MENU_HTML}</section>"
        f"<section id='side-effects' hidden>{ARTICLE_HTML}</section></article>",
        ARTICLE_TEXT,
    ),
    "a comment in a listing": (
        "<body class='ads'><pre>x <span class='comment'># one</span></pre>",
        "x # one",
    ),
    "only comments": (
        f"<article>Yes</article><div class='post-comments'>{COMMENTS_HTML}</div>",
        "Yes",
    ),
    "tiny article": (
        f"<div class='ad'>{FIRST}</div><article><p>Yes</p></article>",
        "Yes",
    ),
    "inline markup": (
        "<title>No</title><script>var p='<p>no</p>'</script><P>A<b>B</b> &amp;lt;&nbsp;\n<a href=x>c</a><br>d"
        "<!-- <p>no --><svg><text>no</text></svg><p><b>caf&eacute; &#x1F600;<p>1 < 2",
        "AB &lt; c d\n\ncafé 😀\n\n1 < 2",
    ),
    "deep nesting": (
        "<div>" * 20_000 + ARTICLE_HTML + "</span></ul>" * 20_000,
        ARTICLE_TEXT,
    ),
    "very long": (
        f"<article>{ARTICLE_HTML * 5000}</article>",
        "\n\n".join([ARTICLE_TEXT] * 5000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    return dict(
        zip(
            CASES,
            evaluate_expression(
                spark, [page for page, _ in CASES.values()], main_text("text")
            ),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_main_text(extracted, case):
    assert extracted[case] == CASES[case][1]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_of_varying_length_across_layouts(spark, layout):
    pages, articles = zip(*(generate_page(layout, seed) for seed in range(1000, 1100)))
    extracted_texts = evaluate_expression(spark, pages, main_text("text"))
    assert (
        sum(
            text == "\n\n".join(blocks)
            for text, blocks in zip(extracted_texts, articles)
        )
        >= 95
    )


def test_query_returns_article_text_for_every_page(spark, sample_dir):
    expected = []
    for page in records(sample_dir, "pages"):
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<br?>", " ", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page.page_id, page.url, text, len(text)))
    result_df = queries.page_texts(spark, sample_dir)
    assert get_query_plan(result_df).count("ArrowEvalPython") == 1
    assert_rows(result_df, expected)
