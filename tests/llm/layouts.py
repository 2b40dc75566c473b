"""Synthetic HTML pages in several layouts, each with its expected article text blocks."""

from __future__ import annotations

import random

from tests.llm.corpus import generate_text

LAYOUTS = {
    "semantic": "<header>{site}<nav>{menu}</nav></header><main><article><h1>{title}</h1>{body}</article>"
    "<section>{comments}</section></main><aside>{blurb}{menu}</aside><footer>{blurb}</footer>",
    "header within main": "<header><h1>{site}</h1>{menu}</header><main><header><h1>{title}</h1></header>{body}</main>"
    "<footer>{blurb}</footer>",
    "named post header": "<div id='header'><h1>{site}</h1>{menu}</div><div class='post'><div class='post-header'>"
    "<h1>{title}</h1></div><div class='post-body'>{body}</div></div><div id='comments'>{comments}</div>",
    "wrapper without h1": "<div class='menu'>{menu}</div><div class='content-sidebar-wrap'><div class='content'>"
    "<h2>{title}</h2>{body}</div><div class='sidebar'>{blurb}{menu}</div></div><div class='footer'>{blurb}</div>",
    "state classes": "<nav>{menu}</nav><div class='entry comments-open share-enabled'><h2>{title}</h2>{body}</div>"
    "<div class='comments'>{comments}</div>",
    "meaningless names": "<div class='q1'>{menu}</div><div class='q2'>{blurb}</div><div class='q3'><div class='q4'>"
    "<h1>{title}</h1>{body}</div><div class='q5'>{comments}</div></div><div class='q6'>{menu}{blurb}</div>",
    "table": "<table><tr><td colspan=2>{site}</td></tr><tr><td>{menu}</td><td><h1>{title}</h1>{body}</td></tr>"
    "<tr><td colspan=2>{site}</td></tr></table>",
    "split by an advert": "<div class='top'>{menu}</div><div class='story'><h1>{title}</h1><div class='one'>{start}"
    "</div><div class='ad'>{blurb}</div><div class='two'>{rest}</div></div><div class='end'>{site}</div>",
    "sections": "<nav>{menu}</nav><main><h1>{title}</h1><section id='intro'>{start}</section>"
    "<section id='details'>{rest}</section></main><div>{comments}</div>",
    "comments within the article": "<article><h1>{title}</h1>{body}<div class='discussion'>{comments}</div></article>",
    "teasers as articles": "<main><article><h1>{title}</h1>{body}</article><div class='more'>{teasers}</div></main>",
    "page as an article": "<article class='page'><nav>{menu}</nav><article class='post'><h1>{title}</h1>{body}"
    "</article><aside>{blurb}</aside></article>",
    "inline furniture": "<article><h1>{title}</h1>{start}<span class='sponsored'>{site}</span>"
    "<ins class='ad'>{site}</ins><span hidden>{site}</span>{rest}</article>",
    "flat": "<div>{menu}</div><h1>{title}</h1>{body}<div>{menu}</div><div>{site}</div>",
}


def generate_page(layout: str, seed: int) -> tuple[str, list[str]]:
    """Generate a page with random content in the given layout and return its HTML and main text blocks."""
    rng = random.Random(seed)

    def generate_words(min_words: int, max_words: int) -> str:
        return generate_text(
            rng.getrandbits(32), rng.randint(min_words, max_words)
        ).capitalize()

    def generate_sentences(max_sentences: int) -> str:
        return " ".join(
            f"{generate_words(3, 9)}, {generate_words(2, 8).lower()}."
            for _ in range(rng.randint(1, max_sentences))
        )

    title = generate_words(3, 8)
    paragraphs = [generate_sentences(6) for _ in range(rng.randint(2, 9))]
    blocks = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    comments = (
        f"<div><b>{generate_words(1, 2)}</b><p>{generate_sentences(4)}</p></div>"
        for _ in range(rng.randint(1, 8))
    )
    teasers = (
        f"<article><h3><a href='/'>{generate_words(3, 6)}</a></h3><p>{generate_sentences(2)}</p></article>"
        for _ in range(5)
    )
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(blocks),
        start=blocks[0],
        rest="".join(blocks[1:]),
        site=generate_words(1, 3),
        menu="<ul>"
        + "".join(f"<li><a href='/'>{generate_words(1, 3)}</a></li>" for _ in range(7))
        + "</ul>",
        blurb=f"<p>{generate_sentences(2)}</p>",
        comments="".join(comments),
        teasers="".join(teasers),
    )
    return html, [title, *paragraphs]
