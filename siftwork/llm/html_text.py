"""Main content extraction from web pages using tag path ratios (Wu et al., 2013 and 2016).

Article blocks share a few root-to-leaf paths that contain long, punctuated text, while boilerplate such as menus,
notices and adverts appears under other paths. Each page is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from siftwork.llm.batches import slice_by_bytes
from siftwork.sources.markup import Page, attribute_value, decode_entities

# HTML block elements, grouped by role. All other tags are treated as inline and do not affect the tag path.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BLOCK_TAGS = (
    _TEXT_TAGS | _BOILERPLATE_TAGS | {"article", "center", "div", "main", "section"}
)
# Without a class or id these could contain anything, so those with multiple blocks are keyed by position.
_CONTAINER_TAGS = frozenset("article div ol td ul".split())
# Elements that never contain body text, wherever they appear.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo recommended related replies reply respond share side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# The subset that also applies to inline elements, where "comment", for example, may be part of a code listing.
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsored".split())
# Boilerplate keywords that can also describe a section's topic, as in "side-effects" or "related-work".
_TOPIC_WORDS = frozenset(
    "advertising alert banner consent cookie cookies copyright foot gdpr header login menu modal navigation notice "
    "recommended related share side social sponsor".split()
)
# A topic word does indicate boilerplate when combined with one of these, as in "related-posts".
_WIDGET_WORDS = (_BOILERPLATE_WORDS - _TOPIC_WORDS) | frozenset(
    "articles bar block box buttons col column container links panel posts slot stories widget wrap wrapper".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# These can name either an article section or a comment thread. Only a thread has nested containers.
_COMMENT_SECTION_WORDS = frozenset("discussion feedback reactions responses".split())
# Modifier classes such as "has-sidebar" or "comments-open" describe an element's properties, not its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HIDDEN_OR_AD_HINT = re.compile(r"hidden|none|\bad|promo|sponsored", re.IGNORECASE)

# Smoothing decay factors: the fraction of a score propagated across one edge of the path tree.
_STEP_IN_ARTICLE = 0.99
_STEP_OF_TEXT = 0.92
_STEP_OF_LAYOUT = 0.3
# Score multipliers for paths inside <article>, inside <main>, and near a headline.
_ARTICLE_WEIGHT = 8
_MAIN_WEIGHT = 4
_HEADLINE_WEIGHT = 5
# Density multipliers that penalise elements with boilerplate keywords inside <article> or <main>.
_TOPIC_NAME_WEIGHT, _WIDGET_NAME_WEIGHT = 0.8, 0.1
# An element is weighted as a widget if more than this fraction of its text is in link-heavy blocks.
_WIDGET_LINK_RATIO = 0.2
# The density of one plain sentence, used as a lower bound for articles that have no sentences.
_SENTENCE_DENSITY = 12.0


@dataclass(eq=False, slots=True)
class _TagPath:
    """A root-to-leaf tag path with aggregate statistics for the text blocks directly under it."""

    parent: _TagPath | None
    tag: str
    in_article: bool = False
    is_furniture: bool = False
    in_main: bool = False
    words: frozenset[str] = frozenset()
    # Hash of the tag sequence, ignoring classes and ids.
    shape: int = 0
    # Positive if flagged as boilerplate only by class, id or role, in which case high density can clear the flag.
    name_weight: float = 0.0
    holds_several: bool = False
    by_headline: bool = False
    children: dict = field(default_factory=dict)
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    score: float = 0.0

    def add(self, text: str, link_chars: int) -> None:
        self.blocks += 1
        self.chars += len(text)
        self.link_chars += min(link_chars, len(text))
        self.marks += sum(map(text.count, ".,;:!?。、，"))

    def fused(self) -> float:
        """Return the geometric mean of non-link text length and punctuation count, each in total and per block."""
        length = self.chars - self.link_chars
        n_punct = self.marks + 1
        return (
            (length * (length / self.blocks) * n_punct * (n_punct / self.blocks))
            ** 0.25
            if self.blocks
            else 0.0
        )

    def density(self) -> float:
        """Return the fused score of an average block, which does not grow with the block count."""
        return self.fused() / self.blocks**0.5 if self.blocks else 0.0

    def step(self) -> float:
        if self.parent.in_article:
            return _STEP_IN_ARTICLE
        is_layout_column = self.tag == "td" and self.holds_several
        is_content_section = (
            self.tag == "section" and self.parent.in_main and self.parent.by_headline
        )
        return (
            _STEP_OF_TEXT
            if is_content_section or (self.tag in _TEXT_TAGS and not is_layout_column)
            else _STEP_OF_LAYOUT
        )

    def would_be_furniture(self, tag: str, words: frozenset[str]) -> bool:
        """Return whether a child element is boilerplate, based on its tag and its class, id and role keywords."""
        indicators = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        if self.in_article or self.in_main or (words & _ARTICLE_WORDS):
            # A header here contains the article headline rather than the site name.
            indicators -= {"header"}
        is_comment = tag in ("article", "div", "li") and bool(
            self.words & _COMMENT_SECTION_WORDS
        )
        return bool(indicators) or is_comment or (self.in_article and tag == "article")

    def weight_of_name(self, tag: str, words: frozenset[str]) -> float:
        """Return the ``name_weight`` for a visible child element flagged as boilerplate."""
        if not (self.in_article or self.in_main) or self.would_be_furniture(
            tag, frozenset()
        ):
            return 0.0
        may_be_section = (
            tag == "section"
            or tag in _HEADINGS
            or words - _BOILERPLATE_WORDS - _ARTICLE_WORDS
        )
        return (
            _TOPIC_NAME_WEIGHT
            if may_be_section and not words & _WIDGET_WORDS
            else _WIDGET_NAME_WEIGHT
        )


class _TagPathParser:
    """Parses a page into text ``blocks`` in document order and distinct ``paths``, parents before children."""

    def __init__(self, html: str):
        self.paths, self.blocks = [_TagPath(None, "")], []
        self._path, self._open = self.paths[0], Counter()
        self._texts, self._link_chars = [], 0
        skip_until, in_link = 0, False
        page = Page(f"<html>{html}")
        blocks_before = [0, *accumulate(tag in _BLOCK_TAGS for tag in page.tags)]
        for i, (tag, attributes, text) in enumerate(
            zip(page.tags, page.attributes, page.texts)
        ):
            if (
                tag in _SKIPPED_TAGS or _is_hidden_or_ad(tag, attributes)
            ) and not attributes.endswith("/"):
                skip_until = max(skip_until, page.extent(i).stop)
            if i < skip_until:
                continue
            if tag in _BLOCK_TAGS:
                is_multi_block = (
                    tag in _CONTAINER_TAGS
                    and blocks_before[page.extent(i).stop] - blocks_before[i] > 2
                )
                self._enter(tag, attributes, i if is_multi_block else None)
            elif tag.startswith("/") and self._open[tag[1:]]:
                self._leave(tag[1:])
                in_link = False
            elif tag in ("a", "/a"):
                in_link = "href" in attributes.lower()
            elif tag == "hr":
                self._end_block()
            elif tag in ("br", "/br"):
                self._texts.append(" ")
            if text:
                self._texts.append(decode_entities(text))
                self._link_chars += in_link * len(self._texts[-1].strip())
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self._path.add(text, self._link_chars)
            self.blocks.append((self._path, text))
        self._texts, self._link_chars = [], 0

    def _leave(self, tag: str) -> None:
        self._end_block()
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._path = self._path.tag, self._path.parent
            self._open[closed_tag] -= 1

    def _enter(self, tag: str, attributes: str, position: int | None) -> None:
        self._end_block()
        while self._path.tag == "p" or self._path.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave(self._path.tag)
        parent, (name, words, is_hidden) = self._path, _parse_attributes(attributes)
        is_boilerplate = is_hidden or parent.would_be_furniture(tag, words)
        weight = (
            parent.weight_of_name(tag, words)
            if is_boilerplate and not is_hidden
            else 0.0
        )
        if (
            child_key := (
                tag,
                None if tag == "p" else name or position,
                is_boilerplate,
                weight,
            )
        ) not in parent.children:
            in_article = parent.in_article or tag == "article"
            in_main = parent.in_main or tag == "main"
            tag_hash = hash((parent.shape, tag))
            self.paths.append(
                _TagPath(
                    parent,
                    tag,
                    in_article,
                    is_boilerplate,
                    in_main,
                    words,
                    tag_hash,
                    weight,
                )
            )
            parent.children[child_key] = self.paths[-1]
        self._path = parent.children[child_key]
        self._path.holds_several |= position is not None
        self._open[tag] += 1


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's path segment name, the keywords in its class, id and role, and whether it is hidden."""
    if not attributes:
        return "", frozenset(), False
    classes, element_id, role, style = (
        attribute_value(attributes, key) or ""
        for key in ("class", "id", "role", "style")
    )
    words = {
        word.lower()
        for word in _NAME_WORD.findall(
            _DESCRIPTIVE_CLASS.sub("", f"{classes} {element_id} {role}")
        )
    }
    is_hidden = attribute_value(attributes, "hidden") is not None or bool(
        _INVISIBLE.search(style)
    )
    # Ignore ids containing digits, since they enumerate elements of the same kind.
    return (
        classes or ("" if re.search(r"\d", element_id) else element_id),
        frozenset(words),
        is_hidden,
    )


def _is_hidden_or_ad(tag: str, attributes: str | None) -> bool:
    """Return whether an inline element is hidden or an advert."""
    if (
        not attributes
        or tag in _BLOCK_TAGS
        or tag in ("html", "body")
        or not _HIDDEN_OR_AD_HINT.search(attributes)
    ):
        return False
    _, words, is_hidden = _parse_attributes(attributes)
    return not tag.startswith("/") and (is_hidden or bool(words & _ADVERT_WORDS))


def _find_misclassified_wrapper(paths: list[_TagPath]) -> _TagPath | None:
    """If all prose is flagged as boilerplate, return the largest article-like wrapper, e.g. "content-sidebar"."""
    nearest_boilerplate = {paths[0]: None}
    chars = Counter()
    for path in paths[1:]:
        nearest_boilerplate[path] = wrapper = (
            path if path.is_furniture else nearest_boilerplate[path.parent]
        )
        if (
            wrapper is None
            and path.chars > path.link_chars
            and (path.marks or path.in_article)
        ):
            return None
        if (
            wrapper
            and wrapper.tag not in _BOILERPLATE_TAGS
            and wrapper.words & _ARTICLE_WORDS
        ):
            chars[wrapper] += path.chars - path.link_chars
    return max(
        (wrapper for wrapper in chars if nearest_boilerplate[wrapper.parent] is None),
        key=chars.get,
        default=None,
    )


def _get_article_density(paths: list[_TagPath]) -> float:
    """Return the density of the top-scoring path in <article> or <main>, excluding unambiguous boilerplate."""
    candidates = {paths[0]}
    for path in paths[1:]:
        if path.parent in candidates and (
            not path.is_furniture or path.name_weight == _TOPIC_NAME_WEIGHT
        ):
            candidates.add(path)
    article_paths = (
        path
        for path in paths
        if path in candidates and (path.in_article or path.in_main)
    )
    return max(
        max(article_paths, key=_TagPath.fused, default=paths[0]).density(),
        _SENTENCE_DENSITY,
    )


def _unmark_false_boilerplate(
    paths: list[_TagPath], blocks: list[tuple[_TagPath, str]], threshold: float
) -> None:
    """Unflag elements whose density outweighs their keyword penalty, and sections named after their heading."""
    if not any(path.name_weight for path in paths):
        return
    min_density = threshold * _get_article_density(paths)
    heading_matches = set()
    for path, text in blocks:
        if path.tag in _HEADINGS:
            heading_words = {word.lower() for word in _NAME_WORD.findall(text)}
            heading_matches.update(
                node
                for node in (path, path.parent)
                if len(node.words & heading_words) > 1
            )
    density = Counter()
    chars = Counter()
    link_chars = Counter()
    for path in reversed(paths[1:]):
        density[path] = max(density[path], path.density())
        chars[path] += path.chars
        link_chars[path] += path.chars if 2 * path.link_chars > path.chars else 0
        if path.is_furniture and path.name_weight:
            weight = (
                _WIDGET_NAME_WEIGHT
                if link_chars[path] > _WIDGET_LINK_RATIO * chars[path]
                else path.name_weight
            )
            is_content_section = (
                path in heading_matches and weight == _TOPIC_NAME_WEIGHT
            )
            path.is_furniture = (
                not is_content_section and weight * density[path] <= min_density
            )
        if not path.is_furniture:
            density[path.parent] = max(density[path.parent], density[path])
            chars[path.parent] += chars[path]
            link_chars[path.parent] += link_chars[path]


def _propagate_boilerplate(
    paths: list[_TagPath], blocks: list[tuple[_TagPath, str]], threshold: float
) -> None:
    """Propagate boilerplate flags to descendants. Wrappers around the headline and most of the text are exempt."""
    chars = Counter({path: path.chars for path in paths})
    headline_paths = set()
    for path in reversed(paths[1:]):
        chars[path.parent] += chars[path]
        if path in headline_paths or path.tag in ("h1", "main"):
            headline_paths.update((path, path.parent))
    for path in paths[1:]:
        if path in headline_paths and path.tag != "header":
            path.is_furniture &= (
                chars[path] <= (0.3 if path.tag == "article" else 0.7) * chars[paths[0]]
            )
    _unmark_false_boilerplate(paths, blocks, threshold)
    wrapper = _find_misclassified_wrapper(paths)
    for path in paths[1:]:
        path.is_furniture = path.parent.is_furniture or (
            path.is_furniture and path is not wrapper
        )


def _score_paths(paths: list[_TagPath]) -> None:
    """Assign each path its fused score, weighted by its location in the page."""
    for path in paths:
        if path.tag == "h1" and not path.is_furniture:
            container = path.parent
            is_header = (
                container.tag in ("header", "hgroup") or "header" in container.words
            )
            (container.parent if is_header else container).by_headline = True
    for path in paths:
        if path.parent:
            path.by_headline |= path.parent.by_headline
        weight = (
            _ARTICLE_WEIGHT**path.in_article
            * _MAIN_WEIGHT**path.in_main
            * _HEADLINE_WEIGHT**path.by_headline
        )
        path.score = 0.0 if path.is_furniture else weight * path.fused()


def _smooth_scores(paths: list[_TagPath]) -> None:
    """Propagate maximum scores through the tree with per-edge decay, so short blocks near long ones are retained."""
    for path in reversed(paths[1:]):
        path.parent.score = max(path.parent.score, path.score * path.step())
    for path in paths[1:]:
        path.score = (
            0.0
            if path.is_furniture
            else max(path.score, path.parent.score * path.step())
        )


def _boost_lead_paths(blocks: list[tuple[_TagPath, str]], best_path: _TagPath) -> None:
    """Assign the top score to paths between the headline and ``best_path`` that share its tag sequence."""
    lead_paths = None
    for path, _ in blocks:
        if path is best_path:
            break
        if path.tag == "h1" and not path.is_furniture:
            lead_paths = []
        elif (
            lead_paths is not None
            and path.shape == best_path.shape
            and path.by_headline
            and not path.is_furniture
        ):
            lead_paths.append(path)
    for path in lead_paths or ():
        path.score = best_path.score


def _extract_content_blocks(html: str, threshold: float) -> list[str]:
    page = _TagPathParser(html)
    _propagate_boilerplate(page.paths, page.blocks, threshold)
    _score_paths(page.paths)
    best_path = max(page.paths, key=lambda path: path.score)
    min_score = threshold * best_path.score
    _boost_lead_paths(page.blocks, best_path)
    _smooth_scores(page.paths)

    content_blocks, next_is_content = [], False
    for path, text in reversed(page.blocks):
        is_content_heading = (
            next_is_content and path.tag in _HEADINGS and not path.is_furniture
        )
        if (
            next_is_content := is_content_heading
            or path.score * (1 - path.link_chars / path.chars) > min_score
        ):
            content_blocks.append(text)
    return content_blocks[::-1]


def main_text(html: Column | str, threshold: float = 0.4) -> Column:
    """Extract the main content of each full page as text blocks in document order, separated by blank lines.

    A path is content if its smoothed score exceeds ``threshold`` times the page's top score. A heading is also kept
    if the next block is. Paths that the markup identifies as boilerplate (menus, forms, adverts, comments) score 0.
    Inside <article> or <main>, a boilerplate class, id or role is only a penalty, which dense text can outweigh.
    Character references are decoded and whitespace within a block is collapsed. Malformed or deeply nested markup
    is parsed in linear time. Null pages and pages without content return an empty string.
    """

    @arrow_udf(StringType())
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for pages in slice_by_bytes(batch):
                yield pa.array(
                    [
                        "\n\n".join(_extract_content_blocks(page, threshold))
                        for page in pages.to_pylist()
                    ]
                )

    return extract_main_text(html)
