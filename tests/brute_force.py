"""Brute-force reference implementations of jobs that SQL cannot express, using the standard library HTML parser."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace

import numpy as np

from tests.support import records


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def find(self, *tags, css_class=None):
        return [
            element
            for element in self.descendants()
            if element.tag in tags
            and css_class in (None, *(element.attributes.get("class") or "").split())
        ]

    def texts(self, exclude_tag=None):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag == "br":
                yield "\n"
            elif child.tag not in (exclude_tag, "script", "style"):
                yield from child.texts(exclude_tag)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("", [], None)

    def handle_starttag(self, tag, attrs):
        self.open.children.append(Element(tag, attrs, self.open))
        if tag not in ("br", "img", "meta"):
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = element.parent
        self.open = element.parent if element else self.open

    def handle_comment(self, data):
        self.open.children.append(Element("", [], self.open))

    def handle_data(self, data):
        if self.open.children and isinstance(self.open.children[-1], str):
            self.open.children[-1] += data
        else:
            self.open.children.append(data)


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def gdp_table(html: str | None) -> tuple[str | None, list[list[str]]]:
    """Return the caption and rows of the GDP forecast table."""
    for caption in parse_html(html).find("caption"):
        text = "".join(map(str.strip, caption.texts()))
        if (
            caption.parent.tag == "table"
            and "GDP forecast" in text
            and "by country" in text.lower()
        ):
            rows = (row.find("th", "td") for row in caption.parent.find("tr"))
            return text, [
                ["".join(map(str.strip, cell.texts("sup"))) for cell in row]
                for row in rows
                if row
            ]
    return None, []


@cache
def gdp_pages(data_dir: str) -> list[SimpleNamespace]:
    pages = records(data_dir, "gdp_pages")
    for page in pages:
        page.caption, rows = gdp_table(page.html if page.http_status < 400 else None)
        page.header = rows[0] if rows else []
        page.records = [dict(zip(page.header, cells)) for cells in rows[1:]]
    return pages


def find_header_by_prefix(page, prefix: str) -> str | None:
    return next(
        (name for name in page.header if name.lower().startswith(prefix.lower())), None
    )


def amount(cell: str | None) -> float | None:
    cleaned = re.sub(r"(?s)\(.*?\)|,", "", cell or "").strip()
    return (
        float(cleaned)
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cleaned) and "N/a" not in cell
        else None
    )


def _matches(pattern: str | None, name: str) -> bool:
    try:
        return pattern is not None and bool(re.search(pattern, name, re.IGNORECASE))
    except re.error:
        return False


@cache
def _load_region_lookup(data_dir: str) -> list[SimpleNamespace]:
    return [
        row for row in records(data_dir, "country_regions") if row.region is not None
    ]


@cache
def region_of(data_dir: str, country: str) -> tuple[str, str | None, str]:
    by_alias = [
        row.region
        for row in _load_region_lookup(data_dir)
        if row.country_alias.strip().lower() == country.lower()
    ]
    by_pattern = [
        row.region
        for row in _load_region_lookup(data_dir)
        if _matches(row.name_pattern, country)
    ]
    for match_type, regions in (("alias", by_alias), ("pattern", by_pattern)):
        if regions:
            return match_type, min(regions), min(regions)
    return "none", None, country


def economies(data_dir: str, page) -> list[tuple[str, str, float]]:
    """Return (country, region, GDP) for each valid row of a page, sorted by GDP descending."""
    rows = []
    for record in page.records:
        country = record.get("Country/Territory")
        gdp_millions = amount(record.get(find_header_by_prefix(page, "IMF")))
        if country not in (None, "World") and gdp_millions is not None:
            rows.append(
                (
                    country,
                    region_of(data_dir, country)[2],
                    round(gdp_millions / 1000 * 100) / 100,
                )
            )
    return sorted(rows, key=lambda row: -row[2])


def top_five_mean_by_region(
    rows: list[tuple[str, str, float]],
) -> list[tuple[str, int, float]]:
    """Return (region, count, mean) over the first five GDP values of each region, in report order."""
    gdps_by_region = defaultdict(list)
    for _, region, gdp in rows:
        gdps_by_region[region].append(Decimal(repr(gdp)))
    means = [
        (
            region,
            len(gdps[:5]),
            float(
                (sum(gdps[:5]) / len(gdps[:5])).quantize(Decimal(".01"), ROUND_HALF_UP)
            ),
        )
        for region, gdps in gdps_by_region.items()
    ]
    return sorted(means, key=lambda row: (-row[2], row[0]))


def _get_pages_by_fetch_time(data_dir: str) -> list[SimpleNamespace]:
    return sorted(gdp_pages(data_dir), key=lambda page: (page.fetched_at, page.page_id))


def get_latest_figures(data_dir: str) -> list[tuple]:
    figures = {
        (page.url, country): (region, gdp, page.page_id, page.fetched_at)
        for page in _get_pages_by_fetch_time(data_dir)
        for country, region, gdp in reversed(economies(data_dir, page))
    }
    return [(*key, *figure) for key, figure in figures.items()]


def get_current_reports(data_dir: str) -> list[tuple]:
    latest_page_by_url = {
        page.url: page
        for page in _get_pages_by_fetch_time(data_dir)
        if economies(data_dir, page)
    }
    return [
        (url, region, page.page_id, mean)
        for url, page in latest_page_by_url.items()
        for region, _, mean in top_five_mean_by_region(economies(data_dir, page))
    ]


def _parse_date(text: str) -> date | None:
    match = re.fullmatch("([0-9]{4})년 ([0-9]{1,2})월 ([0-9]{1,2})일", text)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_review_blocks(html: str | None) -> list[tuple[int, date, float | None, str]]:
    """Return (block index, date, rating, content) for each valid review block on a page."""
    blocks = []
    for block_index, block in enumerate(
        parse_html(html).find("div", css_class="RHo1pe")
    ):
        date_spans = block.find("span", css_class="bp9Aid")
        content_divs = block.find("div", css_class="h3YV2d")
        labels = [
            label
            for element in block.descendants()
            for label in [element.attributes.get("aria-label") or ""]
            if "별표" in label
            or (element.tag, element.attributes.get("role")) == ("div", "img")
        ]
        ratings = re.findall(
            r"([0-9]+(?:\.[0-9]+)?)개를?\s*받았습니다", labels[0] if labels else ""
        )
        if (
            date_spans
            and content_divs
            and (review_date := _parse_date("".join(date_spans[0].texts()).strip()))
        ):
            blocks.append(
                (
                    block_index,
                    review_date,
                    float(ratings[0]) if ratings else None,
                    "".join(content_divs[0].texts()).strip(),
                )
            )
    return blocks


@cache
def page_reviews(data_dir: str) -> list[tuple]:
    return sorted(
        (page.page_id, block_index, page.app_id, page.device, *fields)
        for page in records(data_dir, "review_pages")
        for block_index, *fields in parse_review_blocks(page.html)
    )


def collected(reviews: list[tuple], quota: int = 500) -> list[tuple]:
    """Return up to ``quota`` deduplicated reviews per app, device and period, with the period before the content."""
    period_starts = {
        date(2026, 1, 1): "원복_완료_후",
        date(2025, 9, 23): "개편_직후_반발",
        date(2023, 1, 1): "개편_이전",
    }
    groups = defaultdict(dict)
    for *source_position, app, device, review_date, rating, content in reviews:
        if period := next(
            (label for start, label in period_starts.items() if review_date >= start),
            None,
        ):
            row = (*source_position, app, device, review_date, rating, period, content)
            groups[app, device, period].setdefault((review_date, content), row)
    return [row for group in groups.values() for row in list(group.values())[:quota]]


@cache
def _load_lexicon(data_dir: str) -> tuple[dict[str, set[str]], int]:
    tags = defaultdict(set)
    for row in records(data_dir, "lexicon"):
        if row.form and row.tag != "STOP_EN":
            tags[row.form].add(row.tag)
    return dict(tags), max(map(len, tags), default=0)


def extract_review_terms(data_dir: str, content: str) -> list[str]:
    (tags, max_form_length), terms, offset = _load_lexicon(data_dir), [], 0
    while offset < len(content):
        candidates = (
            content[offset : offset + length]
            for length in range(max_form_length, 0, -1)
        )
        form = next(
            (candidate for candidate in candidates if candidate in tags),
            content[offset],
        )
        if (
            len(form) > 1
            and tags[form] & {"NNG", "NNP", "USER"}
            and not tags[form] & {"EXCLUDED", "STOP_KO"}
        ):
            terms.append(form)
        offset += len(form)
    return terms


def _compute_z_scores(counts: np.ndarray) -> np.ndarray:
    """Compute log-odds z-scores with a Dirichlet prior from a count matrix with one row per group."""
    prior = 200 * counts.sum(axis=0) / counts.sum()
    group_counts = counts + prior
    rest_counts = counts.sum(axis=0) - counts + prior
    group_logit, rest_logit = (
        np.log(x / (x.sum(axis=1, keepdims=True) - x))
        for x in (group_counts, rest_counts)
    )
    return (group_logit - rest_logit) / np.sqrt(1 / group_counts + 1 / rest_counts)


def compute_study_terms(data_dir: str, reviews: list[tuple]) -> list[tuple]:
    term_counts_by_app = defaultdict(lambda: defaultdict(Counter))
    review_counts = Counter()
    rows = []
    for *_, app, _, _, rating, period, content in reviews:
        if rating is not None and not 2 < rating < 4:
            group = (period, "positive" if rating >= 4 else "negative")
            term_counts_by_app[app][group].update(
                extract_review_terms(data_dir, content)
            )
            review_counts[app, group] += 1
    for app, groups in term_counts_by_app.items():
        groups = {group: counts for group, counts in groups.items() if counts}
        terms = sorted(set().union(*groups.values()))
        if len(groups) > 1 and len(terms) > 1:
            scores = _compute_z_scores(
                np.array(
                    [[counts[term] for term in terms] for counts in groups.values()]
                )
            )
            for (group, counts), z_scores in zip(groups.items(), scores.tolist()):
                top_terms = sorted(
                    (-score, term)
                    for score, term in zip(z_scores, terms)
                    if score > 1.96
                )[:100]
                for score, term in top_terms:
                    rows.append(
                        (
                            app,
                            *group,
                            term,
                            counts[term],
                            -score,
                            score / top_terms[0][0],
                            review_counts[app, group],
                        )
                    )
    return rows


def text_rank(term_lists: list[list[str]]) -> list[tuple[str, int, float]]:
    """Return (term, weighted degree, TextRank score) for each term by solving the linear system directly."""
    edges = [
        pair
        for terms in term_lists
        for pair in zip(terms, terms[1:])
        if pair[0] != pair[1]
    ]
    term_index = {
        term: i
        for i, term in enumerate(sorted({term for pair in edges for term in pair}))
    }
    weights = np.zeros((len(term_index), len(term_index)))
    for src, dst in edges:
        weights[term_index[src], term_index[dst]] += 1
    weights += weights.T
    degrees = weights.sum(axis=0)
    restart = np.full(len(term_index), 0.15 / (len(term_index) or math.inf))
    scores = np.linalg.solve(
        np.eye(len(term_index)) - 0.85 * weights / degrees, restart
    )
    return list(zip(term_index, degrees.astype(int).tolist(), scores.tolist()))


def collocations(
    texts: list[tuple], stop_words: list[str | None], min_score: float
) -> list[tuple]:
    """Return (group, first term, second term, count, log-likelihood score) for each collocation.

    A null token counts as a unigram but cannot be the second term of a bigram.
    """
    stop_word_set = set(stop_words) - {None}
    unigram_counts = Counter(
        (group, term)
        for group, tokens in texts
        for term in tokens or []
        if term not in stop_word_set
    )
    group_totals = Counter(group for group, _ in unigram_counts.elements())
    bigram_counts = Counter(
        (group, *pair)
        for group, tokens in texts
        if tokens
        for pair in zip(tokens, tokens[1:])
    )
    rows = []
    for (group, first, second), k in bigram_counts.items():
        a, b, n = (
            unigram_counts[group, first],
            unigram_counts[group, second],
            group_totals[group],
        )
        if second is not None and b > 0 and 0 < a < n:
            cells = [
                (k, a * b),
                (a - k, a * (n - b)),
                (b - k, (n - a) * b),
                (n - a - b + k, (n - a) * (n - b)),
            ]
            score = 2 * sum(
                observed * math.log(observed * n / margins)
                for observed, margins in cells
                if observed > 0
            )
            if score > min_score:
                rows.append((group, first, second, k, score))
    return rows
