"""Small edge-case test datasets. All names, posts, reviews and malformed pages are synthetic."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime
from math import inf, nan

FREE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends\\",
    '\\"',
    "line\nfeed",
    "crlf\r\nend",
    "lone\rreturn",
    "tab\there",
    "#hash",
    "café\xa0au lait",
    "한글 😀",
    "\ufeffmark",
]


def gdp_table(*rows: str, caption: str = "GDP forecast by country") -> str:
    """Build an HTML table from pipe-delimited rows."""
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row.split("|")) + "</tr>"
        for row in rows
    )
    return f"<table><caption>{caption}</caption>{body}</table>"


HEADER = "Country/Territory|IMF(2025)"
_DECOY_TABLE = gdp_table(HEADER, "Decoy|1")
_GDP_HTML = [
    gdp_table(
        "Country/Territory|<a>imf</a><br>(2025)<sup>[1]</sup>|Trade Bank (2024)|STATISTICS UNION",
        "World|9,999,999|1|2",
        "<span></span>&nbsp;<a title='a > b <td>'>Arvia</a>|1,234,567|45,600 (2024)|(a) 7 (b\n)",
        "Borland|7,000<sup>[n <sup>1</sup> 2]</sup>|—N/a|NaN",
        "C&ocirc;te d&#x27;Or|99,996|1d|",
        "ÉLAND|99,994|+5.5|-3",
        "Republic of Arvia|125|1e3|1 000",
        "Arvia|100,000|.5|5.|surplus",
        "Nowhere|100,000",
        "Short",
        "|15",
        "Debt|-1,015",
        "Marked|12 (N/a)",
    ),
    gdp_table(
        HEADER,
        *(
            f"Arvia {n}|{amount}"
            for n, amount in enumerate([70, 60, 50, 40, 10, 10, 5])
        ),
    ),
    gdp_table(
        HEADER,
        "Borland|10",
        "Borland|20",
        "Éland|-10",
        "Éland|-20",
        caption="GDP forecast<i> BY COUNTRY",
    ),
    gdp_table(
        "IMF a|Country/Territory|IMF b|IMF a|Country/Territory",
        "10|X|20|30|Y",
        "10|X|20",
        "10",
    ),
    f"<!-- {_DECOY_TABLE} --><script>'{_DECOY_TABLE}'</script><STYLE>{_DECOY_TABLE}</STYLE>"
    + gdp_table(HEADER, "Other|1", caption="gdp forecast by country")
    + "<TABLE><CAPTION>GDP forecast by country</CAPTION><TR></TR><TR><TH>Country/Territory</TH><TH>IMF</TH></TR>"
    + "<TR><TD>a <!-- x --> b &lt;i&gt; 1 < 2 &amp;amp;</TD><TD>\n\t300,000&nbsp;</TD></TR>",
    gdp_table(HEADER),
    gdp_table(),
    gdp_table("Country/Territory|Fund", "Arvia|5"),
    gdp_table("Country|IMF", "Arvia|5"),
    "<caption>GDP forecast by country</caption><p>no table",
    "",
    None,
]
_GDP_PAGES = [
    *(
        (n, f"u{n % 2}", datetime(2025, 3, 9, 2, 30 - n // 3), 200, html)
        for n, html in enumerate(_GDP_HTML)
    ),
    (50, "u0", datetime(2026, 1, 1), 400, _GDP_HTML[0]),
    (51, "", datetime(2026, 12, 31, 23, 59, 59, 999_999), 399, _GDP_HTML[0]),
]
_COUNTRY_REGIONS = [
    (" arvia ", "arvia", "Europe"),
    ("ARVIA", "^arvia|of.*arvia", "Asia"),
    ("Arvia", None, "Europe"),
    ("Borland", None, None),
    ("Borlandia", r"^(b)or\w+$", "Oceania"),
    ("éland", "(unclosed", "Africa"),
    ("Côte", "CÔTE", "America"),
    ("Other", "*bad", "Africa"),
    ("Nowhere", "nowhere", None),
]


def stars(count) -> str:
    return f"별표 5개 만점에 {count}개를 받았습니다."


def build_review_block_html(
    date_text: str | None, content: str | None, label: str | None = stars(5)
) -> str:
    return (
        '<div class="RHo1pe"><header><img src="a.png">'
        + ("" if label is None else f'<div role="img" aria-label="{label}"></div>')
        + ("" if date_text is None else f'<span class="bp9Aid">{date_text}</span>')
        + "</header>"
        + ("" if content is None else f'<div class="h3YV2d">{content}</div>')
        + "</div>"
    )


REVIEW_DATE_TEXT = "2025년 9월 3일"
_DATE_TEXTS = [
    REVIEW_DATE_TEXT,
    "2025년 09월 03일",
    "2022년 12월 31일",
    "2023년 1월 1일",
    "2025년 9월 22일",
    "2025년 9월 23일",
    "2025년 12월 31일",
    "2026년 1월 1일",
    "2024년 2월 29일",
    "2025년 2월 29일",
    "2025년 13월 1일",
    "25년 9월 3일",
    "0000년 1월 1일",
    "1500년 1월 1일",
    "9999년 12월 31일",
    f"{REVIEW_DATE_TEXT}\n",
    f" {REVIEW_DATE_TEXT}",
    "2025년 009월 3일",
    "２０２５년 9월 3일",
    "2025-09-03",
    "",
    None,
]
_RATING_LABELS = [
    *map(stars, (1, 2, 2.5, 3, 4, 4.5)),
    "3개\xa0받았습니다",
    "Rated 5 of 5",
    "",
    None,
]
_REVIEW_CONTENTS = [
    "오픈채팅이 좋다",
    "오픈 채팅",
    "채팅오픈채팅채팅",
    "광고광고광고",
    "어플광고 화면",
    "갑자기 자기",
    "광고x화면😀화면",
    "오늘 돈",
    "a.b a+b",
    "새 창 the",
    unicodedata.normalize("NFD", "광고가 화면"),
    "화면 " * 3000 + "광고",
]
_RAW_BLOCKS = [
    *(("a", "phone", date_text, stars(5), "광고") for date_text in _DATE_TEXTS),
    *(
        ("a", "tablet", REVIEW_DATE_TEXT, label, f"화면 {n}")
        for n, label in enumerate(_RATING_LABELS)
    ),
    *(
        ("a", device, REVIEW_DATE_TEXT, stars(n), text)
        for text in FREE_TEXTS
        for device in ("phone", "태블릿/1")
        for n in (1, 5)
    ),
    *(("", "", REVIEW_DATE_TEXT, stars(4), text) for text in _REVIEW_CONTENTS),
    *(
        (
            "full",
            "phone",
            REVIEW_DATE_TEXT,
            stars(n % 5 + 1),
            f"{'광고 채팅' if n % 5 < 2 else '화면 오픈'} {n}",
        )
        for n in range(520)
    ),
    ("dead", "watch", "never", None, None),
]
_REVIEW_HTML = [
    "".join(build_review_block_html(date_text, "광고") for date_text in _DATE_TEXTS),
    "".join(
        build_review_block_html(REVIEW_DATE_TEXT, f"화면 {n}", label)
        for n, label in enumerate(_RATING_LABELS)
    ),
    "".join(
        build_review_block_html(REVIEW_DATE_TEXT, text, stars(1)) for text in FREE_TEXTS
    ),
    f"<!-- {build_review_block_html(REVIEW_DATE_TEXT, 'hidden')} --><script>'{build_review_block_html(REVIEW_DATE_TEXT, 'hidden')}'</script>"
    + build_review_block_html(REVIEW_DATE_TEXT, "near miss").replace(
        "RHo1pe", "RHo1pe2"
    )
    + build_review_block_html(
        REVIEW_DATE_TEXT,
        " a<br>b<BR/><b> c </b>&amp;&lt;br&gt;<div>inner</div>after&nbsp;",
    )
    + build_review_block_html(REVIEW_DATE_TEXT, None)
    + '<div class="h3YV2d">outside any block</div>'
    + f"<DIV id=x CLASS='card RHo1pe wide'><div role=img></div><i aria-label='{stars(2)}'></i>"
    + f'<span class="bp9Aid-r">2026년 7월 1일</span><span class=bp9Aid>{REVIEW_DATE_TEXT}</span><div class="h3YV2d">x</div></DIV>'
    + f'<div class="RHo1pe"><img aria-label="{stars(2)}"><p><span class="bp9Aid">{REVIEW_DATE_TEXT}</p><div class="h3YV2d">cut',
    "".join(
        build_review_block_html(
            REVIEW_DATE_TEXT,
            f"{'광고' if n % 2 else '화면'} {n}",
            stars(1 if n % 2 else 5),
        )
        for n in range(510)
    ),
    "",
    None,
]
_LEXICON = [
    *(
        (form, "NNG")
        for form in (
            "오픈",
            "채팅",
            "광고",
            "광고",
            "어플",
            "자기",
            "오늘",
            "돈",
            "a.b",
            "새 창",
            "",
        )
    ),
    ("화면", "NNP"),
    ("오픈채팅", "USER"),
    ("어플", "EXCLUDED"),
    ("오늘", "STOP_KO"),
    ("오늘", "MAG"),
    ("갑자기", "MAG"),
    ("이", "JKS"),
    ("가", "JKS"),
    ("좋", "VA"),
    ("다", "EF"),
    *((form, "STOP_EN") for form in ("the", "the", "a", "don't", "And")),
]

_TWEET_TEXTS = [
    *FREE_TEXTS,
    "@sam Loving #Day2 http://x.example/a !!",
    "Don't stop &amp; well-made",
    "HTTP://X.EXAMPLE",
    "@éa café",
    "@abchttp://x.example b",
    "xhttpy http www. www.a and @ @http",
    "\u212aelvin İx",
    "123 !!!",
    "one\u2003two\x85three\x1cfour",
    "the a the",
    "ice the cream",
    "long " * 2000 + "end",
]
_TWEET_TIMESTAMPS = [
    "Tue Apr 01 04:53:30 PDT 2025",
    "Mon Feb 30 00:00:00 PDT 2025",
    "Tue Apr 01",
    "",
    None,
]
_TWEETS = [
    *(
        (n - 3, n % 2 * 4, _TWEET_TIMESTAMPS[n % 5], "NO_QUERY", f"user{n % 7}", text)
        for n, text in enumerate(_TWEET_TEXTS)
    ),
    *[(100, 4, _TWEET_TIMESTAMPS[0], None, "", "ice cream is lovely today")] * 40,
    *(
        (
            200 + n,
            0,
            "Sun Dec 31 99:99:99 UTC 2023",
            "",
            None,
            "flat tyre is awful today",
        )
        for n in range(40)
    ),
    (300, 2, None, None, "neutral", "so so"),
    (301, None, None, None, None, None),
]

_DOCUMENT_TEXTS = [
    *FREE_TEXTS,
    "Cat cats cat's CATS' dogs glass glas bus bu",
    "The the's 2024 42nd x é _ __ it's's",
    "cats\u3000one",
]

_CARS = [
    (9, 'Comet, "GT"', 1.0, 4, 0.0, 100, 0.1, 2.0, nan, 0, 0, 3, 1, 4, None),
    (2, "", 2.0, 6, -0.0, 150, 0.1, 2.5, inf, 0, 1, 4, None, 4, None),
    (7, None, 3.0, 8, 0.3, None, 0.1, 3.5, -inf, 1, 1, 5, None, 4, None),
    (-1, "comet", 4.0, None, 1.0, 300, 0.1, None, 17.0, None, None, 6, None, 4, None),
    (3, "Comet", nan, 4, 0.7, 100, 0.1, 1e9, None, 0, 7, None, 2, 4, None),
    (4, "Comet", None, 4, None, 100, 0.1, 2.0, None, 0, 0, 3, None, None, None),
    (5, "Comet", inf, 4, 0.1, 90, 0.1, 2.1, None, 0, 0, 3, None, 4, None),
]

_NAMES = [
    "Alder Pantry",
    "alder pantry",
    "Älder",
    "älder",
    "Birchs",
    "bs",
    "fern",
    "Gorse",
    "rook",
    "a\nb",
    "ab",
    "😀r",
    "100%_or",
    "La Casa",
    "O'Varn & Sons",
    "x' OR '1'='1",
    "Alder Pantry",
    "",
    None,
]
_LOCATIONS = [
    ("Berlin", "Germany"),
    ("London", "UK"),
    ("LÖNDON", "Spain"),
    (None, "Germany"),
    ("Paris", None),
    ("Rio de Janeiro", "Brazil"),
    ("", "Mexico"),
    ("Berlin", "SPAIN"),
    ("Oslo", "Norway"),
    (None, "Germany "),
]
_PRICES = [
    0.0,
    9.99,
    10.0,
    19.99,
    20.0,
    20.0,
    22.0,
    50.0,
    50.01,
    -1.0,
    None,
    nan,
    inf,
    -inf,
]
_PRODUCT_NAMES = [
    "Geitost",
    "Geitos",
    "Louisiana Hot Spiced Okra",
    "Louisiana Hot Spiced Okra ",
    "geitost",
    "",
    None,
]
_ORDER_DATES = [
    date(1996, 6, 30),
    date(1996, 7, 1),
    date(1996, 7, 31),
    date(1996, 8, 1),
    None,
]

EDGE_CASE_ROWS = {
    "gdp_pages": _GDP_PAGES,
    "country_regions": _COUNTRY_REGIONS,
    "review_blocks": [
        (n - 5, *block) for n, block in reversed(list(enumerate(_RAW_BLOCKS)))
    ],
    "review_pages": [
        (n, "a", "phone" if n < 9 else "tablet", datetime(2026, 7, 1), html)
        for n, html in enumerate(_REVIEW_HTML * 2)
    ],
    "lexicon": _LEXICON,
    "tweets": _TWEETS,
    "documents": [
        (n, text, ["en", None][n % 2], "made", 0)
        for n, text in enumerate([*_DOCUMENT_TEXTS, "x"] * 2)
    ],
    "cars": _CARS,
    "shop_customers": [
        (
            n,
            _NAMES[n % 19],
            [None, "", "Kit"][n % 3],
            [None, "1 Way"][n % 2],
            city,
            "01",
            country,
        )
        for n in range(-2, 68)
        for city, country in [_LOCATIONS[n % 10]]
    ],
    "shop_suppliers": [
        (20 - n, _NAMES[-(n % 4)], [None, "Kit"][n % 2], *_LOCATIONS[n % 10])
        for n in range(14)
    ],
    "shop_products": [
        (
            n,
            _PRODUCT_NAMES[n % 7],
            [20, 19, 16, 99, None][n % 5],
            [1, 4, None][n % 3],
            price,
        )
        for n, price in enumerate(_PRICES)
    ],
    "shop_orders": [
        *((n, [0, 16, 18][n % 3], 1, _ORDER_DATES[n % 5], None) for n in range(36)),
        *((100 + n, n * 10, None, None, 1) for n in range(8)),
        (200, None, 1, date(1997, 1, 1), 1),
        (201, 999, 1, date(1996, 7, 4), 1),
    ],
    "shop_order_details": [
        *((n % 9, n % 13, [10, 100, None, 1][n % 4]) for n in range(40)),
        *((100 + n, 4, min(n, 3)) for n in range(8)),
        (1, 2, 2_000_000_000),
        (1, 2, 2_000_000_000),
        (1, None, 5000),
        (None, 3, 10),
        (999, 99, 10),
        (30, None, None),
    ],
}
