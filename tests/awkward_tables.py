"""Small synthetic tables, sampled from few values so that ties, nulls, extremes and malformed data are common."""

import json
import random
from datetime import timedelta

from shelfsight.plans.trial import RUN_AT
from tests.support import book_id, day

MAX_LONG = 2**63 - 1
NBSP = "\N{NO-BREAK SPACE}"
TITLES = [
    None,
    "",
    " ",
    "Dune",
    "dune",
    "Đất Rừng Phương Nam",
    f"dat  rung{NBSP}phuong nam ",
    "Cafe\N{COMBINING ACUTE ACCENT} History",
    "Café History",
    "Cafe Histories",
    "Law, {title} & 100% 📚",
    "Law, {title} & 100% \N{FULLWIDTH TILDE}",
    'The "Law"\nof History',
    *[f"History of Law {number}" for number in range(25)],
]
TIMES = [
    None,
    day(-20_500),
    *[
        day(offset)
        for offset in (0, 29, 30, 31, 67.25, 90, 90.01, 90.02, 120, 151, 170)
    ],
    day(90) - timedelta(microseconds=1),
    RUN_AT - timedelta(hours=1),
    RUN_AT - timedelta(minutes=61),
]
PRICES = [
    None,
    0,
    -5,
    1,
    50_000,
    79_950,
    80_000,
    80_001,
    100_000,
    100_000,
    150_000,
    MAX_LONG,
    -MAX_LONG - 1,
]
RATINGS = [
    None,
    0.0,
    -0.05,
    0.04,
    4.1,
    4.2,
    4.45,
    5.0,
    5.2,
    8.5,
    10.0,
    85.0,
    float("nan"),
    float("inf"),
]
OVERVIEWS = [
    None,
    "",
    " ",
    "law",
    "Law and HISTORY, history of the sử.",
    "Nothing that a word list knows about.",
]
KEYWORDS = [
    None,
    [],
    [None],
    [""],
    ["b", "a", "a"],
    ["a", None],
    ["a", "b"],
    ["A", "c"],
    ["c", "d", "📚"],
    ["d", "e"],
]
URLS = [f"https://shop.example/b{number}.html" for number in range(60)]

# Synthetic JSON that is deliberately malformed or of the wrong type.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '[{"title": "x"}]',
    '{"title": "x"',
    '{"title": "x"} thanks',
    "{'title': 'x'}",
]
INVALID_JSON_OBJECTS += [
    '{"title": NaN}',
    '{"title": "x",}',
    '{"title": "x"},{"title": "y"}',
    '{}], "seal": 1}',
]
INVALID_JSON_OBJECTS += ["```json\n{}\n```"]
JSON_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "1",
    "4",
    "4.0",
    "4.5",
    "300.0",
    "3e2",
    "85",
    "-7",
    "1e30",
    str(MAX_LONG),
]
JSON_VALUES += [
    str(MAX_LONG + 1),
    '""',
    '"x"',
    '"300"',
    '"+3"',
    '" 3"',
    '"150.000"',
    '"4,5"',
    '"FALSE"',
    '"4\\n"',
]
JSON_VALUES += ["[]", '["a", "b"]', '["a", null]', "[1]", "[1.0]", "[true]"]
JSON_VALUES += ["{}", '{"a": 1, "b": 2}', '{"b": 2e0, "a": 1}']

PAGE_PARTS = [
    "<h1>Dune &amp; <em>Law</em></h1>",
    "<h1>History of Law 99</h1>",
    "<header>4,5 / 5 (1.2k Reviews) <b>Bán</b> Chạy</header>",
    '<div class="top menu"><div>9.000 đ</div>Top 10</div>',
    '<div class="menu-like">Best Sellers, Top 100</div>',
    "<p>3/10/2021: 85/100 from 5,5tr đánh giá</p>",
    "<p>1.2.3k ratings, 99999999999999999999 reviews, 0 reviews</p>",
    "<p><b>80.000&nbsp;&#8363;</b> <del>100,000 vnd</del></p>",
    "<p>5 đánh giá, 1234567890123456789 đ, 0Đ</p>",
    "<table><tr><th>Author:</th><td></td></tr><tr><th>TÁC GIẢ</th><td>A<br>B</td><td>C</td></tr></table>",
    "<ul><li><b>Pages:</b> about 1,200</li><li>Cover: Bìa Mềm</li><li>Cover: Spiral</li></ul>",
    "<h2>About</h2><p>Law of the law. Is it 4.5? History! And more.</p><p>The end</p>",
    "<h3>About</h3>",
    '<script>let card = "<h1>1/5</h1>";</script><!-- <h1>Draft</h1> -->',
    "<svg><title>Access Denied</title><path/></svg>",
]
ANCHORS = [
    '<a class="card" href="/b1.html?x=1&amp;y=2">',
    "<A HREF=/b1.html CLASS='wide  card'>",
    '<a class="card" href="//shop.example/b2.html#top">',
    '<a class="card" href="b3.html">',
    '<a class="card" href="?sort=price">',
    '<a class="card" href="">',
    '<a class="card">',
    '<a class="cards" href="/p/4">',
    '<!-- <a class="card" href="/b5.html"> --><a>',
    *[f'<a class="next" href="/shelf?page={number}">' for number in range(5)],
    '<a class="next" href="https://other.example/shelf">',
]
LISTING_URLS = [
    *[f"https://shop.example/shelf?page={number}" for number in range(4)],
    "https://other.example/shelf",
]


def _site_config_json(domain, seed_urls, **selectors) -> str:
    return json.dumps(
        {"domain": domain, "seed_urls": seed_urls, "selectors": selectors}
    )


PAGINATION_SELECTORS = {"next_page_button": "a.next"}
SITES = {
    "by class": _site_config_json(
        "shop.example",
        [LISTING_URLS[0], LISTING_URLS[0], None, 7, "x"],
        book_link="a.card",
        **PAGINATION_SELECTORS,
    ),
    "by href": _site_config_json(
        "other.example",
        LISTING_URLS[::4],
        book_link="a[href*='/b'][href*='.html']",
        **PAGINATION_SELECTORS,
    ),
    "odd rule": _site_config_json(
        "shop.example", LISTING_URLS[1:2], book_link="div > a.card", next_page_button=3
    ),
    "no domain": _site_config_json(None, LISTING_URLS, book_link="a.card"),
    "no list": _site_config_json("shop.example", LISTING_URLS[0], book_link="a.card"),
    "no rule": _site_config_json("shop.example", LISTING_URLS),
    "cut off": '{"domain": "shop.example"',
    "missing": None,
}
TERMS = [
    ("author", "label", "author", None),
    ("tác giả", "label", "author", None),
    ("tác giả", "label", "publisher", None),
    ("pages", "label", "page_count", None),
    ("cover", "label", "cover_type", None),
    ("about", "label", "overview", None),
    *[("bìa mềm", "cover", name, None) for name in ("Softback", "Paperback", None)],
    *[(term, "stop", None, None) for term in ("the", "the", "of", None)],
    *[
        ("law", "subject", code, weight)
        for code, weight in [("3", 2), ("3", 2), ("4", 9), ("5", -9), ("6", None)]
    ],
    ("history", "subject", "9", 2),
    ("sử", "subject", "9", 1),
    ("dune", None, "8", 5),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **column_options) -> list[dict]:
        return [
            {
                name: options(index) if callable(options) else rng.choice(options)
                for name, options in column_options.items()
            }
            for index in range(count)
        ]

    def generate_rows_with_duplicates(count: int, **column_options) -> list[dict]:
        rows = generate_rows(count, **column_options)
        return rows + rng.sample(rows, count // 5)

    def make_skewed_sampler(options: list):
        return lambda _: options[3] if rng.random() < 1 / 3 else rng.choice(options)

    def make_json_sampler(valid_payload: dict, corruption_rate: float):
        def sample_json(_) -> str | None:
            if rng.random() < 0.1:
                return rng.choice(INVALID_JSON_OBJECTS)
            fields = [
                f'"{name}": {json.dumps(value)}'
                for name, value in valid_payload.items()
                if rng.random() < 0.9
            ]
            fields += [
                f'"{name}": {rng.choice(JSON_VALUES)}'
                for name in [*valid_payload, "extra"]
                if rng.random() < corruption_rate
            ]
            return "{" + ", ".join(fields) + "}"

        return sample_json

    def make_html_sampler(fragments: list[str], suffix: str = ""):
        def sample_html(_) -> str | None:
            title = rng.choice(
                ["", "<title> A&nbsp;\n book </title>"] * 4
                + ["<title>Just a moment...</title>"]
            )
            body = "".join(
                fragment + suffix
                for fragment in rng.choices(fragments, k=rng.choice([0, 3, 8, 12]))
            )
            return rng.choice(
                [None, ""]
                + [f"<html><head>{title}</head><body>{body}</body></html>"] * 15
            )

        return sample_html

    demand_metrics = {"rating_score": 4.5, "review_count": 4, "is_bestseller": True}
    book_record = {
        "title": "Dune",
        "author": "A",
        "page_count": 3,
        "current_price_vnd": 9,
    }
    book_record |= {"keywords": [], "extracted_at": ""}
    insight = {
        "micro_trends": "",
        "top_acquisition_targets": ["Dune", "dune", "Dune", "?"],
        "strategic_reasoning": " r",
    }
    replies = [
        *generate_rows(
            400,
            task=["extract"],
            subject=[None, *URLS],
            reply_json=make_json_sampler(book_record | demand_metrics, 0.15),
        ),
        *generate_rows(
            120,
            task=["label"],
            subject=TITLES,
            reply_json=make_json_sampler({"udc_code": "3", "udc_name": "Law"}, 0.4),
        ),
        *generate_rows(
            80,
            task=["insight", "other"],
            subject=[None],
            reply_json=make_json_sampler(insight, 0.2),
        ),
    ]
    reply_metadata = generate_rows(
        len(replies),
        reply_id=int,
        replied_at=TIMES,
        metrics_json=make_json_sampler(demand_metrics, 0.5),
    )
    book_ids = [None, "unknown", *map(book_id, TITLES[1::2])]
    duplicate_marker_text = f"BUY: A, BUY: B.{NBSP}REASON:\tr REASON: s\n"
    recommendations = [
        None,
        "",
        " Hold ",
        duplicate_marker_text,
        "REASON:",
        "buy: reason: x",
    ]
    texts = [
        None,
        "",
        " \n\t",
        f" a  b{NBSP}\r\n\n\x1cc\x85\N{LINE SEPARATOR} c\x1f",
        "📚 " * 7_500,
        "📚\n" * 7_501,
    ]
    return {
        "book_observations": generate_rows_with_duplicates(
            400,
            title=make_skewed_sampler(TITLES),
            author=[None, "", "Unknown Author", "Nhiều tác giả", "A", "B"],
            publisher=[None, "", "Gagix Press"],
            publish_date=[None, "", "2021", "03/2021", "2021-02-30"],
            cover_type=[None, "Paperback"],
            page_count=[None, 0, -1, 320, MAX_LONG],
            standard_price_vnd=PRICES,
            current_price_vnd=PRICES,
            overview=OVERVIEWS,
            keywords=KEYWORDS,
            extracted_at=TIMES,
            rating_score=RATINGS,
            review_count=[None, 0, -1, 5, 5, 70, MAX_LONG],
            is_bestseller=[None, False, True],
        )
        + [
            {"title": title, "review_count": 99, "extracted_at": day(180)}
            for title in TITLES[20:28]
        ]
        + generate_rows(
            60,
            title=[f"Tied {number}" for number in range(15)],
            keywords=KEYWORDS,
            rating_score=RATINGS,
        ),
        "crawl_frontier": generate_rows_with_duplicates(
            300,
            url=make_skewed_sampler(URLS),
            domain=[None, "unknown", "shop.example"],
            status=[
                None,
                "",
                "visited",
                "UNVISITED",
                "UNVISITED",
                "UNVISITED",
                "IN_PROGRESS",
                "FAILED",
                "VISITED",
            ],
            discovered_at=TIMES,
            last_visited_at=TIMES[:3],
            retry_count=[None, 0, 2],
        ),
        "book_categories": generate_rows_with_duplicates(
            40,
            book_id=book_ids,
            udc_code=[None, "3", "3", "9", "4", " 3"],
            udc_name=[None, "", "Social Sciences", "Social Sciences", "Literature"],
            categorized_at=TIMES[:4],
        ),
        "purchase_ledger": generate_rows_with_duplicates(
            90,
            title=make_skewed_sampler(TITLES),
            action=[None, "buy", "BUY", "BUY", "RETURN"],
            action_at=TIMES,
        ),
        "library_holdings": generate_rows_with_duplicates(
            16,
            title=[
                *TITLES[:5],
                "History of Lwa 1",
                "cafe history",
                "Law, {title} & 100%",
            ],
            owned_copies=[None, 0, 2],
        ),
        "market_insights": generate_rows_with_duplicates(
            30,
            trending_categories=[None, "a"],
            business_recommendation=recommendations,
            analyzed_at=TIMES,
            insight_id=[None, "1"],
        ),
        "checkout_selection": generate_rows_with_duplicates(
            50, title=TITLES, checked=[None, False, True]
        ),
        "listing_pages": generate_rows(
            30,
            fetch_id=int,
            url=LISTING_URLS,
            fetched_at=TIMES,
            html=make_html_sampler(ANCHORS, "x</a>"),
        ),
        "product_pages": generate_rows(
            150,
            fetch_id=int,
            url=make_skewed_sampler(URLS),
            fetched_at=TIMES[:4],
            html=make_html_sampler(PAGE_PARTS),
        ),
        "model_replies": [
            row | metadata for row, metadata in zip(replies, reply_metadata)
        ],
        "shop_sites": [
            {"site_name": name, "config_json": config} for name, config in SITES.items()
        ],
        "rule_terms": [
            dict(zip(("term", "kind", "maps_to", "weight"), term)) for term in TERMS
        ],
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    }
