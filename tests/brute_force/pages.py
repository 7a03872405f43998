"""Page texts, links and book records from a document tree built by the standard library's parser."""

import re
from collections import Counter, deque
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from itertools import groupby
from unicodedata import category

from tests.support import run_sql_definition, read_rows

INLINE_TAGS = {"a", "b", "i", "u", "em", "strong", "span", "small", "del", "img"}
NON_RENDERED_TAGS = {"script", "style", "iframe", "svg"}
ATTRIBUTE_FIELDS = ["author", "publisher", "publish_date", "cover_type", "page_count"]
BOOK = [
    "title",
    *ATTRIBUTE_FIELDS,
    "standard_price_vnd",
    "current_price_vnd",
    "overview",
    "keywords",
]
BOOK += ["rating_score", "review_count", "is_bestseller"]


class Element:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []
        self.classes = (self.attributes.get("class") or "").split()

    def find(self, tag, skip=None):
        for child in self.children:
            if isinstance(child, Element) and child.tag != skip:
                yield from [child] if child.tag == tag else child.find(tag, skip)

    def pruned(self):
        kept = Element(self.tag)
        for child in self.children:
            if isinstance(child, str):
                kept.children.append(child)
            elif not (
                child.tag
                in NON_RENDERED_TAGS | {"nav", "footer", "img", "header", "aside"}
                or {"menu", "header"} & set(child.classes)
                or child.attributes.get("id") == "header"
            ):
                kept.children.append(child.pruned())
        return kept


class HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("root")
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if (
            self.path[-1].tag == "p"
            and tag not in INLINE_TAGS | {"br"}
            or self.path[-1].tag == tag == "li"
        ):
            self.path.pop()
        self.path[-1].children.append(element := Element(tag, attrs))
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.path[-1].children.append(data)


def _flatten_text(node, markdown, marker=""):
    """The text with a NUL at each line end, followed by the next line's marker and a SOH."""
    if isinstance(node, str):
        return node
    inner = marker
    if markdown and re.fullmatch("h[1-6]", node.tag):
        inner = "#" * int(node.tag[1]) + " "
    elif markdown and node.tag == "li":
        inner = marker or "- "
    text = (
        ""
        if node.tag in NON_RENDERED_TAGS
        else "".join(_flatten_text(child, markdown, inner) for child in node.children)
    )
    if markdown and node.tag == "tr":
        cells = [
            " ".join(extract_lines(cell))
            for cell in node.children
            if isinstance(cell, Element)
        ]
        return f"\0| {' | '.join(cells)} \1{'|' * any(cells)}\0{marker}\1"
    if node.tag in INLINE_TAGS:
        return text
    return f" {text} " if node.tag in ("td", "th") else f"\0{inner}\1{text}\0{marker}\1"


def extract_lines(node, markdown=False):
    marked = [
        line.split("\1") for line in ("\1" + _flatten_text(node, markdown)).split("\0")
    ]
    return [marker + " ".join(text.split()) for marker, text in marked if text.strip()]


def _in_word(character):
    return category(character)[0] in "LM" or category(character) == "Nd"


def tokenize(text):
    return ["".join(run).lower() for is_word, run in groupby(text, _in_word) if is_word]


def normalize_rating(rating):
    if rating is None:
        return None
    scaled = Decimal(repr(rating)) / (20 if rating > 10 else 2 if rating > 5 else 1)
    return float((scaled * 10).to_integral_value(ROUND_HALF_UP) / 10)


def _find_numbers(text):
    return [
        (found[0], text[found.end() :].lower())
        for found in re.finditer(r"[0-9]+(?:[.,][0-9]+)*", text)
    ]


def extract_amounts(text):
    priced = [
        number
        for number, rest in _find_numbers(text)
        if re.match(r" ?(đ|₫|vnd)(?![^\W\d_])", rest)
    ]
    digits = [re.sub("[.,]", "", number) for number in priced]
    return [int(value) for value in digits if len(value) <= 18][:2]


def reviews(text):
    for number, rest in _find_numbers(text):
        found = re.match("(k|tr|m|) (review|rating|đánh giá)", rest)
        if not found or found[1] and len(re.findall("[.,]", number)) > 1:
            continue
        factor = {"k": 10**3, "tr": 10**6, "m": 10**6}.get(found[1])
        count = (
            int(Decimal(number.replace(",", ".")) * factor)
            if factor
            else int(re.sub("[.,]", "", number))
        )
        if count < 2**63:
            return count
    return None


def rating(text):
    found = re.search(
        r"(?<![0-9/])([0-9]+([.,][0-9]+)?) ?/ ?(100|10|5)(?![0-9/])", text
    )
    return found and float(found[1].replace(",", "."))


def badge(text):
    padded = f" {text.lower()} "
    found = re.finditer("best seller|top 10|bán chạy", padded)
    return (
        any(
            not _in_word(padded[at.start() - 1]) and not _in_word(padded[at.end()])
            for at in found
        )
        or None
    )


def parse_page(fetch, terms):
    """Everything that any page query says about one fetch."""

    def meanings(kind, term):
        return [
            row["maps_to"]
            for row in terms
            if row["kind"] == kind and row["term"] == term
        ]

    root = HtmlTreeParser(fetch["html"] or "").root
    body = next(root.find("body"), root)
    title = next(root.find("title", skip="svg"), None)
    markdown = "\n".join(extract_lines(body.pruned(), True))[:15_000]
    snapshot = "\n".join(extract_lines(body))[:8_000]
    texts = {
        "markdown": markdown,
        "snapshot": snapshot,
        "pruned_text": "\n".join(extract_lines(body.pruned())),
    }
    page = fetch | (dict.fromkeys(texts) if fetch["html"] is None else texts)
    page["page_title"] = title and " ".join(extract_lines(title))
    page["blocked"] = bool(
        re.search("Just a moment|Access Denied|Cloudflare", page["page_title"] or "")
    )

    facts, description, describing = {}, None, False
    for line in markdown.split("\n"):
        if line.startswith("# "):
            facts.setdefault("title", line[2:])
        label, _, value = (
            line[2:-2].partition("|")
            if line.startswith("| ")
            else line[2:].partition(":")
        )
        if line[:2] in ("| ", "- ") and value.strip():
            for field in meanings("label", label.strip().lower().removesuffix(":")):
                facts.setdefault(field, value.strip())
        if heading := re.fullmatch("#{1,6} (.*)", line):
            describing = description is None and "overview" in meanings(
                "label", heading[1].lower()
            )
            description = "" if describing else description
        elif describing:
            description = f"{description} {line}".strip()
    page |= {name: facts.get(name) for name in ["title", *ATTRIBUTE_FIELDS]}
    digits = re.search("[0-9]+", page["page_count"] or "")
    page["page_count"] = int(digits[0]) if digits and len(digits[0]) <= 18 else None
    covers = filter(None, meanings("cover", (page["cover_type"] or "").lower()))
    page["cover_type"] = min(covers, default=page["cover_type"])

    description = description or ""
    ends = [found.end() for found in re.finditer("[.!?](?= |$)", description)]
    page["overview"] = (
        description[: ends[2]] if len(ends) > 2 else description
    ) or None
    counts = Counter(
        word for word in tokenize(description) if not meanings("stop", word)
    )
    page["keywords"] = sorted(counts, key=lambda word: (-counts[word], word))[:5]

    prices = extract_amounts(markdown)
    page |= {
        "standard_price_vnd": max(prices, default=None),
        "current_price_vnd": min(prices, default=None),
    }
    merged = {}
    for read in (rating, reviews, badge):
        core, sidecar = read(markdown), read(snapshot)
        page |= {f"core_{read.__name__}": core, f"sidecar_{read.__name__}": sidecar}
        merged[read] = sidecar if core is None else core
    demand = normalize_rating(merged[rating]), merged[reviews], bool(merged[badge])
    return page | dict(zip(BOOK[-3:], demand))


def read_pages(data_dir):
    terms = [
        row for row in read_rows(data_dir, "rule_terms") if row["kind"] != "subject"
    ]
    return [parse_page(fetch, terms) for fetch in read_rows(data_dir, "product_pages")]


def extract(queue, pages):
    def age(page):
        return page["fetched_at"] is not None, page["fetched_at"] or 0, page["fetch_id"]

    newest = {page["url"]: page for page in sorted(pages, key=age)}
    results = []
    for entry in queue:
        page = newest.get(entry["url"], {})
        problems = {
            "no_page": page.get("html") is None,
            "blocked": page.get("blocked"),
            "empty": page.get("markdown") == "",
            "no_title": page.get("title") is None,
        }
        reason = next((name for name, applies in problems.items() if applies), None)
        retry_count = (entry["retry_count"] or 0) + bool(reason)
        outcome = {
            "status": "FAILED" if reason else "VISITED",
            "retry_count": retry_count,
        }
        book = {name: None if reason else page[name] for name in BOOK}
        results.append({"url": entry["url"], "reason": reason} | outcome | book)
    return results


def _extract_anchors(fetch):
    return list(HtmlTreeParser(fetch["html"] or "").root.find("a"))


def _matching_hrefs(fetch, rule):
    parts = re.findall(r"\[href\*='(.*?)'\]", rule or "")
    return [
        anchor.attributes.get("href")
        for anchor in _extract_anchors(fetch)
        if rule in [f"a.{name}" for name in anchor.classes]
        or (
            parts
            and all(part in (anchor.attributes.get("href") or "") for part in parts)
        )
    ]


def _to_absolute_url(href, domain):
    return (
        "https:" + href
        if href[:2] == "//"
        else f"https://{domain}{href}" if href[0] == "/" else href
    )


def read_listings(data_dir):
    """The rows of every query on listing pages, by query name."""
    seeds = run_sql_definition(data_dir, "site_seeds")
    fetches = {}
    for fetch in read_rows(data_dir, "listing_pages"):
        fetches.setdefault(fetch["url"], []).append(fetch)
    links, events, report = [], [], []
    for seed in seeds:
        for fetch in fetches.get(seed["seed_url"], [{"fetch_id": None, "html": None}]):
            origin = {"site_name": seed["site_name"], "fetch_id": fetch["fetch_id"]}
            matched = _matching_hrefs(fetch, seed["link_rule"])
            links += [
                origin | {"link_no": place, "href": href}
                for place, href in enumerate(filter(None, matched), 1)
            ]
            urls = {
                _to_absolute_url(href, seed["domain"]).partition("?")[0]
                for href in matched
                if href
            } - {""}
            event = {
                "domain": seed["domain"],
                "status": "UNVISITED",
                "last_visited_at": None,
                "retry_count": 0,
            }
            events += [
                origin | event | {"url": url, "discovered_at": fetch["fetched_at"]}
                for url in urls
            ]
            hrefs = [
                anchor.attributes.get("href") or ""
                for anchor in _extract_anchors(fetch)
            ]
            samples = (
                []
                if matched
                else [href for href in hrefs if re.search(r"[.]html|/p|spid", href)][:5]
            )
            counts = {
                "matched_anchors": len(matched),
                "link_count": len(urls),
                "sample_hrefs": samples,
            }
            report.append(origin | counts | {"seed_url": seed["seed_url"]})

    reached = {}
    waiting = deque((seed, seed["seed_url"], 0) for seed in seeds)
    while waiting:
        site, url, depth = waiting.popleft()
        if (site["site_name"], url) not in reached:
            fetch_count = len(fetches.get(url, []))
            found = {
                "site_name": site["site_name"],
                "url": url,
                "depth": depth,
                "fetch_count": fetch_count,
            }
            reached[site["site_name"], url] = found
            onward = [
                href
                for fetch in fetches.get(url, [])
                for href in _matching_hrefs(fetch, site["next_rule"])
            ]
            waiting.extend(
                (site, _to_absolute_url(href, site["domain"]), depth + 1)
                for href in onward
                if href
            )
    walk = list(reached.values())
    return {
        "listing_links": links,
        "harvest_links": events,
        "link_rule_report": report,
        "pagination_walk": walk,
    }
