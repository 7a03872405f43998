"""Arrow UDFs for HTML parsing. Each page is parsed once for all requested text fields."""

import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfsight import schemas
from shelfsight.functions import markup
from shelfsight.functions.markup import CELL_TAGS, END, START, TEXT, Event
from shelfsight.functions.text import WHITE_SPACE

# Tags, classes and id that identify boilerplate, i.e. elements that never describe the product.
BOILERPLATE_TAGS = frozenset(
    {"script", "style", "nav", "footer", "img", "header", "aside", "iframe", "svg"}
)
BOILERPLATE_CLASSES = frozenset({"menu", "header"})
BOILERPLATE_ID = "header"

INVISIBLE_TAGS = frozenset({"script", "style", "iframe", "svg"})
INLINE_TAGS = frozenset("a b i u em strong span small del img".split())
HEAD_TAGS = frozenset(
    "html head base link meta noscript script style template title".split()
)
MARKDOWN_PREFIXES = {f"h{level}": "#" * level + " " for level in range(1, 7)}
# Approximate characters per chunk. Bounds memory, since a Python string can take up to 4x the page's encoded size.
CHUNK_CHARS = 256 * 1024

_LINE_BREAK_SENTINEL = "\0"
_WHITESPACE_PATTERN = re.compile(
    f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]"
)
# Prefilter: attributes that do not match cannot mark boilerplate, so they need not be parsed.
_BOILERPLATE_HINT_PATTERN = re.compile(
    "|".join({*BOILERPLATE_CLASSES, BOILERPLATE_ID, "&#"})
)
_CLASS_NAME_PATTERN = re.compile(r"[^ \t\n\f\r]+")


def _collapse_whitespace(fragments: Iterable[str]) -> str:
    return _WHITESPACE_PATTERN.sub(" ", "".join(fragments)).strip(" ")


def _extract_title(events: Sequence[Event]) -> str | None:
    svg_depth = 0
    for index, (kind, name, _) in enumerate(events):
        if name == "svg":
            svg_depth += (kind == START) - (kind == END)
        elif kind == START and name == "title" and not svg_depth:
            return _collapse_whitespace([events[index + 1][1]])
    return None


def _get_body_events(events: Sequence[Event]) -> Sequence[Event]:
    """Return the events starting at the first tag or text that cannot belong to ``<head>``."""
    in_raw_text = False
    for index, (kind, value, _) in enumerate(events):
        if kind != TEXT and value not in HEAD_TAGS:
            return events[index:]
        if kind == TEXT and not in_raw_text and value.strip(" \t\n\f\r\ufeff"):
            return events[index:]
        in_raw_text = kind == START and value in markup.RAW_TEXT_END_PATTERNS
    return []


def _parse_classes(attrs: dict[str, str]) -> list[str]:
    return _CLASS_NAME_PATTERN.findall(attrs.get("class", ""))


def _extract_anchors(html: str) -> list[tuple[str | None, list[str]]]:
    return [
        (attrs.get("href"), _parse_classes(attrs))
        for attrs in markup.extract_anchor_attributes(html)
    ]


def _is_boilerplate(raw_attrs: str) -> bool:
    attrs = markup.attributes(raw_attrs)
    return attrs.get("id") == BOILERPLATE_ID or not BOILERPLATE_CLASSES.isdisjoint(
        _parse_classes(attrs)
    )


def _remove_boilerplate(events: Iterable[Event]) -> list[Event]:
    """Filter out the events of boilerplate elements and their descendants."""
    content_events, depth = [], 0
    for event in events:
        kind, name, raw_attrs = event
        has_boilerplate_attrs = (
            raw_attrs
            and _BOILERPLATE_HINT_PATTERN.search(raw_attrs)
            and _is_boilerplate(raw_attrs)
        )
        if (has_boilerplate_attrs or name in BOILERPLATE_TAGS) and kind in (START, END):
            depth += 1 if kind == START else -1
        elif not depth:
            content_events.append(event)
    return content_events


def _render_plain_text(events: Iterable[Event]) -> str:
    """Render visible text. Inline tags are ignored, cell tags become spaces and other tags become line breaks."""
    fragments, hidden_depth = [], 0
    for kind, value, _ in events:
        if kind == TEXT:
            if not hidden_depth:
                fragments.append(value)
        elif value not in INLINE_TAGS:
            fragments.append(" " if value in CELL_TAGS else _LINE_BREAK_SENTINEL)
            if value in INVISIBLE_TAGS:
                hidden_depth += (kind == START) - (kind == END)
    lines = (
        line.strip(" ")
        for line in _collapse_whitespace(fragments).split(_LINE_BREAK_SENTINEL)
    )
    return "\n".join(filter(None, lines))


def _render_markdown(events: Iterable[Event]) -> str:
    """Render text with Markdown prefixes for headings and list items, and one line per top-level table row."""
    lines, fragments, cells, headings = [], [], [], []
    cell_depth = item_depth = 0
    for kind, value, _ in (*events, (END, "body", "")):
        if kind == TEXT:
            fragments.append(value)
            continue
        if value in INLINE_TAGS:
            continue
        depth_delta = (kind == START) - (kind == END)
        if value in CELL_TAGS and (cell_depth, kind) == (1, END):
            cells.append(_collapse_whitespace(fragments))
            fragments = []
        elif cell_depth or value in CELL_TAGS and not depth_delta:
            fragments.append(" ")
        elif fragments:
            if line := _collapse_whitespace(fragments):
                lines.append(
                    (headings[-1] if headings else "- " if item_depth else "") + line
                )
            fragments = []
        if value in CELL_TAGS:
            cell_depth += depth_delta
        elif value == "li":
            item_depth += depth_delta
        elif value in MARKDOWN_PREFIXES and depth_delta:
            headings = (
                [*headings, MARKDOWN_PREFIXES[value]]
                if kind == START
                else headings[:-1]
            )
        elif value == "tr" and kind == END and not cell_depth:
            if any(cells):
                lines.append(f"| {' | '.join(cells)} |")
            cells = []
    return "\n".join(lines)


_TEXT_EXTRACTORS = {
    "page_title": _extract_title,
    "snapshot": lambda events: _render_plain_text(_get_body_events(events)),
    "pruned_text": lambda events: _render_plain_text(
        _remove_boilerplate(_get_body_events(events))
    ),
    "markdown": lambda events: _render_markdown(
        _remove_boilerplate(_get_body_events(events))
    ),
}


def _map_pages(
    pages: pa.Array, parse_fn: Callable[[str | None], object], return_type: pa.DataType
) -> pa.Array:
    """Apply ``parse_fn`` to each full page, converting the results to Arrow in chunks."""
    chunks, buffer, buffered_chars = [], [], 0
    for page in pages:
        page_html = page.as_py()
        buffer.append(parse_fn(page_html))
        buffered_chars += len(page_html or "")
        if buffered_chars >= CHUNK_CHARS:
            chunks.append(pa.array(buffer, return_type))
            buffer, buffered_chars = [], 0
    return pa.concat_arrays([*chunks, pa.array(buffer, return_type)])


def extract_page_texts(html: Column | str, field_names: Sequence[str]) -> Column:
    """Return a struct of the requested text fields, untruncated, or null for null HTML.

    ``page_title`` is the document title, ``snapshot`` is all visible text, ``pruned_text`` is the text without
    boilerplate, and ``markdown`` is the pruned text with headings, lists and tables formatted as Markdown.
    """
    extractors = {name: _TEXT_EXTRACTORS[name] for name in field_names}

    def extract_fields(page_html: str | None) -> dict[str, str | None] | None:
        if page_html is None:
            return None
        events = markup.events(
            page_html, until_title=extractors.keys() == {"page_title"}
        )
        return {name: extractor(events) for name, extractor in extractors.items()}

    @F.arrow_udf(schemas.table_schema(**dict.fromkeys(field_names, schemas.STRING)))
    def read_texts(pages: pa.Array) -> pa.Array:
        return _map_pages(
            pages, extract_fields, pa.struct(dict.fromkeys(extractors, pa.string()))
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into a pushed-down filter and parse pages twice.
    return read_texts.asNondeterministic()(html)


def page_anchors(html: Column | str) -> Column:
    """Return a page's anchors in order as structs of ``href`` (null if absent) and ``classes``; empty for null HTML."""

    @F.arrow_udf(
        ArrayType(
            schemas.table_schema(href=schemas.STRING, classes=schemas.STRING_ARRAY)
        )
    )
    def read_anchors(pages: pa.Array) -> pa.Array:
        anchor_type = pa.struct({"href": pa.string(), "classes": pa.list_(pa.string())})
        return _map_pages(
            pages,
            lambda page_html: _extract_anchors(page_html or ""),
            pa.list_(anchor_type),
        )

    return read_anchors.asNondeterministic()(html)
