"""Event-based HTML parser that closes unclosed elements the way a browser does.

Tracking nesting requires a stack, which Spark expressions cannot provide. No DOM is built, so each page is parsed in
a single pass with little memory.
"""

import re
from collections import defaultdict, deque
from html import unescape
from html.entities import html5

# An event is (kind, tag name or text, raw attributes of the start tag). STRAY tags neither open nor close an element.
TEXT, START, END, STRAY = range(4)
Event = tuple[int, str, str]
# Placeholder for an element removed from the stack, so the depths of the other elements remain valid.
_END_EVENT = (END, "", "")

# Matches a run of text plus the tag or comment that follows it.
TOKEN_PATTERN = re.compile(
    r"""(?P<text> [^<]*+ (?: <(?![A-Za-z!?/]) [^<]*+ )*+ )
    (?: < (?P<slash> /? ) (?P<name> [A-Za-z][^\s/>]*+ )
          (?P<attributes> [^>=]*+ (?: =\s*+ (?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ ) [^>=]*+ )*+ )
          (?P<complete> >? )
      | <!-- (?: -?> | .*? (?: --!?> | \Z ) ) | <[^>]*+>? | \Z )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|([A-Za-z0-9]+[;=]?))", re.ASCII)

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset({"td", "th"})
TABLE_PART_TAGS = CELL_TAGS | set("caption colgroup tbody tfoot thead tr".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
SCOPE_TAGS = CELL_TAGS | {"caption", "foreignobject", "object", "table", "template"}
STRUCTURAL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | SCOPE_TAGS | {"button", "select"}
SVG_BREAKOUT_TAGS = (
    HEADING_TAGS
    | FORMATTING_TAGS - {"a", "font"}
    | set(
        "blockquote br center dd div dl dt embed hr img li menu meta ol p pre span sub sup table ul".split()
    )
)
# End tag patterns for raw text elements, whose content is never parsed as markup.
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for name in "iframe noembed noframes script style textarea title xmp".split()
}
DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Table elements that hold no content directly, followed by the elements that start a new formatting scope.
TABLE_LAYOUT_TAGS = frozenset({"table", "colgroup", "tbody", "tfoot", "thead", "tr"})
CONTENT_SCOPE_TAGS = SCOPE_TAGS - TABLE_LAYOUT_TAGS
# Tags that need handling beyond a plain stack push or pop.
SPECIAL_CASE_TAGS = (
    VOID_TAGS
    | TABLE_PART_TAGS
    | DOCUMENT_TAGS
    | CONTENT_SCOPE_TAGS
    | {"svg", *RAW_TEXT_END_PATTERNS}
)
# Cap the number of formatting elements reopened at once, as browsers do, to avoid quadratic parse time.
MAX_REOPENED_TAGS = 8

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search for them) pairs.
_PARAGRAPH_CLOSE_RULE = ({"p"}, SCOPE_TAGS | {"button"})
_LIST_ITEM_BOUNDARIES = STRUCTURAL_TAGS - {"address", "div", "p"}
_CELL = (CELL_TAGS | {"caption", "colgroup"}, {"table"})
_ROW = ({"tr"}, {"table"})
IMPLICIT_CLOSE_RULES = {
    **dict.fromkeys(BLOCK_TAGS, [_PARAGRAPH_CLOSE_RULE]),
    **dict.fromkeys(
        HEADING_TAGS,
        [
            _PARAGRAPH_CLOSE_RULE,
            (HEADING_TAGS, STRUCTURAL_TAGS | FORMATTING_TAGS | {"span"}),
        ],
    ),
    **dict.fromkeys(
        TABLE_PART_TAGS, [_CELL, _ROW, ({"tbody", "tfoot", "thead"}, {"table"})]
    ),
    **dict.fromkeys(CELL_TAGS, [_CELL]),
    **dict.fromkeys(
        ("dd", "dt"), [({"dd", "dt"}, _LIST_ITEM_BOUNDARIES), _PARAGRAPH_CLOSE_RULE]
    ),
    "tr": [_CELL, _ROW],
    "table": [({"table"}, SCOPE_TAGS), _PARAGRAPH_CLOSE_RULE],
    "li": [({"li"}, _LIST_ITEM_BOUNDARIES), _PARAGRAPH_CLOSE_RULE],
    "a": [({"a"}, SCOPE_TAGS)],
    "button": [({"button"}, SCOPE_TAGS)],
    "option": [({"option"}, STRUCTURAL_TAGS)],
}
# Maps an end tag to the scope boundaries it cannot cross. Unlisted tags default to STRUCTURAL_TAGS.
END_TAG_BOUNDARIES = {
    **dict.fromkeys(STRUCTURAL_TAGS | FORMATTING_TAGS, SCOPE_TAGS),
    **dict.fromkeys(TABLE_PART_TAGS | {"table"}, {"table"}),
    "li": SCOPE_TAGS | {"ol", "ul"},
    "svg": set(),
}


def attributes(raw_attrs: str) -> dict[str, str]:
    """Parse attributes by lowercase name, keeping the first of any duplicates. ``&copy=1`` in a URL is not decoded."""
    attrs = {}
    for name, *value_groups in ATTRIBUTE_PATTERN.findall(raw_attrs):
        value = "".join(value_groups)
        if "&" in value:
            value = ATTRIBUTE_ENTITY_PATTERN.sub(
                lambda m: html5.get(m[1], m[0]) if m[1] else unescape(m[0]), value
            )
        attrs.setdefault(name.lower(), value)
    return attrs


class _EventBuilder:
    """Builds balanced START and END events. ``open`` maps each tag name to the stack depths of its open elements."""

    def __init__(self):
        self.events: list[Event] = []
        self.stack: list[Event] = [_END_EVENT]
        self.open = defaultdict(list)
        self.interrupted = [deque(maxlen=MAX_REOPENED_TAGS)]
        self.templates: list[int] = []
        self.anchors: list[str] = []
        self.has_misplaced = False

    def start(self, name: str, raw_attrs: str) -> None:
        if name in DOCUMENT_TAGS or name in TABLE_PART_TAGS and not self.open["table"]:
            self.events.append((STRAY, name, raw_attrs))
            return
        if self.open["svg"] and name in SVG_BREAKOUT_TAGS:
            self.close({"svg"}, {"desc", "foreignobject", "title"})
        if name in CELL_TAGS and self.stack[-1][1] != "tr":
            self.start("tr", "")
        self.events.append((START, name, raw_attrs))
        self.open[name].append(len(self.stack))
        self.stack.append((END, name, raw_attrs))
        if name in CONTENT_SCOPE_TAGS:
            self.interrupted.append(deque(maxlen=MAX_REOPENED_TAGS))
        if name == "template":
            self.templates.append(len(self.events))
        if name in VOID_TAGS or self.open["svg"] and raw_attrs.endswith("/"):
            self.pop()

    def pop(self, interrupts: bool = False) -> None:
        _, name, raw_attrs = end_event = self.stack.pop()
        if not name:
            return
        if name == "template":
            del self.events[self.templates.pop() :]
        if name in CONTENT_SCOPE_TAGS:
            self.interrupted.pop()
        elif interrupts and raw_attrs and name in FORMATTING_TAGS:
            self.interrupted[-1].appendleft((name, raw_attrs))
        self.events.append(end_event)
        self.open[name].pop()

    def reopen(self) -> None:
        """Reopen the formatting elements that were implicitly closed with their parent."""
        while self.interrupted[-1]:
            self.start(*self.interrupted[-1].popleft())

    def close(self, names, boundaries) -> bool:
        """Close the innermost open element in ``names``, unless an element in ``boundaries`` is open inside it."""
        for pending_tag in reversed(self.interrupted[-1]):
            if pending_tag[0] in names:
                self.interrupted[-1].remove(pending_tag)
                return True
        depth = max(
            (depths[-1] for depths in map(self.open.get, names) if depths), default=0
        )
        if not depth or any(
            depths[-1] > depth
            for depths in filter(None, map(self.open.get, boundaries))
        ):
            return False
        _, name, _ = end_event = self.stack[depth]
        while len(self.stack) > depth + 1 and not (
            name in FORMATTING_TAGS and self.stack[-1][1] in STRUCTURAL_TAGS
        ):
            self.pop(interrupts=True)
        if len(self.stack) == depth + 1:
            self.pop()
        else:
            # Close the misnested formatting element but leave the block elements inside it open.
            self.events.append(end_event)
            self.stack[self.open[name].pop()] = _END_EVENT
        return True


def _parse_html(html: str, until_title: bool = False) -> _EventBuilder:
    """Parse a page into events. The common case of well-nested tags is inlined, which cuts parse time by a third."""
    html = html.replace("\0", "")
    builder = _EventBuilder()
    emit = builder.events.append
    stack = builder.stack
    open_depths = builder.open
    interrupted = builder.interrupted
    position, length = 0, len(html)
    while position < length:
        token = TOKEN_PATTERN.match(html, position)
        position = token.end()
        text, slash, name, raw_attrs, closing_bracket = token.groups()
        if text and not (
            (in_table_layout := stack[-1][1] in TABLE_LAYOUT_TAGS) and text.isspace()
        ):
            builder.has_misplaced |= in_table_layout
            if interrupted[-1]:
                builder.reopen()
            emit((TEXT, unescape(text) if "&" in text else text, ""))
        if not closing_bracket:
            continue
        name = name.lower()
        if slash:
            if stack[-1][1] != name:
                if not builder.close(
                    HEADING_TAGS if name in HEADING_TAGS else (name,),
                    END_TAG_BOUNDARIES.get(name, STRUCTURAL_TAGS),
                ):
                    emit((STRAY, name, ""))
            elif name in CONTENT_SCOPE_TAGS:
                builder.pop()
            else:
                emit(stack.pop())
                open_depths[name].pop()
            continue
        for tags_to_close, boundaries in IMPLICIT_CLOSE_RULES.get(name, ()):
            for tag in tags_to_close:
                if open_depths[tag] or interrupted[-1]:
                    builder.close(tags_to_close, boundaries)
                    break
        if name in TABLE_PART_TAGS:
            while (
                open_depths["table"]
                and stack[-1][1] not in TABLE_LAYOUT_TAGS
                and stack[-1][1] != "template"
            ):
                builder.pop(interrupts=True)
        elif stack[-1][1] in TABLE_LAYOUT_TAGS:
            builder.has_misplaced = True
        if (
            interrupted[-1]
            and name not in STRUCTURAL_TAGS
            and name not in RAW_TEXT_END_PATTERNS
        ):
            builder.reopen()
        if name == "a" and not builder.templates:
            builder.anchors.append(raw_attrs)
        if name not in SPECIAL_CASE_TAGS and not open_depths["svg"]:
            emit((START, name, raw_attrs))
            open_depths[name].append(len(stack))
            stack.append((END, name, raw_attrs))
            continue
        builder.start(name, raw_attrs)
        if name in RAW_TEXT_END_PATTERNS and not open_depths["svg"]:
            position = RAW_TEXT_END_PATTERNS[name].search(html, position).start()
            emit((TEXT, unescape(html[token.end() : position]), ""))
            if until_title and name == "title" and not builder.templates:
                break
    while stack:
        builder.pop()
    return builder


def _apply_foster_parenting(page_events: list[Event]) -> list[Event]:
    """Move content that is inside a table but outside its cells to just before the table."""
    insertion_points, sort_keys = [None], []
    for index, (kind, name, _) in enumerate(page_events):
        is_table_tag = kind in (START, END) and (
            name in TABLE_PART_TAGS or name == "table"
        )
        sort_keys.append(
            index
            if is_table_tag or insertion_points[-1] is None
            else insertion_points[-1]
        )
        if is_table_tag and name in SCOPE_TAGS and kind == START:
            insertion_points.append(index - 1 if name == "table" else None)
        elif is_table_tag and name in SCOPE_TAGS:
            insertion_points.pop()
    return [
        page_events[index]
        for index in sorted(range(len(page_events)), key=sort_keys.__getitem__)
    ]


def events(html: str, until_title: bool = False) -> list[Event]:
    """Return tag and decoded text events in display order, omitting comments, template contents and truncated tags."""
    builder = _parse_html(html, until_title)
    return (
        _apply_foster_parenting(builder.events)
        if builder.has_misplaced
        else builder.events
    )


def extract_anchor_attributes(html: str) -> list[dict[str, str]]:
    """Return the attributes of each anchor outside comments, scripts and templates, in source order."""
    return [attributes(raw_attrs) for raw_attrs in _parse_html(html).anchors]
