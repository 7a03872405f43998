"""Generate training windows for the PII tagger from labelled texts, augmented with synthetic values."""

import random
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np

from shelfsight.llm.pii_rules import Span

WINDOW_CHARS = 56
SYNTHETIC_VALUES_PER_KIND = 2
PADDING_SYMBOL = 0
# Digits, uppercase letters and non-ASCII characters are each normalized to a single symbol.
BYTE_TO_SYMBOL = np.minimum(np.arange(256), 128).astype(np.uint8)
BYTE_TO_SYMBOL[list(string.digits.encode())] = ord("0")
BYTE_TO_SYMBOL[list(string.ascii_uppercase.encode())] = ord("A")
BYTE_TO_SYMBOL[[PADDING_SYMBOL, *string.whitespace.encode()]] = ord(" ")

# Formats for each kind, many of which the regex rules miss. # is a digit, ~ one to three digits, * a word and ^ a
# hexadecimal string. Templates under None are hard negatives: they resemble PII but are not.
VALUE_TEMPLATES = {
    "email": (
        "*@*.*",
        "*.*@*.com",
        "*_*~@*.*.org",
        "*-~@*~.net",
        "* [at] * [dot] com",
        "*(at)*.org",
        "*.*[at]*.com",
    ),
    "ip": ("~.~.~.~", "~.~.~.~", "~[.]~[.]~[.]~"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        *("+~ (###) ###-####", "+## ## #### ####", "+###########"),
        *("(###) ###-####", "###-###-####", "###.###.####"),
    ),
    None: (
        *(
            "####-##-##",
            "##.##.####",
            "##/##/####",
            "##:##:##",
            "####-####",
            "(####)",
            "####",
            "~",
            "~.~",
            "~.~.~",
        ),
        *(
            "~,###,###",
            "~.###.###",
            "+~%",
            "978-#-##-######-#",
            "^",
            "*=^",
            "@*",
            "*.*",
            "www.*.com",
            "[*]",
            "*~",
        ),
    ),
}
# (prefix, suffix) pairs for a synthetic value, weighted towards a plain trailing space.
CONTEXT_AFFIXES = (("", " "),) * 4 + (
    ("", ". "),
    ("", ", "),
    ("(", ") "),
    ("to:", " "),
    ('"', '" '),
)
# Matches digits and symbols outside ordinary prose, which is where the tagger makes its errors.
UNUSUAL_CHAR_PATTERN = re.compile(r"[0-9]|[^\w\s.,]")


def encode_symbols(raw: bytes) -> np.ndarray:
    """Encode UTF-8 text as one symbol per code point."""
    data = np.frombuffer(raw, np.uint8)
    return BYTE_TO_SYMBOL.take(data if raw.isascii() else data[data & 0xC0 != 0x80])


def _generate_synthetic_value(template: str, rng: random.Random) -> str:
    placeholders = {
        "#": (string.digits, 1, 1),
        "~": (string.digits, 1, 3),
        "*": (string.ascii_lowercase, 2, 8),
    }
    placeholders["^"] = ("0123456789abcdef", 12, 32)

    def expand_placeholder(char: str) -> str:
        alphabet, min_length, max_length = placeholders.get(char, (char, 1, 1))
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    value = "".join(map(expand_placeholder, template))
    return value.capitalize() if rng.random() < 0.2 else value


def _spans_to_tags(
    length: int, spans: Sequence[Span], kinds: Sequence[str]
) -> np.ndarray:
    tags = np.zeros(length, np.uint8)
    for kind, start, end in spans:
        if kind in kinds:
            tags[start:end] = 2 * kinds.index(kind) + 2
            tags[start] -= 1
    return tags


def _sample_window(
    symbols_and_tags: np.ndarray, start: int, end: int, rng: random.Random
) -> bytes:
    window_start = start - rng.randint(1, max(WINDOW_CHARS - (end - start) - 1, 1))
    return symbols_and_tags[:, window_start : window_start + WINDOW_CHARS].tobytes()


def generate_training_windows(
    text: str, spans: Sequence[Span], kinds: Sequence[str]
) -> Iterator[bytes]:
    """Yield windows (symbols, then tags) around each span, a random offset, an unusual character and synthetic values."""
    rng = random.Random(text)
    spans = [
        span
        for span in spans
        if None not in span and 0 <= span[1] < span[2] <= len(text)
    ]
    padding = " " * WINDOW_CHARS
    tags = np.pad(_spans_to_tags(len(text), spans, kinds), WINDOW_CHARS)
    symbols_and_tags = np.stack(
        (encode_symbols((padding + text + padding).encode()), tags)
    )
    random_offset = rng.randint(0, len(text))
    unusual_match = UNUSUAL_CHAR_PATTERN.search(
        text, random_offset
    ) or UNUSUAL_CHAR_PATTERN.search(text)
    anchors = (
        [span[1:] for span in spans]
        + [(random_offset, random_offset)]
        + ([unusual_match.span()] if unusual_match else [])
    )
    for start, end in anchors:
        yield _sample_window(
            symbols_and_tags, WINDOW_CHARS + start, WINDOW_CHARS + end, rng
        )

    templated_kinds = [kind for kind in kinds if kind in VALUE_TEMPLATES]
    for kind in (None, *templated_kinds) * SYNTHETIC_VALUES_PER_KIND:
        insert_at = WINDOW_CHARS + text.rfind(" ", 0, rng.randint(0, len(text))) + 1
        value = _generate_synthetic_value(rng.choice(VALUE_TEMPLATES[kind]), rng)
        prefix, suffix = rng.choice(CONTEXT_AFFIXES)
        inserted = prefix + value + suffix
        inserted_tags = _spans_to_tags(
            len(inserted), [(kind, len(prefix), len(prefix + value))], kinds
        )
        left_context = symbols_and_tags[:, insert_at - WINDOW_CHARS : insert_at]
        right_context = symbols_and_tags[:, insert_at : insert_at + WINDOW_CHARS]
        segments = (
            left_context,
            [encode_symbols(inserted.encode()), inserted_tags],
            right_context,
        )
        if not tags[insert_at - 2 : insert_at + 1].any():
            yield _sample_window(
                np.hstack(segments), WINDOW_CHARS, WINDOW_CHARS + len(inserted), rng
            )
