"""Regex rules and validators for PII. They provide weak labels for training, and their matches are always reported."""

from collections.abc import Callable

import regex

Span = tuple[str, int, int]

# (*SKIP) resumes a failed search after the characters just consumed, which finds the same matches in linear time.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)
# Every match of the patterns contains one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in regex.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: bool(
        regex.search(r".(?:@|[(\[]at[)\]]).", value) and regex.search(r"\.|dot", value)
    ),
    "ip": _is_ipv4_address,
    "card": lambda value: 16 <= len(digits := _extract_digits(value)) <= 19
    and passes_luhn(digits),
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
}


def is_plausible(kind: str, value: str) -> bool:
    """Return whether the value passes its kind's validator, regardless of format. Kinds without one always pass."""
    return kind not in VALIDATORS or VALIDATORS[kind](value)


def rule_spans(text: str) -> list[Span]:
    """Return (kind, start, end) for each valid leftmost non-overlapping match, ordered by kind and then by start."""
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_plausible(kind, match[0])
    ]
