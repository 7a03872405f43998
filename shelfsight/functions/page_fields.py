"""Rule-based extraction of individual fields from a page's Markdown or visible text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsight.functions.text import WORD_CHARACTERS

# Title substrings that identify bot-check and access-denied pages.
BLOCKED_TITLES = ("Just a moment", "Access Denied", "Cloudflare")
# Bestseller badge labels.
BADGES = ("Best Seller", "Top 10", "Bán chạy")
# Suffixes that identify a price and a review count, respectively.
CURRENCY_SIGNS = ("đ", "₫", "VND")
REVIEW_WORDS = ("review", "rating", "đánh giá")

# Digit groups joined by single separators. Never matches part of a number.
NUMBER_PATTERN = r"[0-9](?<![0-9]{2})(?<![0-9][.,][0-9])[0-9]*+(?:[.,][0-9]++)*+"
PRICE_PATTERN = rf"({NUMBER_PATTERN}) ?(?iu:{'|'.join(CURRENCY_SIGNS)})(?!\p{{L}})"
REVIEW_COUNT_PATTERN = rf"({NUMBER_PATTERN}(?i:k|tr|m)?) (?iu:{'|'.join(REVIEW_WORDS)})"
RATING_PATTERN = (
    r"([0-9](?<![0-9/][0-9])[0-9]*+(?:[.,][0-9]++)?) ?/ ?(?:5|10|100)(?![0-9/])"
)
# The lookbehind spans two UTF-16 code units so it also matches letters outside the Basic Multilingual Plane.
BADGE_PATTERN = rf"(?=(?iu:{'|'.join(BADGES)})(?![{WORD_CHARACTERS}]))(?<![{WORD_CHARACTERS}]{{1,2}})"
LABELLED_LINE_PATTERN = r"(?md)^(?:\| [^|\n]*\|.*(?= \|$)|- [^:\n]*:.*)"
MAX_DIGITS = 18


def is_blocked(page_title: Column) -> Column:
    """Check whether the title indicates a bot-check or access-denied page. Never returns null."""
    return F.coalesce(
        reduce(or_, [page_title.contains(text) for text in BLOCKED_TITLES]),
        F.lit(False),
    )


def _parse_digits(digits: Column) -> Column:
    return F.when(F.length(digits) <= MAX_DIGITS, digits.try_cast("bigint"))


def extract_first_number(text: Column) -> Column:
    """Extract the first integer, e.g. 312 from ``312 pages``."""
    return _parse_digits(F.regexp_extract(text, "[0-9]+", 0))


def leading_amounts(text: Column) -> Column:
    """Extract the first two prices as integer VND. Later amounts are delivery fees or prices of other books."""
    amounts = F.regexp_extract_all(text, F.lit(PRICE_PATTERN), 1)
    prices = F.transform(
        amounts, lambda amount: _parse_digits(F.translate(amount, ".,", ""))
    )
    return F.slice(F.array_compact(prices), 1, 2)


def rating(text: Column) -> Column:
    """Extract the first rating out of 5, 10 or 100, without rescaling. Dates such as 3/10/2021 are ignored."""
    return F.translate(F.regexp_extract(text, RATING_PATTERN, 1), ",", ".").try_cast(
        "double"
    )


def _parse_count(count: Column) -> Column:
    """Parse a count. ``1.250`` is 1250, but with a suffix the separator is a decimal point: ``1.2k`` is 1200."""
    exponent = F.when(count.rlike("[kK]$"), 3).otherwise(6)
    groups = F.regexp_extract_all(count, F.lit("[0-9]+"), 0)
    scaled = F.concat(
        F.get(groups, 0), F.rpad(F.coalesce(F.get(groups, 1), F.lit("")), exponent, "0")
    )
    digits = F.when(count.rlike("[0-9]$"), F.translate(count, ".,", "")).when(
        F.size(groups) <= 2, scaled
    )
    return digits.try_cast("bigint")


def review_count(text: Column) -> Column:
    """Extract the first review count, where ``k`` means thousands and ``tr`` or ``m`` means millions."""
    counts = F.transform(
        F.regexp_extract_all(text, F.lit(REVIEW_COUNT_PATTERN), 1), _parse_count
    )
    return F.get(F.array_compact(counts), 0)


def badge(text: Column) -> Column:
    """Return true if the text contains a bestseller badge, otherwise null so callers can coalesce with a fallback."""
    return F.when(text.rlike(BADGE_PATTERN), True)


def extract_main_heading(markdown: Column) -> Column:
    """Extract the text of the first top-level heading."""
    return F.get(F.regexp_extract_all(markdown, F.lit("(?md)^# (.*)"), 1), 0)


def extract_labelled_lines(markdown: Column) -> Column:
    """Parse ``| label | value |`` rows and ``- label: value`` items into (lowercase ``label``, ``value``) structs."""

    def split_label_value(line: Column) -> Column:
        body = F.substr(line, F.lit(3))
        return F.when(line.startswith("|"), F.split(body, r"\|", 2)).otherwise(
            F.split(body, ":", 2)
        )

    def to_struct(parts: Column) -> Column:
        label = F.regexp_replace(F.lower(F.trim(F.get(parts, 0))), r":\z", "")
        return F.struct(label.alias("label"), F.trim(F.get(parts, 1)).alias("value"))

    return F.transform(
        F.transform(
            F.regexp_extract_all(markdown, F.lit(LABELLED_LINE_PATTERN), 0),
            split_label_value,
        ),
        to_struct,
    )


def extract_sections(markdown: Column) -> Column:
    """Return one struct per section, with the lowercase heading as ``label`` and the joined body lines as ``value``."""

    def to_struct(parts: Column) -> Column:
        body = F.trim(F.replace(F.get(parts, 1), F.lit("\n"), F.lit(" ")))
        return F.struct(F.lower(F.get(parts, 0)).alias("label"), body.alias("value"))

    sections = F.filter(F.split(markdown, "(?md)^#{1,6} "), lambda _, index: index > 0)
    return F.transform(
        F.transform(sections, lambda section: F.split(section, "\n", 2)), to_struct
    )


def extract_leading_sentences(text: Column, count: int) -> Column:
    """Return the first ``count`` sentences of the text."""
    return F.array_join(F.slice(F.split(text, "(?<=[.!?]) ", count + 1), 1, count), " ")
