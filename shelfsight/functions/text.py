"""Unicode-aware text functions."""

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LINE_BREAKS = r"[\n\r\x0B\f\x1C-\x1E\x85\u2028\u2029]+"
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"
MAX_MODEL_INPUT_CHARS = 15_000


def surrogate_key(natural_key: Column | str) -> Column:
    """Return a stable key for a title, author, publisher or keyword: the MD5 of its exact, non-null text.

    The coalesce makes the key non-nullable. Otherwise, joining on it makes Spark hash every raw row just to evaluate
    the inferred null filter.
    """
    return F.md5(F.coalesce(natural_key, F.lit("")))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, marks and digits, preserving order and duplicates."""
    tokens = F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTERS}]+"), 0)
    return F.transform(tokens, lambda word: F.lower(word))


def compact_lines(text: Column | str) -> Column:
    """Strip every line, drop blank lines and join the rest with newlines."""
    return F.array_join(
        F.array_remove(F.transform(F.split(text, LINE_BREAKS), strip), ""), "\n"
    )


def truncate_text(text: Column, max_chars: int | None) -> Column:
    """Truncate text to a model's input limit of ``max_chars`` characters; ``None`` disables truncation."""
    return text if max_chars is None else F.substring(text, 1, max_chars)


@F.arrow_udf(StringType())
def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFD")


def fold_title(title: Column | str) -> Column:
    """Normalize a title for matching by removing accents, lowercasing and collapsing whitespace."""
    unaccented = F.translate(
        F.lower(F.regexp_replace(_normalize_nfd(title), r"\p{Mn}+", "")), "đ", "d"
    )
    return F.trim(F.regexp_replace(unaccented, f"[{WHITE_SPACE}]+", " "))


def fill_template(template: str) -> Column:
    """Replace each ``{column}`` with the row's value, or an empty string if null. ``{{`` and ``}}`` escape braces."""
    parts = []
    for literal, column, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if column is not None:
            parts.append(F.col(column).cast("string"))
    return F.concat_ws("", *parts)
