"""Stored product pages and the texts used as extraction input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.html import extract_page_texts
from shelfsight.functions.text import (
    MAX_MODEL_INPUT_CHARS,
    compact_lines,
    truncate_text,
)
from shelfsight.operators.joins import bitmap_prefilter
from shelfsight.operators.ranking import latest_per_key

# Maximum characters of page text per request to the core extractor and the metrics sidecar.
TEXT_BUDGETS = {"markdown": MAX_MODEL_INPUT_CHARS, "snapshot": 8_000}
PART_OVERLAP = 200


def read_pages(
    pages: DataFrame, *text_names: str, budgets: Mapping[str, int] = TEXT_BUDGETS
) -> DataFrame:
    """Replace ``html`` with the named texts (see ``extract_page_texts``). Empty ``budgets`` disables truncation."""
    parsed = pages.withColumn("texts", extract_page_texts("html", text_names))
    texts = {
        name: truncate_text(F.col("texts")[name], budgets.get(name))
        for name in text_names
    }
    return parsed.withColumns(texts).drop("html", "texts")


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """Return the timestamp and id of each URL's latest fetch without reading any HTML."""
    return latest_per_key(pages, ["url"], ["fetched_at", "fetch_id"])


def latest_fetches(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the latest stored fetch for each of the distinct ``urls``, without shuffling the whole archive's HTML."""
    fetch_ids = (
        latest_fetch_ids(pages).join(urls, "url", "left_semi").select("fetch_id")
    )
    return bitmap_prefilter(pages, fetch_ids, "fetch_id").join(
        fetch_ids, "fetch_id", "left_semi"
    )


def split_into_parts(texts: DataFrame, text_col: str) -> DataFrame:
    """Split ``text_col`` into numbered parts within its character budget. Parts overlap so facts are not cut off."""
    max_chars = TEXT_BUDGETS[text_col]
    stride = max_chars - PART_OVERLAP
    last_part_index = F.greatest(
        F.ceil((F.length(text_col) - max_chars) / stride), F.lit(0)
    ).cast("int")
    numbered = texts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), last_part_index))
    )
    return numbered.withColumn(
        text_col, F.substr(text_col, F.col("part") * stride + 1, F.lit(max_chars))
    )


def compact_texts(
    documents: DataFrame, max_chars: int = MAX_MODEL_INPUT_CHARS
) -> DataFrame:
    """Replace ``text`` with its ``compacted`` form and flag whether it was ``truncated`` to ``max_chars``."""
    normalized = documents.withColumn("text", compact_lines("text"))
    is_truncated = F.coalesce(F.length("text") > max_chars, F.lit(False))
    compacted = truncate_text(F.col("text"), max_chars)
    return normalized.withColumns(
        {"compacted": compacted, "truncated": is_truncated}
    ).drop("text")
