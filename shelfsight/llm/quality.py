"""Quality filters that reject short or repetitive documents, using a word-level suffix array to detect repeats.

Each document is evaluated independently in the task that reads it, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.corpus import WORD_PATTERN, doc_id, text_or_empty
from shelfsight.llm.suffix_array import find_maximal_repeats
from shelfsight.llm.words import (
    Words,
    chunked_udf,
    span_coverage_mask,
    build_struct_array,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "repeat_chars",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. A repeat is a word sequence that occurs at least twice in the document."""

    min_words: int = 20
    # Shorter repeats are ordinary phrases and do not count toward coverage.
    min_repeat_words: int = 8
    max_covered_word_percent: int = 30
    max_covered_char_percent: int = 30
    # A single repeat is too long only if it exceeds both of these thresholds.
    max_repeat_words: int = 200
    max_repeat_percent: int = 10

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_covered_word_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        longest = metrics["longest_repeat"]
        repeat_too_long = (longest > self.max_repeat_words) & (
            100 * longest > self.max_repeat_percent * metrics["n_words"]
        )
        coverage_too_high = (
            100 * metrics["repeat_chars"]
            > self.max_covered_char_percent * metrics["word_chars"]
        )
        return ~(self.base_failed(metrics) | repeat_too_long | coverage_too_high)


def _find_repeats_within_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Find repeats with one suffix array per chunk. Each text gets a disjoint alphabet, so repeats never span texts."""
    return find_maximal_repeats(
        np.append(words.owners * len(words.vocabulary) + words.codes, -1)
    )


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    words = Words.of(texts)
    starts, lengths = _find_repeats_within_texts(words)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.owners[starts], lengths)
    is_long_enough = lengths >= min_repeat_words
    in_repeat = span_coverage_mask(
        starts[is_long_enough], (starts + lengths)[is_long_enough], len(words)
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return build_struct_array(
        n_words=words.counts,
        word_chars=words.totals(word_lengths),
        n_symbols=pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        n_repeat_words=words.totals(in_repeat),
        repeat_chars=words.totals(word_lengths * in_repeat),
        longest_repeat=longest,
    )


def _build_metrics_column(rules: QualityRules) -> Column:
    schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    return chunked_udf(
        partial(_compute_metrics, min_repeat_words=rules.min_repeat_words), schema
    )(text_or_empty())


def build_quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and ``kept`` flag for each input row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the markup symbols and ``n_dup_lines`` the lines that
    contain a word and duplicate an earlier line. ``n_repeat_words`` and ``repeat_chars`` measure the union of the
    repeats, including first occurrences, and ``longest_repeat`` is measured in words. ``base_failed`` flags documents
    that fail the minimum word count or the repeated word coverage threshold.

    A null or empty text has no words and is rejected; long texts are not truncated. IDs do not affect the result, so
    null and duplicate IDs pass through. Other columns are ignored, and empty input returns no rows.
    """
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics_df = docs.select(
        doc_id(), _build_metrics_column(rules).alias("measures"), lines.alias("lines")
    )
    return metrics_df.select(
        "doc_id",
        "measures.*",
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        rules.base_failed(F.col("measures")).alias("base_failed"),
        rules.kept(F.col("measures")).alias("kept"),
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that ``build_quality_report`` flags as ``kept``, preserving all columns."""
    return docs.where(rules.kept(_build_metrics_column(rules)))
