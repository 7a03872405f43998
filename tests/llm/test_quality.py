import os
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfsight.llm import quality, queries
from shelfsight.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, read_rows, collect_rows, values

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_and_maximal_repeats_match_brute_force(symbols):
    symbols = [*symbols, -1]
    suffixes, lcp = build_suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffixes, suffixes[1:])
    ]

    spans = [(start, end) for end in range(len(symbols) + 1) for start in range(end)]
    counts = Counter(tuple(symbols[start:end]) for start, end in spans)
    repeated = {
        (start, end) for start, end in spans if counts[tuple(symbols[start:end])] > 1
    }
    maximal = {
        (start, end)
        for start, end in repeated
        if not repeated & {(start - 1, end), (start, end + 1)}
    }
    starts, lengths = find_maximal_repeats(np.array(symbols))
    assert set(zip(starts, starts + lengths)) == maximal


def test_query_matches_brute_force_and_keeps_high_quality_documents(
    spark, folders, corpus_folder
):
    sample = [
        (row["doc_id"] + 1000, row["text"])
        for row in read_rows(folders["sample"], "documents")
    ]
    rows = sample + edge_case_documents()
    result = collect_rows(queries.quality_rules(spark, corpus_folder(rows)))
    assert row_multiset(result, *BASE_COLUMNS) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert not any(row["kept"] and row["base_failed"] for row in result)
    high_quality_ids = {
        row["doc_id"] + 1000
        for row in read_rows(folders["sample"], "labels")
        if row["quality"]
    }
    assert (
        np.mean(
            [
                row["kept"]
                for row in result
                if row["doc_id"] in high_quality_ids and not row["base_failed"]
            ]
        )
        > 0.99
    )


def test_longest_repeat_and_character_coverage_thresholds(spark):
    long_words = " ".join(word * 12 for word in split_words(random_text(3, 8)))
    rows = [
        (1, f"{random_text(1, 250)} {random_text(2, 1500)} {random_text(1, 250)}"),
        (2, f"{random_text(1, 150)} {random_text(2, 1000)} {random_text(1, 150)}"),
        (3, f"{long_words} {random_text(2, 100)} {long_words}"),
    ]
    report = quality.build_quality_report(create_documents_df(spark, rows)).orderBy(
        "doc_id"
    )
    expected = [(250, False, False), (150, False, True), (8, False, False)]
    assert values(report, "longest_repeat", "base_failed", "kept") == expected


def test_filter_returns_passing_rows_unchanged(spark):
    docs = create_documents_df(spark, edge_case_documents())
    expected = [
        row
        for row in collect_rows(docs)
        if not brute_force_quality_metrics(row["doc_id"], row["text"])[-1]
    ]
    assert_same_rows(quality.filter_quality_documents(docs), expected)


def test_empty_table_and_null_text(spark):
    assert quality.build_quality_report(create_documents_df(spark, [])).count() == 0
    assert values(
        quality.build_quality_report(create_documents_df(spark, [(1, None)])),
        "n_words",
        "kept",
    ) == [(0, False)]
