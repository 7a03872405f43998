import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from shelfsight.llm import queries, substrings
from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_words,
    random_text,
    split_words,
)
from tests.support import read_rows, collect_rows


def brute_force_removal_masks(rows: list[tuple], width: int):
    """Yield (doc_id, words, mask) for each row, where the mask is True for removed words."""
    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            first_doc_ids.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, text, *_ in rows:
        words = split_words(text)
        mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[start : start + width])] < doc_id
            ):
                mask[start : start + width] = [True] * width
        yield doc_id, words, mask


def kept_text(words: list[str], removal_mask: list[bool]) -> str:
    return " ".join(word for word, removed in zip(words, removal_mask) if not removed)


def test_query_matches_brute_force_on_sample_and_edge_cases(
    spark, folders, corpus_folder
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(folders["tiny"], "documents")
    ] + edge_case_documents()
    expected = Counter(
        (
            doc_id,
            len(words),
            sum(mask),
            hashlib.sha256(kept_text(words, mask).encode()).hexdigest(),
        )
        for doc_id, words, mask in brute_force_removal_masks(rows, 50)
    )
    result = queries.substring_dedup(spark, corpus_folder(rows))
    assert (
        row_multiset(result, "doc_id", "n_words", "n_removed", "kept_sha256")
        == expected
    )
    assert sum(n_removed > 0 for _, _, n_removed, _ in expected) > 10


@pytest.mark.parametrize("width", [1, 4])
def test_intervals_are_maximal_and_stop_at_document_boundaries(spark, width):
    rows = [
        (
            seed,
            " ".join(
                word[0] for word in random_words(seed, seed % 40) if word[0] < "f"
            ),
        )
        for seed in range(200)
    ]
    result = {
        row["doc_id"]: row
        for row in collect_rows(
            substrings.remove_repeated_passages(create_documents_df(spark, rows), width)
        )
    }
    for doc_id, words, mask in brute_force_removal_masks(rows, width):
        runs = [
            [index for index, _ in run]
            for removed, run in groupby(enumerate(mask), lambda x: x[1])
            if removed
        ]
        assert result[doc_id]["removed"] == [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ]
        assert result[doc_id]["kept_text"] == kept_text(words, mask)


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    buckets = substrings._bucket_window_hashes(
        np.arange(4000), pa.array([random_text(1, 50)] * 4000), 50, 8
    )
    assert max(map(len, buckets["hashes"].to_pylist())) < 600


def test_empty_table(spark):
    assert (
        substrings.remove_repeated_passages(create_documents_df(spark, [])).count() == 0
    )
