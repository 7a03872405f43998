import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfsight.llm import near_duplicates, queries
from shelfsight.llm.components import find_connected_components
from shelfsight.llm.minhash import TensoredBands
from shelfsight.llm.staging import staging
from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    apply_random_edits,
    component_labels,
    edge_case_documents,
    random_words,
    random_text,
    split_words,
)
from tests.support import read_rows, collect_rows, values


def shingles(text: str | None, width: int) -> set:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows: list[tuple], width: int) -> list[tuple]:
    """Return (doc ID, shingle count, minimum doc ID in the cluster, cluster label) for each row."""
    shingle_sets = [shingles(row[1], width) for row in rows]

    def is_near_duplicate(left: set, right: set) -> bool:
        return bool(left) and 9 * len(left & right) >= 4 * (len(left) + len(right))

    edges = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    )
    labels = component_labels(len(rows), edges)
    labeled_ids = sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    )
    min_id_by_label = {label: doc_id for doc_id, label in reversed(labeled_ids)}
    return [
        (row[0], len(shingle_set), min_id_by_label.get(label), label)
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicate_docs() -> list[tuple]:
    """Build near-threshold variants, variants of those, a sliding-window chain, and documents sharing boilerplate."""
    base = random_words(20, 150)
    long_text = random_words(21, 700)
    texts = [
        apply_random_edits(base[: 150 - seed % 7 * 9], seed, seed % 8)
        for seed in range(250)
    ]
    texts += [
        apply_random_edits(split_words(text), 500 + seed, 3)
        for seed, text in enumerate(texts[:100])
    ]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 600, 10)]
    texts += [
        f"{random_text(22, 80)} {random_text(1000 + seed, 5 + seed % 40)}"
        for seed in range(120)
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts, 2000))


def test_query_matches_brute_force(spark, folders, corpus_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(folders["tiny"], "documents")
    ]
    rows += edge_case_documents() + make_near_duplicate_docs()
    expected = Counter(
        (doc_id, size, min_id, doc_id == min_id)
        for doc_id, size, min_id, _ in brute_force_clusters(rows, 4)
    )
    result = queries.near_dedup(spark, corpus_folder(rows))
    assert (
        row_multiset(result, "doc_id", "n_shingles", "component_id", "kept") == expected
    )


def test_keeps_one_unmodified_row_per_cluster(spark):
    rows = edge_case_documents()
    docs = create_documents_df(spark, rows)
    deduplicated = collect_rows(near_duplicates.drop_near_duplicates(docs))
    min_id_by_label = {
        label: min_id for *_, min_id, label in brute_force_clusters(rows, 5)
    }
    assert Counter(values(deduplicated, "doc_id")) == Counter(min_id_by_label.values())
    assert row_multiset(deduplicated, *docs.columns) <= row_multiset(
        docs, *docs.columns
    )


def test_half_key_collision_rate_matches_theoretical_probability():
    bands = TensoredBands()
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, size=(1000, 100))
    left_keys, right_keys = (
        bands.half_keys(subset.ravel(), np.full(1000, 90))
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**bands.rows, abs=0.01)
    assert bands.miss_probability(0.8) < 2e-6


def test_connected_components_of_long_chain_and_large_star(spark, without_python):
    chain = spark.range(300).selectExpr(
        "(id * 37) % 301 AS one", "((id + 1) * 37) % 301 AS other"
    )
    star = spark.range(1000, 6000).selectExpr("id", "3000L")
    with staging(spark) as store:
        assert Counter(
            values(find_connected_components(chain.union(star), store), "root")
        ) == {0: 300, 1000: 4999}


def test_empty_table(spark):
    assert (
        near_duplicates.find_near_duplicate_groups(
            create_documents_df(spark, [])
        ).count()
        == 0
    )
