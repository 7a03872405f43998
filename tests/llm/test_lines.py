import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsight.llm import lines, queries
from shelfsight.llm.line_similarity import (
    are_similar,
    compute_simhashes,
    encode_words_as_symbols,
)
from shelfsight.sources import shared
from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    apply_random_edits,
    component_labels,
    edge_case_documents,
    random_words,
    random_text,
)
from tests.support import collect_rows, values


def edit_distance(left: list[str], right: list[str]) -> int:
    row = np.arange(len(right) + 1)
    for word in left:
        costs = np.concatenate(
            (
                [row[0] + 1],
                np.minimum(row[1:] + 1, row[:-1] + (np.array(right) != word)),
            )
        )
        row = np.minimum.accumulate(costs - np.arange(len(costs))) + np.arange(
            len(costs)
        )
    return row[-1]


def is_similar(left: str, right: str) -> bool:
    left, right = left.split(), right.split()
    max_edits = max(len(left), len(right)) // 5
    return (
        len(set(left) - set(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def brute_force_simhashes(spark, texts: list[str]) -> list[int]:
    words_df = spark.createDataFrame(
        pa.table({"word": sorted({word for text in texts for word in text.split()})})
    )
    hashes = dict(words_df.select("word", F.xxhash64("word")).collect())
    weighted_hashes = {
        word: [hashes[word]] * (1 + (len(word.encode()) > 3)) for word in hashes
    }
    hashes_per_text = [
        [h for word in set(text.split()) for h in weighted_hashes[word]]
        for text in texts
    ]
    return [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in text_hashes) > len(text_hashes)
        )
        for text_hashes in hashes_per_text
    ]


def apply_random_word_edits(words: list[str], seed: int, n_edits: int) -> str:
    """Apply random word insertions, deletions and substitutions, and return the resulting text."""
    rng, edited = random.Random(seed), list(words)
    for word in random_words(seed + 10**7, n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(edited)), rng.choice(
            [(0, [word]), (1, []), (1, [word])]
        )
        edited[pos : pos + n_deleted] = inserted
    return " ".join(edited)


def get_surviving_doc_ids(
    spark, texts: list[str], config: lines.LineMatchConfig = lines.LineMatchConfig()
) -> set[int]:
    result = collect_rows(
        lines.deduplicate_lines(
            create_documents_df(spark, list(enumerate(texts))), config
        )
    )
    return {row["doc_id"] for row in result if not row["n_removed"]}


def brute_force_surviving_ids(texts: list[str], percent: int = 80) -> set[int]:
    def is_match(left: list[str], right: list[str]) -> bool:
        max_edits = max(len(left), len(right)) * (100 - percent) // 100
        return (
            len(set(left) - set(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    words = [text.split() for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_match(words[a], words[b])
    ]
    return set(component_labels(len(texts), edges))


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    texts = [
        "one",
        "one two",
        "one one one two",
        *(random_text(count, count) for count in (7, 128, 5000)),
    ]
    df = spark.createDataFrame(pa.table({"key": range(len(texts)), "normal": texts}))
    actual = values(compute_simhashes(df, "key").orderBy("key"), "simhash")
    assert [simhash % 2**64 for simhash in actual] == brute_force_simhashes(
        spark, texts
    )


@pytest.mark.parametrize("n_lines", [0, 10**6, 10**9, 10**12])
def test_hashes_within_guaranteed_hamming_distance_share_a_key_at_any_corpus_size(
    n_lines,
):
    masks = lines.LineMatchConfig().masks(n_lines)
    assert min((mask % 2**64).bit_count() for mask in masks) >= n_lines.bit_length() - 2
    for bits in combinations(range(0, 64, 2 if n_lines > 10**9 else 1), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_edit_similarity_of_short_and_very_long_lines(spark):
    short = random_words(1, 20)
    long = random_words(2, 5000)
    pairs = [
        (short, apply_random_edits(short, 1, 4)),
        (short, apply_random_edits(short, 1, 5)),
        (short, " ".join(short[4:])),
    ]
    pairs += [
        (short, " ".join(reversed(short))),
        (long, apply_random_edits(long[30:], 1, 500)),
        (long, " ".join(reversed(long))),
    ]
    table = pa.table(
        {
            "one": [left for left, _ in pairs],
            "other": [right.split() for _, right in pairs],
        }
    )
    similar_col = are_similar(F.col("one"), F.col("other"), 80).alias("similar")
    symbols_df = spark.createDataFrame(table).withColumns(
        {name: encode_words_as_symbols(F.col(name)) for name in ("one", "other")}
    )
    assert values(symbols_df.select(similar_col), "similar") == [
        True,
        False,
        True,
        False,
        True,
        False,
    ]


def test_clusters_include_all_guaranteed_matches_and_only_similar_lines(
    spark, without_python
):
    texts = [
        apply_random_edits(random_words(family, 30 + 60 * family), seed, seed % 6)
        for family in range(3)
        for seed in range(50)
    ]
    # Three orderings of the same words share a SimHash but form three clusters, so no single pivot matches them all.
    orderings = [
        sorted(random_words(9, 40), key=key)
        for key in (str, len, lambda word: word[::-1])
    ]
    texts += [
        " ".join([*words[:i], words[i + 1], words[i], *words[i + 2 :]])
        for words in orderings
        for i in range(8)
    ]
    texts += [random_text(100 + seed, 12) for seed in range(50)]
    hashes = brute_force_simhashes(spark, texts)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(texts[a], texts[b])
    ]
    guaranteed_pairs = [
        (a, b) for a, b in similar_pairs if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]

    result = collect_rows(
        lines.deduplicate_lines(create_documents_df(spark, list(enumerate(texts))))
    )
    surviving_ids = {row["doc_id"] for row in result if not row["n_removed"]}
    assert (
        set(component_labels(len(texts), similar_pairs))
        <= surviving_ids
        <= set(component_labels(len(texts), guaranteed_pairs))
    )
    assert len(surviving_ids) < 95


@pytest.mark.parametrize("percent", [80, 60])
def test_finds_all_similar_pairs(spark, without_python, percent):
    # Synthetic lines, each with a copy edited up to or just beyond the threshold.
    texts, rng = [], random.Random(0)
    for size in (*range(3, 26), 35, 64, 100, 300):
        max_edits = size * (100 - percent) // 100
        for seed, n_edits in enumerate((1, max_edits, max_edits + 1), 10 * size):
            texts += [
                random_text(seed, size),
                apply_random_word_edits(random_words(seed, size), seed, n_edits),
            ]
        # Evenly spaced edits break the most n-grams, and long replacement words rank first in key selection.
        edit_positions = {
            (2 * i + 1) * size // (2 * max_edits) for i in range(max_edits)
        }
        for seed, replacement in enumerate(("averylongnewword", ""), 10 * size + 3):
            edited = (
                replacement if pos in edit_positions else word
                for pos, word in enumerate(random_words(seed, size))
            )
            texts += [random_text(seed, size), " ".join(edited)]
    texts += [
        " ".join(rng.choices(["a", "bb", "ccc", "dd"], k=rng.randint(4, 14)))
        for _ in range(120)
    ]
    texts += [
        "spam " * 100,
        "spam " * 80,
        "spam " * 30,
        "ham egg " * 40,
        "egg ham " * 33,
    ]
    assert get_surviving_doc_ids(
        spark, texts, lines.LineMatchConfig(percent)
    ) == brute_force_surviving_ids(texts, percent)


def test_small_and_large_corpus_masks_remove_the_same_lines(spark, monkeypatch):
    # Synthetic lines, each followed by a copy with one corrupted word.
    texts = [
        text
        for seed in range(100)
        for text in (
            random_text(seed, 20),
            apply_random_edits(random_words(seed, 20), seed, 1),
        )
    ]
    small_corpus_ids = get_surviving_doc_ids(spark, texts)
    original_masks = lines.LineMatchConfig.masks
    monkeypatch.setattr(
        lines.LineMatchConfig, "masks", lambda config, _: original_masks(config, 2**25)
    )
    assert (
        small_corpus_ids == get_surviving_doc_ids(spark, texts) == set(range(0, 200, 2))
    )


def test_bucket_collisions_do_not_hide_matches(spark):
    # Synthetic lines, each followed by a copy with one corrupted word.
    texts = [
        text
        for seed in range(40)
        for text in (
            random_text(seed, 30),
            apply_random_edits(random_words(seed, 30), seed, 1),
        )
    ]
    # A rotated line has the same SimHash and nearly the same n-grams, but exceeds the edit distance threshold.
    rotations = [
        " ".join(random_words(seed, 30)[shift:] + random_words(seed, 30)[:shift])
        for seed in range(40)
        for shift in range(4, 28, 4)
    ]
    removed_baseline, removed_with_collisions = (
        set(range(len(corpus))) - get_surviving_doc_ids(spark, corpus)
        for corpus in (texts, texts + rotations)
    )
    assert removed_baseline == removed_with_collisions == set(range(1, 80, 2))


def record_stored_row_counts(monkeypatch, column: str) -> list[int]:
    """Return a list that collects the row count of each intermediate table containing `column` as it is stored."""
    counts, original_store = [], shared._stored

    def store_and_count(*args):
        df = original_store(*args)
        if column in df.columns:
            counts.append(df.count())
        return df

    monkeypatch.setattr(shared, "_stored", store_and_count)
    return counts


def test_shared_passage_does_not_explode_join_input_per_word(spark, monkeypatch):
    # Synthetic lines that share a suffix but have too many unique words to be similar.
    texts = [f"{random_text(seed, 40)} {random_text(1000, 100)}" for seed in range(60)]
    counts = record_stored_row_counts(monkeypatch, "parity0")
    assert get_surviving_doc_ids(spark, texts) == set(range(60))
    assert max(counts) == len(texts)


def test_only_candidate_lines_are_searched(spark, monkeypatch):
    # Synthetic lines, one of which has a copy with a corrupted word.
    texts = [
        *(random_text(seed, 30) for seed in range(100)),
        apply_random_edits(random_words(0, 30), 0, 1),
    ]
    counts = record_stored_row_counts(monkeypatch, "simhash")
    assert get_surviving_doc_ids(spark, texts) == set(range(100))
    assert counts[0] == 2


def test_dissimilar_repetitive_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    # Synthetic low-quality lines: five words repeated 30 times each, two of them common to all lines.
    texts = [
        " ".join(
            word for word in ("the", "of", *random_words(seed, 3)) for _ in range(30)
        )
        for seed in range(60)
    ]
    counts = record_stored_row_counts(monkeypatch, "other")
    assert get_surviving_doc_ids(spark, texts) == set(range(60))
    assert max(counts) < 5 * len(texts)


def test_template_variants_avoid_all_pairs_comparison(spark, monkeypatch):
    # Synthetic lines that share a suffix and miss the threshold by two words, plus a corrupted copy of the first.
    texts = [
        " ".join([*(f"own{row}x{pos}" for pos in range(17)), *random_words(1, 60)])
        for row in range(400)
    ]
    counts = record_stored_row_counts(monkeypatch, "other")
    assert get_surviving_doc_ids(
        spark, [*texts, apply_random_edits(texts[0].split(), 0, 15)]
    ) == set(range(400))
    assert max(counts) < 15 * len(texts)


@pytest.mark.parametrize("percent", [80, 60])
def test_large_buckets_yield_all_similar_pairs(
    spark, monkeypatch, without_python, percent
):
    # Synthetic variants of two templates near the threshold, plus repetitive lines distinguishable only by word order.
    rng = random.Random(0)
    fillers = random_words(1, 150)
    texts = []
    for template in (random_words(2, 24), random_words(3, 60)):
        limit = len(template) * (100 - percent) // percent
        for _ in range(60):
            extra_words = rng.choices(fillers, k=limit + rng.randint(-1, 3))
            texts.append(" ".join([*extra_words[:3], *template, *extra_words[3:]]))
    texts += [
        " ".join(rng.choices(["a", "bb", "ccc"], k=rng.randint(10, 14)))
        for _ in range(80)
    ]
    # Hide existing clusters from the search so that transitive matches cannot mask a missed pair.
    found_pairs = set()
    original_buckets = lines.contested_buckets
    original_search = lines.pairs_across_groups

    def search_and_record(buckets_df, candidates_df, roots_df, *args):
        pairs_df = original_search(buckets_df, candidates_df, roots_df.limit(0), *args)
        text_by_node = dict(candidates_df.select("node", "normal").collect())
        found_pairs.update(
            frozenset(text_by_node[node] for node in pair)
            for pair in pairs_df.collect()
        )
        return pairs_df

    monkeypatch.setattr(
        lines,
        "contested_buckets",
        lambda *args: original_buckets(*args[:2], args[2].limit(0), args[3]),
    )
    monkeypatch.setattr(lines, "pairs_across_groups", search_and_record)
    assert get_surviving_doc_ids(
        spark, texts, lines.LineMatchConfig(percent)
    ) == brute_force_surviving_ids(texts, percent)
    for pair in set(map(frozenset, combinations(set(texts), 2))) - found_pairs:
        left, right = (text.split() for text in pair)
        assert (
            edit_distance(left, right)
            > max(len(left), len(right)) * (100 - percent) // 100
        )


def test_edit_similarity_is_exact_when_common_prefix_and_suffix_overlap(spark):
    rng = random.Random(0)
    texts = [rng.choices(["a", "bb"], [5, 1], k=rng.randint(1, 17)) for _ in range(80)]
    pairs = list(combinations(texts, 2))
    pairs_df = spark.createDataFrame(
        pa.table(
            {"one": [left for left, _ in pairs], "other": [right for _, right in pairs]}
        )
    )
    similar_col = are_similar(
        encode_words_as_symbols(F.col("one")),
        encode_words_as_symbols(F.col("other")),
        80,
    ).alias("similar")
    assert values(pairs_df.select(similar_col), "similar") == [
        is_similar(*map(" ".join, pair)) for pair in pairs
    ]


def test_very_long_line_matches_copy_with_prefix_removed(spark):
    words = random_words(1, 5000)
    other_words = random_words(2, 5000)
    texts = [
        " ".join(line_words)
        for line_words in (
            words,
            words[1000:],
            other_words,
            [*other_words[1000:-1], "changed"],
        )
    ]
    assert get_surviving_doc_ids(spark, texts) == {0, 2, 3}


def test_edit_similarity_is_exact_for_shifted_long_lines(spark):
    words = random_words(1, 20_000)
    pair_df = spark.createDataFrame(pa.table({"one": [words], "other": [words[500:]]}))
    similar_col = are_similar(
        encode_words_as_symbols(F.col("one")),
        encode_words_as_symbols(F.col("other")),
        80,
    ).alias("similar")
    assert values(pair_df.select(similar_col), "similar") == [True]


def test_preserves_first_occurrence_and_other_columns(spark):
    rows = [
        (2, "ACCEPT  cookies!\nTwo\n\n***\ntwo."),
        (1, "One\nAccept cookies\r\n\n***\n"),
        (3, "“one”"),
        (4, None),
    ]
    docs = create_documents_df(spark, rows)
    result = lines.drop_repeated_lines(docs)
    assert result.columns == docs.columns
    expected = [
        (text, "removed")
        for text in ("One\nAccept cookies\r\n\n***\n", "Two\n\n***", "", None)
    ]
    assert values(result.orderBy("doc_id"), "text", "removed") == expected


def test_edge_case_documents(spark, corpus_folder):
    result = collect_rows(
        queries.line_dedup(spark, corpus_folder(edge_case_documents()))
    )
    assert row_multiset(result, "doc_id", "n_lines") == Counter(
        (doc_id, 0 if text is None else len(re.split("\n", text)))
        for doc_id, text, _ in edge_case_documents()
    )
    removed = row_multiset(result, "doc_id", "n_removed")
    assert removed >= Counter(
        {
            (903, 0): 1,
            (904, 1): 1,
            (906, 1): 2,
            (907, 0): 1,
            (None, 1): 1,
            (2**63 - 1, 1): 1,
        }
    )


def test_empty_table(spark):
    assert lines.deduplicate_lines(create_documents_df(spark, [])).count() == 0
