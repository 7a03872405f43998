"""Tests for PII detection. All addresses and numbers in this module are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from shelfsight.llm import pii, queries, tagger
from shelfsight.llm.corpus import read_table
from shelfsight.llm.pii_rules import KINDS, rule_spans
from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import read_rows, collect_rows, values

FRAGMENTS = (
    "a",
    "_",
    "@",
    ".",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "0",
    "25",
    "256",
    "4111",
    "1111",
    "1.1",
    "b.c",
    "555 1",
)


def luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    doubled = "".join(str(digit * (1 + i % 2)) for i, digit in enumerate(digits))
    return 16 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(re.findall("[0-9]", value)) <= 15,
    ),
)


def brute_force(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark, folders):
    docs = read_table(spark, folders["sample"], "documents")
    return pii.train_span_model(pii.label_by_rules(docs.where("doc_id % 2 = 0")))


def test_linear_time_patterns_match_reference_patterns():
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=60)) for seed in range(5000)
    ]
    assert list(map(rule_spans, texts)) == list(map(brute_force, texts))
    assert {span[0] for text in texts for span in rule_spans(text)} == set(KINDS)


def path_score(scores: np.ndarray, transitions: np.ndarray, path: tuple) -> float:
    return scores[np.arange(len(path)), path].sum() + sum(
        transitions[tag_pair] for tag_pair in pairwise(path)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = tagger.Tagger.untrained(3, rng)
    weights.transitions[:] = rng.normal(size=(3, 3))
    symbols = rng.integers(5, size=(4, 1))
    tags = rng.integers(3, size=(4, 1))

    def compute_loss() -> float:
        scores = tagger.compute_emissions(weights, symbols)[:, :, 0].astype(float)
        path_scores = [
            path_score(scores, weights.transitions, path)
            for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            scores, weights.transitions, tuple(tags[:, 0])
        )

    for param, grad in zip(weights, tagger.compute_gradients(weights, symbols, tags)):
        # Keep the perturbation small enough not to cross a non-differentiable point of the hard activations.
        delta = rng.normal(0, 0.0001, param.shape).astype(np.float32)
        param += delta
        loss_plus = compute_loss()
        param -= 2 * delta
        loss_minus = compute_loss()
        param += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * delta).sum(), rel=0.02, abs=3e-7
        )


def test_viterbi_finds_best_path_and_prefilter_has_no_false_negatives():
    for seed in range(40):
        rng = np.random.default_rng(seed)
        lengths, transitions = np.array([2, 5, 1, 5]), rng.normal(size=(3, 3))
        scores = rng.normal(size=(lengths.sum(), 3)) + [seed % 5, 0, 0]
        decoded = tagger.viterbi(scores, lengths, transitions)
        for seq_scores, tags in zip(
            *(np.split(rows, np.cumsum(lengths)[:-1]) for rows in (scores, decoded))
        ):
            padded_scores = np.pad(seq_scores, ((1, 1), (0, 0)))
            paths = product(range(3), repeat=len(seq_scores))
            best_path = max(
                paths,
                key=lambda path: path_score(padded_scores, transitions, (0, *path, 0)),
            )
            assert tuple(tags) == best_path
            assert tagger.may_contain_span(seq_scores[:, :, None], transitions)[
                0
            ] or not any(best_path)


def test_tagger_finds_held_out_spans_without_rules(model, folders):
    texts = [
        row["text"]
        for row in read_rows(folders["sample"], "documents")
        if row["doc_id"] % 2
    ]
    expected = {
        (row, span) for row, text in enumerate(texts) for span in brute_force(text)
    }
    # The tagger does not distinguish between digits, so card check digits are validated separately with Luhn.
    tagged = [
        (row, span, texts[row][span[1] : span[2]])
        for row, span in model.spans(pa.array(texts))
    ]
    predicted = {
        (row, span) for row, span, value in tagged if span[0] != "card" or luhn(value)
    }
    assert len(expected) > 30
    assert len(predicted & expected) >= 0.9 * len(expected | predicted)


def test_spans_are_not_split_at_window_boundaries(model):
    value = "jo.reader@post.example.com"
    filler = random_text(1, 300)
    texts = [
        f"{filler[:start]} {value} {filler}"
        for start in range(pii.STRIDE - 40, pii.STRIDE + 10)
    ]
    starts = [text.index(value) for text in texts]
    expected = [
        (row, ("email", start, start + len(value))) for row, start in enumerate(starts)
    ]
    assert list(model.spans(pa.array(texts))) == expected


def test_query_matches_brute_force(spark, folders, corpus_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(folders["tiny"], "documents")
    ]
    rows += [
        *edge_case_documents(),
        (None, "😀 " * 100_000 + "+1 (212) 555-0147"),
        (950, "1 " * 50_000),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = [] if doc_id == 910 else brute_force(text or "")
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    result = collect_rows(queries.personal_data(spark, corpus_folder(rows)))
    assert (
        row_multiset(
            result,
            "doc_id",
            "n_email",
            "n_ip",
            "n_card",
            "n_phone",
            "base_sha256",
            "spans",
        )
        == expected
    )


def test_empty_table(spark, corpus_folder):
    assert queries.personal_data(spark, corpus_folder([])).count() == 0
