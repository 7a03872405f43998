"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

from shelfsight.llm import queries
from shelfsight.llm.secret_scan import RULES, BlobLedger, scan_versions
from tests.llm.corpora import row_multiset, create_documents_df, edge_case_documents
from tests.support import read_rows, collect_rows, values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = (
    "Token",
    "api_key",
    "secret",
    "ſecret",
    ": ",
    "AKIA",
    "0123456789",
    "abcdef",
    "XYZ",
    *'=" 😀\n',
)
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3


def brute_force_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_brute_force(spark, folders, corpus_folder, without_python):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(folders["sample"], "documents")
    ] + edge_case_documents()
    rows += [
        (2000 + seed, "".join(random.Random(seed).choices(FRAGMENTS, k=80)))
        for seed in range(400)
    ]
    rows += [
        (None, f"😀 {FAKE_ACCESS_KEY} " * 20_000),
        (None, "token=secret: not-found-after-a-short-match"),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = brute_force_secret_spans(text)
        kind_counts = Counter(span[0] for span in spans)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized,
        ] += 1
    result = queries.secret_findings(spark, corpus_folder(rows))
    assert (
        row_multiset(
            result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        )
        == expected
    )


def test_detects_additional_secret_formats(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "web_token": "eyJmadeupmadeup.eyJmadeupmadeup." + "madeup" * 4,
        "service_token": "ghp_" + "madeup" * 5,
        "url_password": "://reader:madeup@",
    }
    docs = create_documents_df(
        spark,
        [(doc_id, f"é {secret} x") for doc_id, secret in enumerate(secrets.values())],
    )
    result = scan_versions(
        docs, ["doc_id"], BlobLedger(spark, str(tmp_path / "ledger"))
    ).orderBy("version")
    expected = [
        [{"start": 2, "end": 2 + len(secret), "kind": kind}]
        for kind, secret in secrets.items()
    ]
    assert values(result, "findings") == expected


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger, scan_counts = BlobLedger(spark, str(tmp_path / "ledger")), Counter()

    def scan(history: list[tuple], rules=RULES) -> tuple[dict, Counter]:
        nonlocal scan_counts
        versions = spark.createDataFrame(
            history, "path string, commit int, text string"
        )
        rows = collect_rows(scan_versions(versions, ["path", "commit"], ledger, rules))
        previous, scan_counts = scan_counts, Counter(
            rule for rules in values(ledger.entries(), "rules") for rule in rules
        )
        return {
            tuple(row["version"].values()): len(row["findings"]) for row in rows
        }, scan_counts - previous

    history = [
        ("a.env", 1, FAKE_ACCESS_KEY),
        ("a.env", 2, "removed"),
        ("copy.env", 1, FAKE_ACCESS_KEY),
    ]
    assert scan(history) == (
        {("a.env", 1): 1, ("a.env", 2): 0, ("copy.env", 1): 1},
        {rule.name: 2 for rule in RULES},
    )

    history += [("moved.env", 3, FAKE_ACCESS_KEY), ("a.env", 3, "AKIASHORT")]
    finding_counts, new_scans = scan(history)
    assert (finding_counts["moved.env", 3], finding_counts["a.env", 3], new_scans) == (
        1,
        0,
        {rule.name: 1 for rule in RULES},
    )
    assert scan(history) == (finding_counts, {})

    updated_rules = [
        (
            replace(rule, version=2, pattern="AKIAS[A-Z]+")
            if rule.kind == "access"
            else rule
        )
        for rule in RULES
    ]
    finding_counts, new_scans = scan(history, updated_rules)
    assert (finding_counts["moved.env", 3], finding_counts["a.env", 3], new_scans) == (
        0,
        1,
        {"access@2": 3},
    )


def test_empty_table(spark, corpus_folder):
    assert queries.secret_findings(spark, corpus_folder([])).count() == 0
