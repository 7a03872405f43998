from collections import Counter

import corpus_pipeline
from shelfsight.llm.__main__ import main
from shelfsight.llm.corpus import read_documents
from shelfsight.sources.shared import materialize_as_parquet
from tests.llm.corpora import (
    row_multiset,
    edge_case_documents,
    random_words,
    random_text,
)
from tests.support import collect_rows, values


def test_each_stage_consumes_previous_stage_output(spark, corpus_folder):
    footer = "All rights reserved."
    rewrapped = "\n".join(
        " ".join(random_words(100, 40)[start : start + 20]) for start in (0, 20)
    )
    clean_rows = [
        (seed, f"{random_text(seed, 40)}\n{footer}", "ab"[seed % 2])
        for seed in range(100, 130)
    ]
    folder = corpus_folder(
        [
            *clean_rows,
            (200, rewrapped, "a"),
            (201, "too short", "a"),
            *edge_case_documents(),
        ]
    )
    docs, results = read_documents(spark, folder), {}
    columns = [*docs.columns, "n_chars"]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, folder))
        results[name] = collect_rows(docs)
    id_counts = {
        name: Counter(values(rows, "doc_id")) for name, rows in results.items()
    }

    assert id_counts["quality_rules"].keys() >= {*range(100, 130), 200}
    assert not id_counts["quality_rules"].keys() & {201, 900, 901, 909}
    assert [
        row["doc_id"] for row in results["line_dedup"] if footer in row["text"]
    ] == [100]
    assert all(row["n_chars"] == len(row["text"]) > 0 for row in results["line_dedup"])
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {200: 1, 906: 1}
    assert (
        row_multiset(results["curriculum_mix"], *columns).keys()
        <= row_multiset(results["near_dedup"], *columns).keys()
    )
    assert id_counts["curriculum_mix"][101] == 3
    assert (
        Counter(
            row["doc_id"] for row in results["sequence_packing"] if row["start"] == 0
        )
        == id_counts["curriculum_mix"]
    )


def test_empty_table(spark, corpus_folder):
    assert corpus_pipeline.run(spark, corpus_folder([])).count() == 0


def test_cli_writes_parquet_output(spark, corpus_folder, tmp_path):
    main(
        [
            "quality_rules",
            "--data",
            corpus_folder(edge_case_documents()),
            "--output",
            str(tmp_path / "report"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(
        edge_case_documents()
    )
