from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsight.llm import mixing, queries
from shelfsight.llm.corpus import read_documents, read_table
from shelfsight.sources import shared
from shelfsight.sources.files import Location
from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, read_rows, collect_rows, values


def brute_force_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_words = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_words * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in weights if shares[source] > 3 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_query_meets_targets_with_whole_documents(
    spark, folders, corpus_folder, without_python
):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(folders["sample"], "documents")
    ]
    rows += [*edge_case_documents(), (950, None, "wordless")]
    result = collect_rows(queries.curriculum_mix(spark, corpus_folder(rows)))
    expected = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    assert row_multiset(result, "doc_id", "source", "size") == expected

    by_source = defaultdict(list)
    for row in result:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(values(source_rows, "size"))
        for source, source_rows in by_source.items()
    }
    for source, target in brute_force_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        copies = {row["taken"] / row["size"] for row in source_rows if row["size"]} or {
            0
        }
        assert copies <= {0, 1, 2, 3} and max(copies) - min(copies) <= 1
        if source != "a":
            assert sum(values(source_rows, "taken")) == pytest.approx(target, rel=0.005)


def test_mix_follows_schedule_and_is_deterministic(spark):
    curves = {
        "rising": [0.0, 2.0],
        "falling": [3.0, 1.0, 0.0, 0.0],
        "flat": [1.0],
        "off": [0.0, None],
    }
    sources = [*curves, "unlisted"]
    docs = create_documents_df(
        spark, [(i, random_text(i, 5 + i % 11), sources[i % 5]) for i in range(2500)]
    )
    schedule = spark.createDataFrame(
        pa.table({"source": list(curves), "weights": list(curves.values())})
    )
    plan = collect_rows(mixing.plan_mix(docs, schedule))
    total_words = sum(values(plan, "size"))
    progress = np.linspace(0, 1, 3001)
    rates = {
        s: np.interp(progress, np.linspace(0, 1, len(c)), c)
        for s, c in curves.items()
        if s != "off"
    }
    for source in sources:
        for cutoff in (0.2, 0.5, 0.8, 1.0):
            expected_words = (
                total_words
                * rates.get(source, 0 * progress)[progress <= cutoff].sum()
                / sum(rates.values()).sum()
            )
            actual_words = sum(
                row["size"]
                for row in plan
                if row["source"] == source
                for position in row["positions"]
                if position <= cutoff
            )
            assert actual_words == pytest.approx(expected_words, abs=25)

    mixed = collect_rows(mixing.mix_documents(docs.repartition(5), schedule))
    expected_order = sorted(
        (position, row["doc_id"]) for row in plan for position in row["positions"]
    )
    assert values(mixed, "doc_id") == [doc_id for _, doc_id in expected_order]


def test_query_report_matches_training_stream(spark, corpus_folder, without_python):
    folder = corpus_folder(
        [(i, random_text(i, 5 + i % 11), "aaaabc"[i % 6]) for i in range(300)]
        + edge_case_documents()[:15]
    )
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        result = collect_rows(queries.curriculum_mix(spark, folder))
    finally:
        spark.conf.unset(coalesce_conf_key)
    docs = read_documents(spark, folder)
    mixed = collect_rows(
        mixing.mix_documents(docs, mixing.build_round_robin_schedule(docs))
    )
    reported_steps = sorted(
        (step, row["doc_id"], row["size"]) for row in result for step in row["steps"]
    )
    assert reported_steps == [
        (step, row["doc_id"], len(split_words(row["text"])))
        for step, row in enumerate(mixed)
    ]
    assert all(row["taken"] == row["size"] * len(row["steps"]) for row in result)
    assert {len(row["steps"]) for row in result} == {0, 1, 2, 3}


def test_mix_preserves_input_columns(spark):
    docs = create_documents_df(spark, edge_case_documents())
    mixed = mixing.mix_documents(
        docs, mixing.build_round_robin_schedule(docs), budget_share=5.0
    )
    assert_same_rows(
        mixed, [row for row in collect_rows(docs) if split_words(row["text"])] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_table_and_null_text(spark, corpus_folder, rows):
    assert values(
        queries.curriculum_mix(spark, corpus_folder(rows)), "target", "taken"
    ) == [(0, 0)] * len(rows)


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def find_nodes_with_text_column(node) -> list[str]:
    """Return the names of the executed plan nodes whose output schema includes the text column."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return find_nodes_with_text_column(node.executedPlan())
    if name.endswith("QueryStage"):
        return find_nodes_with_text_column(node.plan())
    descendants = [
        node_name
        for i in range(node.children().size())
        for node_name in find_nodes_with_text_column(node.children().apply(i))
    ]
    return (
        [name, *descendants]
        if "text:string" in node.schema().catalogString()
        else descendants
    )


@pytest.mark.parametrize(
    ("partition_size", "join"), [("64m", "ShuffledHashJoin"), ("1b", "SortMergeJoin")]
)
def test_text_is_shuffled_once_and_large_partitions_use_spillable_join(
    without_broadcasts, corpus_folder, monkeypatch, partition_size, join
):
    spark = without_broadcasts
    original_store = shared._stored
    node_counts = Counter()
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_size)

    def record_plan_and_store(df, *args):
        df.collect()
        node_counts.update(
            find_nodes_with_text_column(df._jdf.queryExecution().executedPlan())
        )
        return original_store(df, *args)

    monkeypatch.setattr(shared, "_stored", record_plan_and_store)
    docs = read_table(
        spark,
        corpus_folder([(i, random_text(i, 20), "abc"[i % 3]) for i in range(60)]),
        "documents",
    )
    mixing.build_curriculum(docs, mixing.build_round_robin_schedule(docs))
    assert (
        node_counts["Exchange"],
        node_counts["BroadcastExchange"],
        node_counts[join],
    ) == (1, 0, 1)


def test_stream_matches_mix_with_nulls_and_duplicates_and_cleans_up(without_broadcasts):
    spark = without_broadcasts
    edge_cases_df = create_documents_df(
        spark, edge_case_documents()[:15] + [(None, "again and again", None)] * 30
    )
    docs = edge_cases_df.withColumn(
        "lang", F.explode(F.array(F.lit("en"), F.lit("vi"), F.lit(None)))
    )
    schedule = mixing.build_round_robin_schedule(docs)
    tables_before = spark.catalog.listTables()
    stream = mixing.build_curriculum(docs, schedule).stream.orderBy("step")
    assert values(stream, "step", "row") == list(
        enumerate(collect_rows(mixing.mix_documents(docs, schedule)))
    )
    assert spark.catalog.listTables() == tables_before
    assert not any(
        name.startswith("parked")
        for name in Location(spark, shared.get_shared_dir(spark)).children()
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
