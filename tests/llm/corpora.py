"""Small test corpora. All texts, credentials and personal data in them are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import collect_rows

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """row document size node root first kept removed lines length start offset rank origin weights position
    measures repeats blob_id holder version spans labels""".split()
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghiklmnoprstuü", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    edited_words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(-seed - 10**6, num_edits),
    ):
        edited_words[index] = word
    return " ".join(edited_words)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, unusual whitespace, duplicates and an ID with two texts."""
    passage = random_text(1, 70)
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n\x0b\x0c\r ", "b"),
        (903, "One", "b"),
        (904, "one", None),
        (905, f"\n {passage} 😀 \x1c x\n\n{passage}\r\n", "é"),
        (906, passage, "a"),
        (906, passage, "a"),
        (907, random_text(2, 60), "Z"),
        (907, passage + " more", "Z"),
        (None, passage, "a"),
        (None, random_text(3, 55), None),
        (None, None, None),
        (-(2**63), random_text(4, 30), "b"),
        (2**63 - 1, random_text(4, 30).upper(), "b"),
        (908, random_text(5, 40_000) + " " + passage, "a"),
        (909, "spam " * 3000, "b"),
        (910, "7" * 100_000 + " " + "x" * 100_000, "b"),
    ]


def create_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS])
    )


def row_multiset(result: DataFrame | list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in collect_rows(result))


def component_labels(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
