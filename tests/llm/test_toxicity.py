import random

import numpy as np
import pyarrow as pa

from shelfsight.llm import queries, toxicity
from shelfsight.llm.corpus import read_table
from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_words,
)
from tests.support import collect_rows, values

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def test_held_out_accuracy_on_sample(spark, folders):
    docs, labels = (
        read_table(spark, folders["sample"], name) for name in ("documents", "labels")
    )
    chain = toxicity.train_chain(docs, labels.where("doc_id % 3 > 0"), ["toxic"])
    held_out = labels.where("doc_id % 3 = 0").selectExpr("doc_id", "toxic = 1 AS truth")
    confusion_matrix = row_multiset(
        toxicity.score_toxicity(docs, chain).join(held_out, "doc_id"), "truth", "toxic"
    )
    assert confusion_matrix[True, True] >= 2 * confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False]


def test_classifier_chain_uses_earlier_probabilities_as_features(spark):
    # Synthetic words represent insults and threats. Only a few rows have an overall toxicity label.
    insults = random_words(1, 30)
    threats = random_words(2, 30)
    neutral_words = random_words(3, 300)
    rows, labels = [], []
    for doc_id in range(1600):
        rng = random.Random(doc_id)
        has_insult = rng.random() < 0.2
        has_threat = rng.random() < 0.2
        words = (
            rng.choices(neutral_words, k=40)
            + rng.sample(insults, 2 * has_insult)
            + rng.sample(threats, 2 * has_threat)
        )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, has_insult, has_threat, has_insult or has_threat))
    docs = create_documents_df(spark, rows)
    ground_truth = spark.createDataFrame(
        labels, "doc_id long, insult boolean, threat boolean, truth boolean"
    )
    train_labels = ground_truth.where("doc_id < 1200").selectExpr(
        "*", "if(doc_id < 40, truth, NULL) AS toxic"
    )

    def accuracy(categories: list[str]) -> float:
        scores = toxicity.score_toxicity(
            docs.where("doc_id >= 1200"),
            toxicity.train_chain(docs, train_labels, categories),
        )
        return np.mean(
            [
                toxic == labels[doc_id][3]
                for doc_id, toxic in values(scores, "doc_id", "toxic")
            ]
        )

    assert accuracy(["insult", "threat", "toxic"]) > 0.95 > 0.8 > accuracy(["toxic"])


def test_random_labels_give_low_out_of_fold_precision(spark):
    docs = create_documents_df(
        spark,
        [
            (seed, " ".join(random.Random(seed).sample(random_words(1, 3000), 200)))
            for seed in range(300)
        ],
    )
    labels = spark.range(300).selectExpr("id AS doc_id", "id % 2 AS toxic")
    assert (
        toxicity.train_chain(docs, labels, ["toxic"]).held_out["toxic"]["precision"]
        < 0.65
    )


def test_edge_case_documents_and_labels(spark, corpus_folder):
    labels = [
        (906, 1, 1),
        (906, 1, 0),
        (907, None, 0),
        (None, 0, 1),
        (900, 0, None),
        (909, 0, 0),
        (5, 1, 1),
    ]
    table = pa.Table.from_pylist(
        [dict(zip(LABEL_SCHEMA.names, row)) for row in labels], LABEL_SCHEMA
    )
    result = collect_rows(
        queries.toxicity_scores(
            spark, corpus_folder(edge_case_documents(), labels=table)
        )
    )
    assert len(result) == len(edge_case_documents())
    assert all(0 <= row["toxic_score"] <= 1 for row in result)
    assert {
        row["toxic_score"] for row in result if row["doc_id"] in (900, 901, 902)
    } == {0}


def test_nothing_is_flagged_without_labels(spark, corpus_folder):
    folder = corpus_folder(edge_case_documents(), labels=LABEL_SCHEMA.empty_table())
    assert set(values(queries.toxicity_scores(spark, folder), "toxic")) == {False}


def test_empty_table(spark, corpus_folder):
    assert (
        queries.toxicity_scores(
            spark, corpus_folder([], labels=LABEL_SCHEMA.empty_table())
        ).count()
        == 0
    )
