"""Toxicity screening with a classifier chain of one linear model per category.

The chain is fitted on a bounded sample of the labelled documents, then scores every document without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.chains import (
    FEATURE_BITS,
    Link,
    Sparse,
    predict_chain_probabilities,
    fit_chain,
    compute_length_scale,
    hash_word_features,
)
from shelfsight.llm.corpus import bounded_sample, doc_id, text_or_empty
from shelfsight.llm.staging import staging
from shelfsight.llm.words import (
    Words,
    chunked_udf,
    build_list_array,
    build_struct_array,
)

MAX_TRAINING_ROWS = 6000
FOLDS = 3
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityChain:
    """The models in chain order, and each category's out-of-fold precision and recall on the training sample."""

    categories: Sequence[str]
    links: list[Link]
    held_out: dict[str, dict[str, float]]


def _extract_hashed_features(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    feature_indices = hash_word_features(words.vocabulary)[:, words.codes]
    packed_keys, counts = np.unique(
        words.owners << FEATURE_BITS | feature_indices, return_counts=True
    )
    row_indices = packed_keys >> FEATURE_BITS
    features_per_row = np.bincount(row_indices, minlength=len(texts))
    return build_struct_array(
        slots=build_list_array(
            (packed_keys % 2**FEATURE_BITS).astype(np.int32), features_per_row
        ),
        values=build_list_array(
            (counts * compute_length_scale(words)[row_indices]).astype(np.float32),
            features_per_row,
        ),
    )


def _precision_recall(truth: np.ndarray, chances: np.ndarray) -> dict[str, float]:
    flagged = (chances > THRESHOLD) & ~np.isnan(truth)
    true_positives = int((flagged & (truth == 1)).sum())
    return {
        "precision": true_positives / max(int(flagged.sum()), 1),
        "recall": true_positives / max(int((truth == 1).sum()), 1),
    }


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    num_folds: int = FOLDS,
) -> ToxicityChain:
    """Fit the chain on the full text of at most ``max_rows`` labelled documents, sampled by id hash.

    ``labels`` has a ``doc_id`` and a 0/1 or boolean column for each of the ``categories``, which are chained in the
    given order. A null label excludes the document from that category only. Conflicting labels resolve to positive,
    and duplicate ids resolve to the lexicographically greatest text. Rows with a null id or text are excluded from
    training. A category with no positive labels flags nothing.
    """
    label_aggs = [
        F.max((F.col(name).cast("int") > 0).cast("double")) for name in categories
    ]
    doc_labels = (
        labels.where(F.isnotnull("doc_id"))
        .groupBy(doc_id())
        .agg(F.array(*label_aggs).alias("labels"))
    )
    with staging(docs.sparkSession) as stage:
        sampled_labels = stage(bounded_sample(doc_labels, max_rows, "doc_id"))
        labelled = (
            docs.select(doc_id(), "text")
            .dropna()
            .join(F.broadcast(sampled_labels), "doc_id")
        )
        texts = labelled.groupBy("doc_id", "labels").agg(F.max("text").alias("text"))
        features = chunked_udf(
            _extract_hashed_features, "slots array<int>, values array<float>"
        )("text").alias("features")
        # Assign folds by text hash so that duplicates cannot leak between training and validation.
        featurized = texts.select(
            "doc_id",
            "labels",
            F.pmod(F.xxhash64("text"), F.lit(num_folds)).alias("fold"),
            features,
        )
        sample = (
            featurized.select("doc_id", "labels", "fold", "features.*")
            .toArrow()
            .sort_by("doc_id")
        )

    row_indices = np.repeat(
        np.arange(len(sample), dtype=np.int32),
        pc.list_value_length(sample["slots"]).to_numpy(),
    )
    feature_indices, values, y_true = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("slots", "values", "labels")
    )
    y_true = y_true.reshape(len(sample), len(categories))
    models, y_prob = fit_chain(
        Sparse(row_indices, feature_indices, values, len(sample)),
        y_true,
        sample["fold"].to_numpy(),
    )
    return ToxicityChain(
        categories,
        models,
        dict(zip(categories, map(_precision_recall, y_true.T, y_prob.T))),
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id`` with a flag and ``<category>_score`` per category, in reverse chain order.

    The score is a probability, and the flag is true when it exceeds ``threshold``. Texts are not truncated. A null or
    blank text scores 0. Ids do not affect scoring, so null and duplicate ids pass through. Other columns are ignored,
    and empty input returns no rows.
    """
    models = chain.links

    def score(texts: pa.Array) -> pa.ListArray:
        return build_list_array(
            predict_chain_probabilities(models, texts).ravel(),
            np.full(len(texts), len(models)),
        )

    scored = docs.select(
        doc_id(), chunked_udf(score, "array<double>")(text_or_empty()).alias("scores")
    )
    columns = [
        column
        for index, name in reversed(list(enumerate(chain.categories)))
        for column in (
            (F.get("scores", index) > threshold).alias(name),
            F.get("scores", index).alias(f"{name}_score"),
        )
    ]
    return scored.select("doc_id", *columns)
