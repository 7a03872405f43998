"""Predict each book's bestseller probability, to find strong candidates that are not flagged as bestsellers."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.numbers import normalize_rating
from shelfsight.learning import linear
from shelfsight.learning.evaluation import (
    TEST,
    TRAIN,
    filter_split,
    report_metrics,
    split,
)
from shelfsight.market import Market
from shelfsight.schemas import DEMAND_METRICS
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.shared import materialize
from shelfsight.sources.warehouse import Warehouse

BESTSELLER_MODEL = "bestseller_model"
CATEGORICAL_COLUMNS = ("publisher_name", "category")
# Positive labels are rare, so a publisher or category needs dozens of them before its own rate carries weight.
EFFECT_SHRINKAGE = 50.0
SCORE_BINS = 10_000


def _build_features() -> dict[str, Column]:
    def log_scale(column: str) -> Column:
        return F.log1p(F.greatest(column, F.lit(0)))

    list_price = F.col("standard_price_vnd")
    price = F.col("current_price_vnd")
    rating = F.col("rating_score")
    is_rated = (rating > 0) & (rating <= 100)
    return {
        "reviews": log_scale("review_count"),
        "unreviewed": F.col("review_count") <= 0,
        "stars": F.when(is_rated, normalize_rating(rating) - 4).otherwise(0),
        "unrated": ~is_rated,
        "list_price": log_scale("standard_price_vnd"),
        "discount": F.when(
            (price > 0) & (price < list_price), 1 - price / list_price
        ).otherwise(0),
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def score_books(release: TableFolder, books: DataFrame) -> DataFrame:
    """Add a ``score`` column to catalog rows using a saved model."""
    log_odds = linear.weighted_sum(
        _build_features(), linear.load_weights(release)
    ) + F.col("effects")
    return linear.with_effects(release, books, CATEGORICAL_COLUMNS).select(
        *books.columns, _sigmoid(log_odds).alias("score")
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC over finely binned scores: the probability that a bestseller outscores a non-bestseller."""
    bins = scored.groupBy(
        "split", F.floor(F.col("score") * SCORE_BINS).alias("step")
    ).agg(
        F.count_if("is_bestseller").cast("double").alias("hits"),
        F.count_if(~F.col("is_bestseller")).alias("others"),
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("split").orderBy("step"))
        - F.col("others") / 2
    )
    return bins.withColumn("wins", F.col("hits") * negatives_below).agg(
        F.sum(F.col("hits") + F.col("others")).cast("bigint").alias("test_books"),
        F.try_divide(F.sum("wins"), F.sum("hits") * F.sum("others")).alias(
            "area_under_roc"
        ),
    )


def train_bestseller_model(warehouse: Warehouse) -> DataFrame:
    """Train and publish a logistic regression on ``is_bestseller``, and return each book's probability as ``score``."""
    columns = (
        "book_id",
        "title",
        "standard_price_vnd",
        "current_price_vnd",
        *DEMAND_METRICS,
        *CATEGORICAL_COLUMNS,
    )
    books = materialize(
        Market(warehouse).catalog(*columns).withColumn("split", split())
    )
    train = filter_split(books, TRAIN)
    features = _build_features()
    label = F.col("is_bestseller")
    num_positives, num_negatives = train.agg(
        F.count_if(label), F.count_if(~label)
    ).first()
    if num_positives and num_negatives:
        weights = linear.fit_weights(
            LogisticRegression(regParam=0.001), train, features, label
        )
    else:
        train = train.limit(0)
        weights = {
            linear.INTERCEPT: math.log((num_positives + 1) / (num_negatives + 1))
        }
    prob = F.col("chance")
    fitted = train.withColumn(
        "chance", _sigmoid(linear.weighted_sum(features, weights))
    )
    effects = linear.fit_effects(
        fitted,
        CATEGORICAL_COLUMNS,
        label.cast("int") - prob,
        prob * (1 - prob),
        EFFECT_SHRINKAGE,
    )
    with warehouse.releases(BESTSELLER_MODEL).publish() as release:
        linear.save(release, weights, effects)
        scored = materialize(
            score_books(release, books).select(
                "book_id", "title", "split", label, "score"
            )
        )
        report_metrics(
            release, BESTSELLER_MODEL, compute_roc_auc(filter_split(scored, TEST))
        )
    return scored
