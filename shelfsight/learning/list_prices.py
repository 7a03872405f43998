"""Estimate list prices from book attributes, for budgeting and for detecting inflated discounts."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.learning import linear
from shelfsight.learning.evaluation import (
    TEST,
    TRAIN,
    filter_split,
    report_metrics,
    split,
)
from shelfsight.market import Market
from shelfsight.operators.medians import order_statistics
from shelfsight.operators.subjects import UDC_CLASSES
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.shared import materialize
from shelfsight.sources.warehouse import Warehouse

PRICE_MODEL = "price_model"
# Prices that differ from the estimate by more than these factors are treated as extraction errors. The first factor
# is applied to the median, the second to the initial fit.
WILD_FACTOR, OUTLIER_FACTOR = 20, 3
TYPICAL_PAGES, RECENT_YEAR = 250, 2020
# Each cover type and publisher gets its own price effect, which reaches half weight at EFFECT_SHRINKAGE books.
CATEGORICAL_COLUMNS = ("cover_type", "publisher")
EFFECT_SHRINKAGE = 3.0


def _clamp(value: Column, bound: float) -> Column:
    return F.greatest(F.lit(-bound), F.least(F.zeroifnull(value), F.lit(bound)))


def _build_features() -> dict[str, Column]:
    log_page_ratio = _clamp(F.ln(F.col("page_count") / TYPICAL_PAGES), 2.5)
    year = F.regexp_extract("publish_date", "[0-9]{4}", 0).try_cast("int")
    return {
        "size": log_page_ratio,
        "size_squared": log_page_ratio * log_page_ratio,
        "size_unknown": F.col("page_count") <= 0,
        "decades": _clamp((year - RECENT_YEAR) / 10, 5),
        **{f"class={code}": F.col("udc_code").eqNullSafe(code) for code in UDC_CLASSES},
    }


def _compute_median_price(books: DataFrame) -> int | None:
    """Return the exact lower median. An approximate median would make the model depend on the partitioning."""
    price_counts = books.groupBy("split", "known_price_vnd").count()
    statistics = order_statistics(
        price_counts, "split", "known_price_vnd", "count"
    ).first()
    return statistics and statistics.lower_middle


def _fit_price_model(release: TableFolder, train: DataFrame, median_price: int) -> None:
    """Fit a regression on log price, refit without outliers, and save the weights and categorical effects."""
    features = _build_features()
    target = F.ln("known_price_vnd")
    weights = {linear.INTERCEPT: math.log(median_price)}
    for factor in (WILD_FACTOR, OUTLIER_FACTOR):
        inliers = train.where(
            F.abs(target - linear.weighted_sum(features, weights)) <= math.log(factor)
        )
        if not inliers.isEmpty():
            weights = linear.fit_weights(
                LinearRegression(solver="normal", regParam=0.001),
                inliers,
                features,
                target,
            )
    residual = target - linear.weighted_sum(features, weights)
    linear.save(
        release,
        weights,
        linear.fit_effects(
            inliers, CATEGORICAL_COLUMNS, residual, F.lit(1), EFFECT_SHRINKAGE
        ),
    )


def predict_prices(release: TableFolder, books: DataFrame) -> DataFrame:
    """Add ``predicted_price_vnd`` using a saved model."""
    price = F.exp(
        linear.weighted_sum(_build_features(), linear.load_weights(release))
        + F.col("effects")
    )
    return linear.with_effects(release, books, CATEGORICAL_COLUMNS).select(
        *books.columns, price.alias("predicted_price_vnd")
    )


def train_price_model(warehouse: Warehouse) -> DataFrame:
    """Train and publish the price model, and return every book with its actual and predicted list price."""
    feature_columns = (
        "page_count",
        "cover_type",
        "publisher",
        "publish_date",
        "udc_code",
    )
    actual = F.col("known_price_vnd")
    predicted = F.col("predicted_price_vnd")
    books = materialize(
        Market(warehouse)
        .catalog("book_id", "title", "standard_price_vnd", *feature_columns)
        .withColumn(
            "known_price_vnd",
            F.when(F.col("standard_price_vnd") > 0, F.col("standard_price_vnd")),
        )
        .withColumn("split", F.when(actual.isNull(), "unpriced").otherwise(split()))
    )
    median_price = _compute_median_price(filter_split(books, TRAIN))
    with warehouse.releases(PRICE_MODEL).publish() as release:
        if median_price is None:
            predictions = books.withColumn(
                "predicted_price_vnd", F.lit(None).cast("double")
            )
        else:
            _fit_price_model(release, filter_split(books, TRAIN), median_price)
            predictions = predict_prices(release, books)
        predictions = materialize(
            predictions.select("book_id", "title", "split", actual, predicted)
        )
        metrics = filter_split(predictions, TEST).agg(
            F.count("*").alias("test_books"),
            F.percentile_approx(F.abs(actual - predicted), 0.5).alias(
                "median_error_vnd"
            ),
            F.percentile_approx(
                F.abs(actual - F.lit(median_price).cast("double")), 0.5
            ).alias("baseline_error_vnd"),
        )
        report_metrics(release, PRICE_MODEL, metrics)
    return predictions
