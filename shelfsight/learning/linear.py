"""A linear model with a few numeric features, plus per-level effects for high-cardinality categorical columns.

The weights are fitted by MLlib. The effects are mean residuals shrunk towards zero, and are kept in a table because
the number of publishers is unbounded.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.joins import skew_join
from shelfsight.schemas import DOUBLE, STRING, table_schema
from shelfsight.sources.folder import TableFolder

Weights = dict[str, float]

INTERCEPT = "intercept"
WEIGHT_SCHEMA = table_schema(feature=STRING, weight=DOUBLE)
EFFECT_SCHEMA = table_schema(feature=STRING, level=STRING, effect=DOUBLE)
# Floating-point summation order varies between runs; rounding keeps that noise out of the predictions.
WEIGHT_DECIMALS = 5


def fit_weights(
    estimator: Estimator, df: DataFrame, features: Mapping[str, Column], label: Column
) -> Weights:
    vector = array_to_vector(
        F.array(*[feature.cast("double") for feature in features.values()])
    )
    model = estimator.fit(
        df.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    weights = dict(zip(features, model.coefficients.toArray())) | {
        INTERCEPT: model.intercept
    }
    return {
        name: round(float(weight), WEIGHT_DECIMALS) for name, weight in weights.items()
    }


def weighted_sum(features: Mapping[str, Column], weights: Weights) -> Column:
    terms = [
        feature.cast("double") * weights[name]
        for name, feature in features.items()
        if weights.get(name)
    ]
    return sum(terms, F.lit(weights[INTERCEPT]))


def fit_effects(
    df: DataFrame,
    columns: Sequence[str],
    residual: Column,
    hessian: Column,
    shrinkage: float,
) -> DataFrame:
    """Estimate the effect of each ``feature`` and ``level`` as ``sum(residual) / (sum(hessian) + shrinkage)``."""
    decimal_columns = {
        "residual": residual.cast("decimal(18,9)"),
        "evidence": hessian.cast("decimal(18,9)"),
    }
    levels = (
        df.withColumns(decimal_columns)
        .unpivot(list(decimal_columns), list(columns), "feature", "level")
        .dropna()
    )
    return levels.groupBy("feature", "level").agg(
        (F.sum("residual") / (F.sum("evidence") + shrinkage)).alias("effect")
    )


def save(release: TableFolder, weights: Weights, effects: DataFrame) -> None:
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    release.write_all(
        {
            "weights": release.spark.tvf.explode(weight_map).toDF(*WEIGHT_SCHEMA.names),
            "effects": effects,
        }
    )


def load_weights(release: TableFolder) -> Weights:
    """Collect the saved weights to the driver. There is one per numeric feature, so a few dozen at most."""
    return dict(release.read("weights", WEIGHT_SCHEMA).collect())


def with_effects(
    release: TableFolder, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``effects``, the sum of the saved effects for the row's categorical levels. Unseen levels contribute 0."""
    effects = release.read("effects", EFFECT_SCHEMA)
    df = df.withColumn("effects", F.lit(0.0))
    for column in columns:
        level_effects = effects.where(F.col("feature") == column).select(
            F.col("level").alias(column), "effect"
        )
        df = skew_join(df, level_effects, column, "left")
        df = df.withColumn("effects", F.col("effects") + F.zeroifnull("effect")).drop(
            "effect"
        )
    return df
