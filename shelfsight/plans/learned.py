"""Queries that train a model, publish it, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from shelfsight.learning.bestsellers import train_bestseller_model
from shelfsight.learning.book_classes import train_subject_classifier
from shelfsight.learning.gap_themes import train_gap_themes
from shelfsight.learning.list_prices import train_price_model
from shelfsight.plans.trial import create_sandbox
from shelfsight.schemas import RULE_TERMS


def learned_book_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subject class of each book with an overview, using a classifier trained on the stored labels."""
    _, warehouse = create_sandbox(spark, data_dir)
    return train_subject_classifier(warehouse)


def learned_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's list price from its size, binding, publisher, age and subject class."""
    _, warehouse = create_sandbox(spark, data_dir)
    return train_price_model(warehouse)


def learned_bestseller_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each book has a bestseller badge, without using its badge as a feature."""
    _, warehouse = create_sandbox(spark, data_dir)
    return train_bestseller_model(warehouse)


def learned_gap_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a theme by text clustering to each book that has an overview and is missing from the library."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return train_gap_themes(warehouse, inputs.read(RULE_TERMS))
