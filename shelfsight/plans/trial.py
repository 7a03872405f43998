"""Shared setup for running jobs in a sandbox warehouse."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from shelfsight.sources.folder import TableFolder
from shelfsight.sources.warehouse import Warehouse

# Sandbox runs default to a fixed timestamp so that their outputs can be compared.
RUN_AT = datetime(2025, 7, 1, tzinfo=UTC)


def create_sandbox(spark: SparkSession, data_dir: str) -> tuple[TableFolder, Warehouse]:
    """Return the input tables and a new warehouse that uses them as read-only history, without copying them."""
    inputs = TableFolder(spark, data_dir)
    return inputs, Warehouse.trial(spark, history=inputs)
