"""Queries that build a complete warehouse from the input tables and run jobs against it."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsight.jobs.daily import run_daily, summarize_table_growth
from shelfsight.jobs.setup import (
    register_tables_and_views,
    load_tables,
    count_relation_rows,
)
from shelfsight.plans.trial import RUN_AT
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.warehouse import Warehouse


def warehouse_setup(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the six tables, register them and the twelve views in a new SQL database, and return their row counts."""
    warehouse = Warehouse.trial(
        spark, database=database or f"shelfsight_{uuid.uuid4().hex}"
    )
    load_tables(warehouse, TableFolder(spark, data_dir))
    register_tables_and_views(warehouse)
    return count_relation_rows(warehouse)


def daily_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load a warehouse, run the full daily pipeline, and return the resulting catalog."""
    inputs = TableFolder(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    load_tables(warehouse, inputs)
    return run_daily(warehouse, inputs, run_at).catalog()


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Test recovery: stop the daily run before it writes outcomes, resume it, and return each table's growth."""
    inputs = TableFolder(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    load_tables(warehouse, inputs)
    run_daily(warehouse, inputs, run_at, stop_after="observations")
    reopened = Warehouse(spark, warehouse.root.path)
    run_daily(reopened, inputs, run_at)
    return summarize_table_growth(reopened)
