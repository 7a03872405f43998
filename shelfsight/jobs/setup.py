"""Initialize a warehouse and register its tables and views for SQL access."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.jobs.views import VIEWS
from shelfsight.schemas import SCHEMAS, WAREHOUSE_TABLES
from shelfsight.session import run_concurrently
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.warehouse import Warehouse

INITIAL_BATCH = "initial"


def load_tables(warehouse: Warehouse, source: TableFolder) -> None:
    """Run the idempotent initial load of the six tables. A frontier row without a URL fails that table's load."""
    load_tasks = [
        partial(warehouse.log(name).append, source.read(name), INITIAL_BATCH)
        for name in WAREHOUSE_TABLES
    ]
    run_concurrently(warehouse.spark, load_tasks)


def register_tables_and_views(warehouse: Warehouse) -> None:
    """Register the six tables, if absent, and create or replace the twelve views in the warehouse database."""
    spark = warehouse.spark
    database = warehouse.database
    if not database or not database.isidentifier():
        raise ValueError(f"the warehouse needs a plain database name, not {database!r}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :root",
        {"root": warehouse.root.uri},
    )
    for name in WAREHOUSE_TABLES:
        table = f"{database}.{name}"
        location = warehouse.log(name).location
        location.create()
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(
                table,
                location.uri,
                "parquet",
                SCHEMAS[name],
                recursiveFileLookup="true",
            )
    warehouse.remember_database()
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(db=database)}"
        )


def count_relation_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each registered table and view."""
    relation_types = dict.fromkeys(WAREHOUSE_TABLES, "table") | dict.fromkeys(
        VIEWS, "view"
    )
    counts = [
        warehouse.spark.table(f"{warehouse.database}.{name}").agg(
            F.lit(name).alias("relation_name"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
        )
        for name, kind in relation_types.items()
    ]
    return reduce(DataFrame.union, counts)
