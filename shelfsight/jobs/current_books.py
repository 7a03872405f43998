"""Incrementally maintain the materialized table of current books without rescanning the observation log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsight.operators.books import fill_placeholders, get_book_upserts
from shelfsight.schemas import OBSERVATIONS, SCHEMAS, STRING, table_schema
from shelfsight.sources.warehouse import Warehouse

CURRENT_BOOKS = "current_books"
CURRENT_BOOKS_SCHEMA = StructType(
    [*SCHEMAS[OBSERVATIONS], *table_schema(change_kind=STRING)]
)


def merge_books(warehouse: Warehouse, observations_df: DataFrame) -> DataFrame:
    """Upsert a batch of new or late-arriving observations into the table, writing only the changed books.

    Returns the full table with placeholders filled in and ``change_kind`` set to this merge's effect on each book.
    """
    table = warehouse.keyed(CURRENT_BOOKS, CURRENT_BOOKS_SCHEMA, ["title"])
    version = table.last_version() + 1
    table.merge(get_book_upserts(observations_df, table.read(observations_df)), version)
    change_kind = F.when(F.col("version") == version, F.col("change_kind")).otherwise(
        "unchanged"
    )
    return (
        fill_placeholders(table.read_versioned())
        .withColumn("change_kind", change_kind)
        .drop("version")
    )
