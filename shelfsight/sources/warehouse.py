"""The warehouse directory, through which all jobs share state."""

import os
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsight.schemas import SCHEMAS, WAREHOUSE_TABLES
from shelfsight.sources.files import Location
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.shared import new_scratch_path
from shelfsight.sources.tables import KeyedTable, LogTable, ReleaseStore

# Holds an empty marker directory for each SQL database in which the warehouse is registered.
DATABASES_DIR = "_databases"


class Warehouse:
    """The tables stored under ``root``.

    ``history`` is a read-only directory of historical rows. Its tables are unioned with the warehouse's logs on read,
    so jobs can build on existing data without copying it. ``database`` names the SQL database in which to register
    the logs. The warehouse persists this name so that every later append refreshes the registered tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike,
        history: TableFolder | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, os.fspath(root))
        self.history = history
        self.database = database

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        history: TableFolder | None = None,
        database: str | None = None,
    ) -> "Warehouse":
        """Create a sandbox warehouse in the shared directory, for running jobs without modifying production tables."""
        return cls(spark, new_scratch_path(spark, "warehouse"), history, database)

    def read(self, name: str) -> DataFrame:
        """Return the union of a log's historical and appended rows. A table that was never written is empty."""
        appended = self.log(name).read()
        return (
            self.history.read(name).unionByName(appended) if self.history else appended
        )

    def log(self, name: str, schema: StructType | None = None) -> LogTable:
        return LogTable(
            self.root / name,
            schema or SCHEMAS[name],
            partial(self._refresh_sql_tables, name),
        )

    def remember_database(self) -> None:
        (self.root / DATABASES_DIR / self.database).create()

    def _refresh_sql_tables(self, name: str) -> None:
        for database in (
            (self.root / DATABASES_DIR).children() if name in WAREHOUSE_TABLES else ()
        ):
            if self.spark.catalog.tableExists(f"{database}.{name}"):
                self.spark.catalog.refreshTable(f"{database}.{name}")

    def keyed(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.root / name, schema, keys)

    def releases(self, name: str) -> ReleaseStore:
        return ReleaseStore(self.root / name)
