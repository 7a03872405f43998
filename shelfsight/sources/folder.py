"""A directory of Parquet tables, each a file or subdirectory named ``<name>.parquet``."""

import os
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsight.schemas import INSIGHTS, LEDGER, SCHEMAS
from shelfsight.session import run_concurrently
from shelfsight.sources.files import Location

# These tables do not exist until the first checkout and the first analysis, respectively.
OPTIONAL_TABLES = (LEDGER, INSIGHTS)
ROW_GROUP_BYTES = 128 * 1024 * 1024


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(*[f"NULL AS `{name}`" for name in schema.names])
        .to(schema.toNullable())
    )


class TableFolder:
    """Reads input tables with their declared schemas, and stores the tables of a release."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.root = Location(spark, os.fspath(path))

    def location(self, name: str) -> Location:
        return self.root / f"{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. A missing ledger or insights table is treated as empty; any other missing table is an error."""
        schema = schema or SCHEMAS.get(name)
        location = self.location(name)
        if name in OPTIONAL_TABLES and not location.exists():
            return empty_table(self.spark, schema)
        return self.spark.read.load(location.path, format="parquet", schema=schema)

    def read_spread(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with enough parallelism for expensive per-row processing.

        A table too small to give every core a row group or a file is repartitioned. Larger tables are not shuffled.
        """
        df = self.read(name, schema)
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            self.location(name).size() < parallelism * ROW_GROUP_BYTES
            and len(df.inputFiles()) < parallelism
        ):
            return df.repartition(parallelism)
        return df

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a new table and return it read back from storage. An existing table is never overwritten."""
        df.write.parquet(self.location(name).path, partitionBy=partition_by)
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        written = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written))
