"""Four table types that make plain Parquet directories safe under interrupted and retried jobs.

Every write goes to a hidden staging directory and is committed with an atomic rename, so readers never see a partial
write. Data written by an earlier run is never overwritten or deleted. Each table assumes a single writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsight.functions.times import utc_day
from shelfsight.operators.joins import semi_join
from shelfsight.operators.ranking import latest_per_key
from shelfsight.schemas import BOOLEAN, LONG, table_schema
from shelfsight.sources.files import Location
from shelfsight.sources.folder import TableFolder, empty_table


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly. A null in a non-nullable column fails the job."""
    not_null_template = "coalesce(`{0}`, raise_error('{0} must not be null')) AS `{0}`"
    select_exprs = [
        ("`{0}`" if field.nullable else not_null_template).format(field.name)
        for field in schema
    ]
    return df.selectExpr(*select_exprs).to(schema.toNullable())


class LogTable:
    """An append-only table with one subdirectory per batch. Appending a named batch is idempotent."""

    def __init__(
        self,
        location: Location,
        schema: StructType,
        after_append: Callable[[], None] = lambda: None,
    ):
        self.location = location
        self.schema = schema
        self.after_append = after_append

    def _scan(self, *locations: Location) -> DataFrame:
        spark = self.location.spark
        paths = [location.path for location in locations if location.exists()]
        if not paths:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Return a snapshot of all rows written so far. Later appends do not affect the result."""
        return self._scan(self.location)

    def read_batch(self, batch_name: str) -> DataFrame:
        return self._scan(self.location / batch_name)

    def batches(self) -> list[str]:
        return self.location.children()

    def has(self, batch_name: str) -> bool:
        return (self.location / batch_name).exists()

    def append(self, df: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Append ``df`` unless it is empty or the batch already exists, and return the stored batch."""
        batch_name = batch_name or f"append-{uuid.uuid4().hex}"
        if not self.has(batch_name):
            with self.location.draft() as staging_dir:
                conform_to_schema(df, self.schema).write.parquet(staging_dir.path)
                if staging_dir.holds_rows():
                    staging_dir.rename_to(self.location / batch_name)
            self.after_append()
        return self.read_batch(batch_name)


class DatePartitionedLog:
    """An append-only table partitioned by the UTC date of ``time_col``, so reads list only the partitions they need.

    A batch is committed one partition at a time. Retrying it fills in any partitions that an interrupted write missed.
    """

    def __init__(self, location: Location, schema: StructType, time_col: str):
        self.location = location
        self.schema = schema
        self.day = F.unix_date(utc_day(time_col)).alias("day")

    def read_days_of(self, df: DataFrame, before: str) -> DataFrame:
        """Read the partitions for the dates in ``df``, including only batches whose names sort before ``before``."""
        spark = self.location.spark
        partition_names = {
            f"day={day}" for (day,) in df.select(self.day).distinct().collect()
        }
        partitions = [
            self.location / name
            for name in self.location.children()
            if name in partition_names
        ]
        paths = [
            (partition / name).path
            for partition in partitions
            for name in partition.children()
            if name < before
        ]
        if not paths:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def append(self, df: DataFrame, batch_name: str) -> None:
        with self.location.draft() as staging_dir:
            dated_df = conform_to_schema(df, self.schema).select("*", self.day)
            dated_df.hint("rebalance", "day").write.parquet(
                staging_dir.path, partitionBy="day"
            )
            for partition in staging_dir.children():
                if not (self.location / partition / batch_name).exists():
                    (self.location / partition).create()
                    (staging_dir / partition).rename_to(
                        self.location / partition / batch_name
                    )


class KeyedTable:
    """A merge-on-read table with one current row per key. Versions store deltas, so merge cost scales with batch size.

    Every ``FULL_EVERY``-th version is a full snapshot instead, which bounds the number of directories that a read
    merges. A long-running writer deletes its own versions once two newer snapshots exist, giving readers time to finish.
    """

    FULL_EVERY = 16

    def __init__(self, location: Location, schema: StructType, keys: Sequence[str]):
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self._stored = StructType(
            [*schema, *table_schema(version=LONG, removed=BOOLEAN)]
        )
        self._own_folders: list[str] = []

    def _live_folders(self) -> list[str]:
        """Return the directory names of the latest full snapshot and all subsequent deltas."""
        names = self.location.children()
        return names[
            max(
                (index for index, name in enumerate(names) if name.endswith("-full")),
                default=0,
            ) :
        ]

    def _scan(self, version_dirs: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        if not version_dirs:
            return empty_table(spark, self._stored)
        return spark.read.schema(self._stored).parquet(
            *[(self.location / name).path for name in version_dirs]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        return latest_per_key(df, self.keys, ["version", "removed", *value_cols])

    def last_version(self) -> int:
        """Return the latest version number, or -1 if the table has no versions."""
        return max(
            (int(name.partition("-")[0]) for name in self.location.children()),
            default=-1,
        )

    def read_versioned(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows with their last-modified ``version``, optionally only for the keys in ``keys_df``."""
        live_dirs = self._live_folders()
        df = self._scan(live_dirs)
        if keys_df is not None:
            df = semi_join(df, keys_df, self.keys)
        if len(live_dirs) > 1:
            df = self._newest(df)
        return df.where(~F.col("removed")).select(*self.schema.names, "version")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        return self.read_versioned(keys_df).drop("version")

    def merge(self, changes: DataFrame, version: int) -> None:
        """Upsert one row per key, or delete the key where the optional ``removed`` column is true.

        Versions must increase. Merging the latest version again is a no-op.
        """
        last_version = self.last_version()
        if version < last_version:
            raise ValueError(
                f"version {version} is older than {last_version} in {self.location.path}"
            )
        if version == last_version:
            return
        if "removed" not in changes.columns:
            changes = changes.withColumn("removed", F.lit(False))
        df = conform_to_schema(
            changes.withColumn("version", F.lit(version)), self._stored
        )
        live_dirs = self._live_folders()
        is_snapshot = not live_dirs or len(live_dirs) >= self.FULL_EVERY
        if is_snapshot:
            df = (
                self._newest(self._scan(live_dirs).unionByName(df)) if live_dirs else df
            ).where(~F.col("removed"))
        version_dir = f"{version:010d}-{'full' if is_snapshot else 'changes'}"
        with self.location.draft() as staging_dir:
            df.write.parquet(staging_dir.path)
            staging_dir.rename_to(self.location / version_dir)
        while (
            is_snapshot and self._own_folders and self._own_folders[0] not in live_dirs
        ):
            (self.location / self._own_folders.pop(0)).remove()
        self._own_folders.append(version_dir)


class ReleaseStore:
    """Versioned releases of a set of related tables. The highest version is the current release."""

    def __init__(self, location: Location):
        self.location = location

    def current(self) -> TableFolder:
        versions = self.location.children()
        if not versions:
            raise FileNotFoundError(
                f"nothing has been published in {self.location.path}"
            )
        return TableFolder(self.location.spark, (self.location / versions[-1]).path)

    @contextmanager
    def publish(self) -> Iterator[TableFolder]:
        """Yield an empty staging directory that becomes the current release only if the block exits without error."""
        with self.location.draft() as staging_dir:
            yield TableFolder(self.location.spark, staging_dir.path)
            next_version = max(map(int, self.location.children()), default=0) + 1
            staging_dir.rename_to(self.location / f"{next_version:010d}")
