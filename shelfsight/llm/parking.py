"""Join narrow rows to wide rows without shuffling the wide side or broadcasting either side.

Each task writes its wide rows to one file of a bucketed table, which gives every row a unique address. Narrow rows
that reference an address are then shuffled to the matching bucket.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.corpus import get_shuffle_partitions
from shelfsight.sources.files import Location
from shelfsight.sources.shared import new_scratch_path

ADDRESS_COLUMNS = ["block", "serial"]


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def parked(rows: DataFrame, compression: str) -> Iterator[DataFrame]:
    """Write ``rows`` to a temporary bucketed table in shared storage and yield it with unique ``ADDRESS_COLUMNS``.

    Bucketing metadata is only stored in the catalog, so the table is registered in the current database. The table and
    its files are removed when the context exits.
    """
    spark = rows.sparkSession
    table_name = f"parked_{uuid.uuid4().hex}"
    location = Location(spark, new_scratch_path(spark, "parked"))
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with_addresses = rows.withColumns(
        {"block": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    writer = with_addresses.write.bucketBy(num_buckets, "block")
    try:
        # Each task writes only one bucket, but Spark would still sort by bucket unless concurrent writers are enabled.
        with _override_spark_conf(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}
        ):
            writer.saveAsTable(
                table_name, "parquet", path=location.path, compression=compression
            )
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        location.remove()


@contextmanager
def fetched(wanted: DataFrame, table: DataFrame) -> Iterator[DataFrame]:
    """Yield ``wanted`` joined by address to a ``table`` from ``parked``. Actions in the context do not shuffle it."""
    spark = table.sparkSession
    partition_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        # The table is bucketed by only a subset of the join keys.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        # A hash join avoids sorting the wide rows. It cannot spill, so Spark only uses it if no bucket is too large.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": partition_size,
    }
    with _override_spark_conf(spark, settings):
        yield table.join(wanted, ADDRESS_COLUMNS)
