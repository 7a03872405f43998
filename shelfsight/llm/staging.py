"""Staging of intermediate tables for operators that make multiple passes over a corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfsight.sources.shared import Materializer, scratch_space

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staging(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in shared storage until the context exits.

    A materialized result survives executor loss and no longer needs its shuffle files, so within the context Spark
    deletes them immediately instead of at the next garbage collection. An operator then needs only enough disk space
    for its largest pass.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with scratch_space(spark, compression) as materialize:
            yield materialize
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
