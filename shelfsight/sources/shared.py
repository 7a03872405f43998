"""The cluster's shared directory, which holds checkpoints and the output of sandbox runs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfsight.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset, because its executors share one machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(f"{Location(spark, configured_dir).uri}/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="shelfsight-")
        Location(spark, temp_dir).remove_at_exit()
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that the result is cheap to reuse and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _stored(rows: DataFrame, location: Location, compression: str | None) -> DataFrame:
    rows.write.parquet(location.path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)


def materialize_as_parquet(
    rows: DataFrame, compression: str | None = None
) -> DataFrame:
    """Like ``materialize``, but write a temporary Parquet table that is deleted when the application exits.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates, so in a loop they grow until
    query planning stalls. A Parquet table reports its actual size, which also gives Spark a sound basis for deciding
    whether to broadcast it.
    """
    location = Location(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "scratch")
    )
    materialized = _stored(rows, location, compression)
    location.remove_at_exit()
    return materialized


@contextmanager
def scratch_space(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Materializer]:
    """Yield a function like ``materialize_as_parquet`` whose tables are deleted when the block exits."""
    scratch_dir = Location(spark, new_scratch_path(spark, "scratch"))
    try:
        yield lambda rows: _stored(rows, scratch_dir / uuid.uuid4().hex, compression)
    finally:
        scratch_dir.remove()
