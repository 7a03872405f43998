"""Skew-resistant time series operations per key.

A window partitioned only by key would put a key's entire history in one task. Instead, each history is split into
time buckets (``_slice``, hourly by default) that are sorted independently. The first and last row of every bucket
then go to one *boundary partition* per key (null ``_lane``), which propagates values across buckets. That partition
holds at most two rows per bucket, even for a hot key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shelfsight.functions.times import HOUR, period_index


def _window_partition_key(is_boundary: Column) -> Column:
    """Return null for boundary rows, so they share a partition, and the time bucket for all other rows."""
    return F.when(~is_boundary, F.col("_slice"))


def _forward_fill(value: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value up to and including the current row."""
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_neighbours(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_breaks: Sequence[str] = (),
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the key's adjacent rows (lag and lead), null at either end.

    ``time_col`` must not be null and, together with ``tie_breaks``, must uniquely identify a row within its key.
    """
    row_struct = F.struct(*[name for name in df.columns if name != key])
    bucket_window = Window.partitionBy(key, "_slice").orderBy(time_col, *tie_breaks)
    boundary_window = Window.partitionBy(key, "_lane").orderBy(time_col, *tie_breaks)
    return (
        df.withColumn("_slice", period_index(time_col, bucket_size))
        .withColumns(
            {
                "previous": F.lag(row_struct).over(bucket_window),
                "following": F.lead(row_struct).over(bucket_window),
            }
        )
        .withColumn(
            "_lane", _window_partition_key(F.isnull("previous") | F.isnull("following"))
        )
        .select(
            *df.columns,
            F.coalesce("previous", F.lag(row_struct).over(boundary_window)).alias(
                "previous"
            ),
            F.coalesce("following", F.lead(row_struct).over(boundary_window)).alias(
                "following"
            ),
        )
    )


def find_consecutive_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    condition: Column,
    measure: str | None = None,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows that satisfy ``condition`` (gaps and islands).

    The output has the key, ``first_at``, ``last_at``, ``point_count``, ``lowest`` (the minimum of ``measure``) and
    ``ender``, a struct of the first row after the run, null while the run is open. Timestamps must be unique per key.
    """
    row_struct = F.struct(
        time_col, *[name for name in df.columns if name not in (key, time_col)]
    )
    condition = F.coalesce(condition, F.lit(False))
    bucket_window = Window.partitionBy(key, "_slice")
    # Rows in the same run share the same next non-matching row, so that row serves as the grouping key.
    partial_runs = (
        df.withColumn("_slice", period_index(time_col, bucket_size))
        .withColumn(
            "ender",
            _forward_fill(
                F.when(~condition, row_struct), bucket_window.orderBy(F.desc(time_col))
            ),
        )
        .groupBy(key, "_slice", "ender")
        .agg(
            F.min(F.when(condition, F.col(time_col))).alias("first_at"),
            F.max(F.when(condition, F.col(time_col))).alias("last_at"),
            F.count_if(condition).alias("point_count"),
            F.min(F.when(condition, F.col(measure or time_col))).alias("lowest"),
        )
    )
    ended_at = F.col("ender")[time_col]
    is_boundary = ended_at.isNull() | (ended_at == F.min(ended_at).over(bucket_window))
    backfill_window = Window.partitionBy(key, "_lane").orderBy(
        F.desc("_slice"), ended_at.desc_nulls_first()
    )
    return (
        partial_runs.withColumn("_lane", _window_partition_key(is_boundary))
        .where(F.isnull("_lane") | (F.col("point_count") > 0))
        .withColumn("ender", _forward_fill("ender", backfill_window))
        .where(F.col("point_count") > 0)
        .groupBy(key, "_lane", "ender")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("point_count").alias("point_count"),
            F.min("lowest").alias("lowest"),
        )
        .drop("_lane")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    forward: bool = False,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Match each distinct key and timestamp in ``left`` to the key's last ``right`` row at or before that time.

    With ``forward``, match the first row at or after it instead. The row is returned as the struct ``match``, null if
    there is none. Timestamp ties resolve to the greatest struct. Rows with a null key or timestamp are ignored on
    both sides.
    """
    right_struct = F.struct(
        time_col, *[name for name in right.columns if name not in (key, time_col)]
    )
    combined = (
        right.select(key, time_col, right_struct.alias("match"))
        .unionByName(
            left.select(key, time_col, F.lit(True).alias("_probed")),
            allowMissingColumns=True,
        )
        .dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(
            F.max("match").alias("match"), F.max("_probed").isNotNull().alias("_probed")
        )
        .withColumn("_slice", period_index(time_col, bucket_size))
    )
    order_by = F.desc(time_col) if forward else F.asc(time_col)
    bucket_window = Window.partitionBy(key, "_slice").orderBy(order_by)
    boundary_window = Window.partitionBy(key, "_lane").orderBy(order_by)
    is_first = F.lag(time_col).over(bucket_window).isNull()
    is_last = F.lead(time_col).over(bucket_window).isNull()
    return (
        combined.withColumns(
            {
                "match": _forward_fill("match", bucket_window),
                "_lane": _window_partition_key(is_first | is_last),
                "_last": is_last,
            }
        )
        .where(F.col("_probed") | F.col("_last"))
        .withColumn("match", _forward_fill("match", boundary_window))
        .where("_probed")
        .select(key, time_col, _forward_fill("match", bucket_window).alias("match"))
    )
