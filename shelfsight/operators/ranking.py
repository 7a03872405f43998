"""Latest-per-key and top-N queries, all reduced on the map side so that hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts last for each key, plus any ``extra_aggs``.

    Nulls sort first. Every selected column breaks ties, so the result is independent of row order. Supports streaming.
    """
    if not order_by and not extra_aggs:
        return df.select(*keys).distinct()
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("latest"), *extra_aggs
    )
    return latest.select(*keys, "latest.*", *latest.columns[len(keys) + 1 :])


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``rank``, computed in the single partition left by the limit."""
    rank = F.row_number().over(
        Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
    )
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group with their ``rank``. Spark also applies the limit before shuffling."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)
