"""Exact medians and quantiles without collecting a group's values into a single partition.

Both take ``value_counts``, the frequency of each positive, finite value per group, and scan it twice. Values are
counted in narrow logarithmic bands, the cumulative count over the bands identifies those containing a target rank,
and only those bands are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS_PER_DOUBLING = 1024


def _values_near_percentiles(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: list[int],
) -> DataFrame:
    """Return the values near the percentiles, each with its cumulative count (``reached``) and group ``total``."""
    banded = value_counts.select(
        *group_cols,
        value_col,
        count_col,
        F.floor(F.log2(value_col) * BANDS_PER_DOUBLING).alias("band")
    )
    group_window = Window.partitionBy(*group_cols)
    total = F.col("total")
    preceding_count = F.col("before")
    band_size = F.col("size")
    target_bands = (
        banded.groupBy(*group_cols, "band")
        .agg(
            F.sum(count_col).alias("size"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
        )
        .withColumns(
            {
                "before": F.sum(band_size).over(group_window.orderBy("band"))
                - band_size,
                "total": F.sum(band_size).over(group_window),
                "lowest": F.min("lowest").over(group_window),
                "highest": F.max("highest").over(group_window),
            }
        )
        .where(
            F.exists(
                F.lit(percentiles),
                lambda percentile: (percentile * total).between(
                    100 * preceding_count, 100 * (preceding_count + band_size)
                ),
            )
        )
    )
    cumulative_count = preceding_count + F.sum(count_col).over(
        Window.partitionBy(*group_cols, "band").orderBy(value_col)
    )
    return banded.join(target_bands, [*group_cols, "band"]).withColumn(
        "reached", cumulative_count
    )


def order_statistics(
    value_counts: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Return each group's ``total`` count and ``lowest``, ``highest``, ``lower_middle`` and ``upper_middle`` values.

    For an odd count the two middle values are the same.
    """
    midpoint_offset = 2 * F.col("reached") - F.col("total")
    return (
        _values_near_percentiles(value_counts, [group_col], value_col, count_col, [50])
        .groupBy(group_col, "total", "lowest", "highest")
        .agg(
            F.min(F.when(midpoint_offset >= 0, F.col(value_col))).alias("lower_middle"),
            F.min(F.when(midpoint_offset > 0, F.col(value_col))).alias("upper_middle"),
        )
    )


def quantiles(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's ``total`` count and one column per named percentile, using the nearest-rank method."""
    agg_exprs = [
        F.min(
            F.when(
                100 * F.col("reached") >= percentile * F.col("total"), F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        _values_near_percentiles(
            value_counts, group_cols, value_col, count_col, list(percentiles.values())
        )
        .groupBy(*group_cols, "total")
        .agg(*agg_exprs)
    )
