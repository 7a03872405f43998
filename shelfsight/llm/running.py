"""Skew-tolerant running totals within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.corpus import get_shuffle_partitions

SLICES_PER_PARTITION = 4


def with_exclusive_running_total(
    df: DataFrame, output_col: str, amount: Column, group_col: str, order_hash: Column
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over preceding rows per ``group_col``, ordered by ``order_hash``.

    ``order_hash`` must be a 64-bit hash. Its leading bits split each group into evenly sized slices that are summed
    independently. Only the slice totals are combined, so a single group can hold most of the table. ``group_col`` must
    not contain nulls. ``df`` is read twice.
    """
    slice_bits = (
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    sliced = df.select(
        F.struct("*").alias("row"),
        F.col(group_col).alias("group"),
        F.shiftright(order_hash, 64 - slice_bits).alias("slice"),
        order_hash.alias("draw"),
        amount.alias("amount"),
    )

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("amount").over(window) - F.col("amount")

    slice_totals = sliced.groupBy("group", "slice").agg(F.sum("amount").alias("amount"))
    slice_offsets = slice_totals.select(
        "group", "slice", sum_preceding("slice", "group").alias("base")
    )
    running_total = F.col("base") + sum_preceding("draw", "group", "slice")
    with_offsets = sliced.join(slice_offsets, ["group", "slice"])
    return with_offsets.select(
        F.col("row").withField(output_col, running_total).alias("row")
    ).select("row.*")
