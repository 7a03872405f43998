"""Market-wide statistics from mergeable sketches and pre-aggregated counts, which stay far smaller than the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.text import surrogate_key
from shelfsight.functions.times import utc_month
from shelfsight.operators.catalog import latest_labels
from shelfsight.operators.joins import skew_join
from shelfsight.operators.medians import quantiles
from shelfsight.operators.prices import priced_readings

# Per-partition sketches are first merged into this many buckets, so no single task receives them all.
MERGE_BUCKETS = 256
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Tracking this many keywords bounds each count's error to 0.03% of total mentions.
MAX_TRACKED_KEYWORDS = 10_000


def _merge_bucket() -> Column:
    return F.spark_partition_id() % MERGE_BUCKETS


def estimate_distinct_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct titles, authors and publishers per UTC month, plus an overall row with period ``all``."""
    columns = ("title", "author", "publisher")
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), DISTINCT_PRECISION
        ).alias(name)
        for name in columns
    ]
    bucket_sketches = (
        observations.where(F.isnotnull("extracted_at"))
        .withColumns({"month": utc_month("extracted_at"), "lane": _merge_bucket()})
        .groupBy("month", "lane")
        .agg(F.count("*").alias("rows"), *sketches)
    )
    aggregates = [
        F.sum("rows").alias("observation_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_count")
            for name in columns
        ],
    ]
    monthly_counts = bucket_sketches.groupBy(
        F.date_format("month", "yyyy-MM").alias("period")
    ).agg(*aggregates)
    return monthly_counts.union(bucket_sketches.agg(F.lit("all"), *aggregates)).fillna(
        0
    )


def price_quantiles(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of observed prices per category and UTC month.

    Observations are pre-aggregated before the category join, so each title contributes one row per month and price
    however often it was observed. The resulting frequency table is small enough for exact percentiles.
    """
    price_col = "current_price_vnd"
    group_cols = ["category", "month_start"]
    grouped = priced_readings(observations).groupBy(
        "title", utc_month("extracted_at").alias("month_start"), price_col
    )
    categories = latest_labels(labels).select("book_id", "category").dropna()
    classified = skew_join(
        grouped.count().withColumn("book_id", surrogate_key("title")),
        categories,
        "book_id",
    )
    price_counts = classified.groupBy(*group_cols, price_col).agg(
        F.sum("count").alias("count")
    )
    percentiles = quantiles(
        price_counts,
        group_cols,
        price_col,
        "count",
        {f"p{percent}_vnd": percent for percent in (10, 50, 90)},
    )
    return percentiles.withColumnRenamed("total", "reading_count")


def frequent_keywords(observations: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every keyword with at least ``min_share`` of all mentions, with its estimated count.

    The threshold is lowered by 10% to avoid false negatives. This margin exceeds the sketch's error at the default
    share.
    """
    threshold = 0.9 * min_share
    max_tracked = max(MAX_TRACKED_KEYWORDS, round(50 / min_share))
    top_keywords = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {round(2 / threshold)})"
    )
    return (
        observations.select(F.explode("keywords").alias("keyword"))
        .dropna()
        .withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(keyword, {max_tracked})").alias("sketch"),
            F.count("*").alias("mentions"),
        )
        # Combining zero sketches raises an error, so group by a constant to get no rows on empty input.
        .groupBy(F.lit(True))
        .agg(top_keywords.alias("leaders"), F.sum("mentions").alias("total_mentions"))
        .select(F.inline("leaders"), "total_mentions")
        .toDF("keyword", "mention_count", "total_mentions")
        .where(F.col("mention_count") >= threshold * F.col("total_mentions"))
    )
