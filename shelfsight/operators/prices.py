"""Current discounts and price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.numbers import (
    ALERT_DISCOUNT_PERCENT,
    discount_percentage,
    is_deal,
)
from shelfsight.functions.times import utc_day
from shelfsight.operators.joins import semi_join, salted_join
from shelfsight.operators.medians import order_statistics
from shelfsight.operators.ranking import latest_per_key
from shelfsight.operators.timeline import find_consecutive_runs, with_neighbours
from shelfsight.sources.shared import materialize

LIST_PRICE = "standard_price_vnd"
PRICE = "current_price_vnd"
ALERT_COLUMNS = (
    "title",
    "author_name",
    "category",
    LIST_PRICE,
    PRICE,
    "categorized_at",
)


def discounts(
    catalog: DataFrame, min_percent: int = ALERT_DISCOUNT_PERCENT
) -> DataFrame:
    """Return every book with an ``is_deal`` flag and, for deals, the savings and discount percentage."""
    list_price = F.col(LIST_PRICE)
    price = F.col(PRICE)
    is_discounted = is_deal(list_price, price, min_percent)
    return catalog.select(
        *ALERT_COLUMNS[:-1],
        F.when(is_discounted, list_price - price).alias("savings_vnd"),
        F.when(is_discounted, discount_percentage(list_price, price)).alias(
            "discount_percentage"
        ),
        F.col("categorized_at").alias("deal_spotted_at"),
        is_discounted.alias("is_deal"),
    )


def discount_alerts(
    catalog: DataFrame, min_percent: int = ALERT_DISCOUNT_PERCENT
) -> DataFrame:
    """Return the books at least ``min_percent`` off their list price, largest discount first."""
    deals = discounts(catalog, min_percent).where("is_deal").drop("is_deal")
    return deals.orderBy(F.desc("discount_percentage"), "title")


def historical_price_stats(
    observations: DataFrame, titles: DataFrame | None = None
) -> DataFrame:
    """Compute the minimum, exact median and count of positive sale prices per title, optionally only for ``titles``."""
    price_counts = observations.where(F.col(PRICE) > 0).groupBy("title", PRICE).count()
    if titles is not None:
        price_counts = semi_join(price_counts, titles, "title")
    lower = F.col("lower_middle")
    upper = F.col("upper_middle")
    return order_statistics(materialize(price_counts), "title", PRICE, "count").select(
        "title",
        F.col("lowest").alias("lowest_price_vnd"),
        (lower + (upper - lower) / 2).alias("median_price_vnd"),
        F.col("total").alias("readings"),
    )


def compare_alerts_to_history(alerts: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each alert to its title's historical lowest and median prices."""
    deals = materialize(
        alerts.select("title", "category", PRICE, "discount_percentage")
    )
    with_stats = deals.join(
        historical_price_stats(observations, deals).drop("readings"), "title"
    )
    return with_stats.withColumn("at_lowest", F.col(PRICE) == F.col("lowest_price_vnd"))


def find_price_anomalies(observations: DataFrame, factor: int = 10) -> DataFrame:
    """Find observations whose sale price is non-positive, ``factor`` times off the title's median or above list price.

    The median check requires at least three observations: with only two, an outlier would skew the median.
    """
    price = F.col(PRICE)
    median_price = F.when(F.col("readings") >= 3, F.col("median_price_vnd"))
    issue = (
        F.when(price <= 0, "not_positive")
        .when(price >= median_price * factor, "far_above_usual")
        .when(price <= median_price / factor, "far_below_usual")
        .when((F.col(LIST_PRICE) > 0) & (price > F.col(LIST_PRICE)), "above_list_price")
    )
    prices = observations.select("title", "extracted_at", LIST_PRICE, PRICE).dropna(
        subset=["title", PRICE]
    )
    with_stats = salted_join(
        prices, historical_price_stats(prices).drop("lowest_price_vnd"), "title", "left"
    )
    return (
        with_stats.withColumn("issue", issue)
        .where(F.isnotnull("issue"))
        .drop("readings")
    )


def price_history(
    observations: DataFrame, titles: DataFrame | Sequence[str]
) -> DataFrame:
    """Return the raw prices of the given titles, oldest first. A plain list of titles is pushed down to the scan."""
    prices = observations.select("title", PRICE, "extracted_at")
    if isinstance(titles, DataFrame):
        history = salted_join(
            prices, titles.select("title").distinct(), "title", "left_semi"
        )
    else:
        history = prices.where(F.col("title").isin(list(titles)))
    # The last sort key lets large numbers of identical rows be split across tasks.
    return history.orderBy("extracted_at", "title", PRICE, F.spark_partition_id())


def priced_readings(observations: DataFrame) -> DataFrame:
    """Return the observations that have a title, a timestamp and a positive sale price."""
    return observations.where(
        F.isnotnull("title") & F.isnotnull("extracted_at") & (F.col(PRICE) > 0)
    )


def price_changes(observations: DataFrame) -> DataFrame:
    """Return each title's sale price changes between consecutive observations. Timestamp ties use the highest price."""
    prices = (
        priced_readings(observations)
        .groupBy("title", "extracted_at")
        .agg(F.max(PRICE).alias("price"))
    )
    old_price = F.col("previous.price")
    new_price = F.col("price")
    return (
        with_neighbours(prices, "title", "extracted_at")
        .where(new_price != old_price)
        .select(
            "title",
            F.col("extracted_at").alias("changed_at"),
            F.col("previous.extracted_at").alias("previous_at"),
            old_price.alias("old_price_vnd"),
            new_price.alias("new_price_vnd"),
            ((new_price - old_price) * 100.0 / old_price).alias("change_percentage"),
        )
    )


def daily_prices(observations: DataFrame) -> DataFrame:
    """Aggregate prices per title and UTC day for charting, with a rolling 30-day low.

    The window runs over the daily aggregates, so each title's partition has at most one row per calendar day.
    """
    daily_stats = (
        priced_readings(observations)
        .groupBy("title", utc_day("extracted_at").alias("price_day"))
        .agg(
            F.count("*").alias("readings"),
            F.min(PRICE).alias("low_vnd"),
            F.max(PRICE).alias("high_vnd"),
            F.max(F.struct("extracted_at", PRICE))[PRICE].alias("close_vnd"),
        )
    )
    last_30_days = (
        Window.partitionBy("title")
        .orderBy(F.unix_date("price_day"))
        .rangeBetween(-29, 0)
    )
    return daily_stats.withColumn("low_30d_vnd", F.min("low_vnd").over(last_30_days))


def discount_spells(
    observations: DataFrame, min_percent: int = ALERT_DISCOUNT_PERCENT
) -> DataFrame:
    """Return the periods in which a title stayed discounted. Observations missing a price do not extend or end one."""
    prices = priced_readings(observations).where(F.col(LIST_PRICE) > 0)
    deduplicated = latest_per_key(
        prices, ["extracted_at", "title"], [PRICE, LIST_PRICE]
    )
    is_discounted = is_deal(F.col(LIST_PRICE), F.col(PRICE), min_percent)
    return find_consecutive_runs(
        deduplicated, "title", "extracted_at", is_discounted, measure=PRICE
    ).select(
        "title",
        F.col("first_at").alias("started_at"),
        F.col("last_at").alias("last_seen_at"),
        F.col("ender.extracted_at").alias("ended_at"),
        "point_count",
        F.col("lowest").alias("lowest_price_vnd"),
    )
